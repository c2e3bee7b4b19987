"""Column expressions used by the operators; all are native Spark SQL."""

from clickflow.functions.columns import (
    date_hour_columns,
    day_of_ms,
    epoch_ms,
    hour_of_ms,
    ms_to_timestamp,
    process_time_now,
    record_id,
)
from clickflow.functions.geohash import geohash
from clickflow.functions.properties import int_property, text_property

__all__ = ["date_hour_columns", "day_of_ms", "epoch_ms", "hour_of_ms", "ms_to_timestamp",
           "process_time_now", "record_id", "geohash", "int_property", "text_property"]
