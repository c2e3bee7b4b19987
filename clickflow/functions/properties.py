"""Reading values out of the event ``properties`` map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal integer; range is checked by the cast.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def text_property(key: str, properties: str = "properties") -> Column:
    """The property's JSON text (numbers as digits, strings unquoted), or null."""
    return F.try_element_at(F.col(properties), F.lit(key))


def int_property(key: str, properties: str = "properties") -> Column:
    """The property as a 32-bit integer when its text is a decimal integer."""
    text = text_property(key, properties)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
