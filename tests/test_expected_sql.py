"""Each job with expected-result SQL returns exactly what the SQL states."""

import os

import pytest

from clickflow.jobs import JOBS, UNSTATED_COLUMNS
from clickflow.plans.sql import available, expected_sql
from tests.compare import compare, duck_connection

NAMES = [n for n in available() if n in JOBS]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck_connection(path)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, dataset, name):
    path, con = dataset
    problems = compare(JOBS[name](spark, path), con, expected_sql(name), UNSTATED_COLUMNS.get(name, ()))
    assert not problems, "\n".join(problems)
