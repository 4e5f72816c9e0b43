"""Every exactly specified job against its independent DuckDB statement."""

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from rinkflow.plans import jobs
from rinkflow.plans.reference_sql import STATEMENTS

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    columns, reference = rows_of_duck(duck(folder), STATEMENTS[name])
    assert df.columns == columns
    assert diff(rows_of_spark(df), reference) == []
