"""Every job with reference SQL returns exactly the SQL's rows and columns."""

from __future__ import annotations

import os

import pytest

from refaudit import jobs, jobs_sql
from tests.conftest import data_root
from tests.oracle import duck_for, rows_of, sql_rows

WITH_SQL = sorted(
    name[: -len("_SQL")].lower() for name in dir(jobs_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = sql_rows(duck_for(data_dir), getattr(jobs_sql, name.upper() + "_SQL"))
    assert df.columns == cols
    assert rows_of(df) == expected


def test_every_sql_has_a_job():
    names = [n for n in dir(jobs_sql) if n.endswith("_SQL")]
    assert len(WITH_SQL) == len(names)
