"""Types and profiles of CSV tables without declared columns (all values are made up for the tests)."""

from __future__ import annotations

import csv
import os
from collections import Counter

import pytest

from refaudit.sources.typed_csv import column_types, profile_csv_dir

KINDS = {
    "bigint": ["1", "-7", "+3", "0123", "9223372036854775807"],
    "double": ["1", "2.5", ".5", "3.", "1e3", "-Infinity", "inf"],
    "boolean": ["true", "True", "FALSE", "false"],
    "string": ["2024-01-01", "7"],
    "large": ["1", "9223372036854775808"],
    "suffixed": ["1.0d", "2"],
    "spaced": ["1", " 2"],
    "yes": ["true", "yes"],
    "empty": [None],
}


def test_types_come_from_all_values(spark):
    rows = max(map(len, KINDS.values()))
    columns = [k + [None] * (rows - len(k)) for k in KINDS.values()]
    text = spark.createDataFrame(list(zip(*columns)), ", ".join(f"`{k}` string" for k in KINDS)).repartition(3)
    want = {k: k if k in ("bigint", "double", "boolean") else "string" for k in KINDS} | {"large": "double", "empty": "double"}
    assert column_types(text) == want


@pytest.fixture()
def folder(scratch):
    path = f"{scratch}/csv"
    os.makedirs(path)
    odd = [["a", "b", "c d"], ["1", "x, \"y\"\nz", "0.5"], ["01", "x, \"y\"\nz", "0.50"], ["2", " x", "-0.0"], ["3", "NA", "0"], ["", "null", "7"], ["4", "", "inf"]]
    with open(f"{path}/odd.csv", "w", newline="") as fh:
        csv.writer(fh).writerows(odd)
    with open(f"{path}/twice.csv", "w") as fh:
        fh.write("a, A \n1,2\n")
    with open(f"{path}/none.csv", "w") as fh:
        fh.write("a,b\n")
    return path


def test_profile_isolates_a_table_that_cannot_be_read(spark, folder, scratch):
    found = {(r.table_name, r.column_name): r for r in profile_csv_dir(spark, folder, f"{scratch}/out").collect()}
    assert set(found) == {("odd", "a"), ("odd", "b"), ("odd", "c_d")}
    a, b, c = (found["odd", n] for n in ("a", "b", "c_d"))
    # Two rows are equal as numbers, and one has neither of the first two values.
    assert (a.data_type, a.row_count, a.null_count, a.distinct_count, a.min_value, a.max_value) == ("bigint", 4, 0, 4, 1.0, 4.0)
    assert (b.data_type, b.null_count, b.distinct_count, b.top_value, b.top_value_freq, b.min_value) == ("string", 2, 2, " x", 1, None)
    assert (c.data_type, c.distinct_count, c.top_value_freq, float(c.top_value), c.min_value, c.max_value) == ("double", 3, 2, 0.0, 0.0, float("inf"))


def test_profile_equals_a_plain_one(spark, small_dir, scratch):
    """A table of doubles, whole numbers and text, profiled from its CSV copy and from its values."""
    part = spark.read.parquet(f"{small_dir}/part.parquet")
    part.write.option("header", "true").option("escape", '"').csv(f"{scratch}/in/part.csv")
    found = {r.column_name: r for r in profile_csv_dir(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    rows = part.collect()
    assert list(part.columns) and set(found) == set(part.columns)
    for name in part.columns:
        values = Counter(r[name] for r in rows if r[name] is not None)
        got = found[name]
        assert (got.row_count, got.distinct_count) == (len(rows), len(values))
        if len(values) < len(rows):
            best = min(values, key=lambda v: (-values[v], v))
            assert (type(best)(got.top_value), got.top_value_freq) == (best, values[best])
        if isinstance(next(iter(values)), float):
            assert (got.data_type, got.min_value, got.max_value) == ("double", min(values), max(values))
