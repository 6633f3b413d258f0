"""Every exact report and write job against its DuckDB restatement on the stored tables."""

from __future__ import annotations

import os

import pytest

import compare
from feedmill.plans import reports, reports_sql, runs_sql

REPORT_NAMES = {"word_count_files": "word_count"}
RUN_NAMES = [n for n in runs_sql.ORACLES if n != "word_count_files"]


# The small copy of the tables with nulls, repeated rows and repeated keys
# sits next to the scale-factor folders.
TABLE_SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path, compare.duck_connection(path)


def check(df, con, sql):
    cols, expected = compare.duck_rows(con, sql)
    assert df.columns == cols
    problem = compare.diff(compare.spark_rows(df), expected)
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(reports_sql.ORACLES))
def test_report_matches_duckdb(spark, tables, name):
    table_dir, duck = tables
    fn = getattr(reports, REPORT_NAMES.get(name, name))
    check(fn(spark, table_dir), duck, reports_sql.ORACLES[name])
