"""Every report that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from rowcompare import diff, duckdb_rows, spark_rows
from viewtally.plans.catalog import REPORTS
from viewtally.plans.oracles import oracle_statements

STATEMENTS = oracle_statements()


def test_every_statement_names_a_report():
    assert set(STATEMENTS) <= set(REPORTS)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_statement(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    cols, got = spark_rows(REPORTS[name](spark, folder))
    want_cols, want = duckdb_rows(folder, STATEMENTS[name])
    assert cols == want_cols
    assert got == want, diff(got, want)
