"""Queries against SQL of their expected results, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from meterline.plans import billing, bills, offsets, records, replay, telemetry
from meterline.plans.sql import expected_sql
from tests.compare import assert_same_rows

PLANS = (billing, bills, offsets, records, replay, telemetry)
TABLES = ("usage_log", "offset_ledger", "log_bounds", "batch_telemetry",
          "replay_requests", "bill_history")


def _query(name):
    for module in PLANS:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_query_matches_expected_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = _query(name)(spark, data_dir)
    want = _duck(data_dir, expected_sql()[name])
    assert_same_rows(got.collect(), want, f"{name} on {folder}")
