"""Each job's Spark result equals its independent DuckDB reference query."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from shopstream.plans import jobs
from shopstream.plans.reference_sql import BY_JOB

TABLES = ["shop_messages", "late_messages", "product_catalog"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return _duck(sf001)


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference(spark, duck, sf001, name):
    got = getattr(jobs, name)(spark, sf001)
    expected = duck.execute(BY_JOB[name]).fetchall()
    assert _rows(got.collect()) == _rows(expected)


# Rows with nulls, repeats and repeated keys, where such a folder is provided.
ODD_JOBS = ["cleaning_audit", "fct_orders", "fct_conversion_funnel", "dim_product_performance",
            "malformed_message_quarantine", "duplicate_delivery_report", "user_sessions",
            "user_sequential_funnel", "product_performance_full_catalog", "ingest_lag_profile",
            "abandoned_carts", "order_journeys", "weekly_cohort_retention", "message_fate_audit",
            "dashboard_publish", "stepwise_refresh", "silver_replay_rebuild"]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_reference_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no folder of odd rows next to the data folders")
    got = getattr(jobs, name)(spark, folder)
    assert _rows(got.collect()) == _rows(_duck(folder).execute(BY_JOB[name]).fetchall())
