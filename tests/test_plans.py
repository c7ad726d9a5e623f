"""Physical plans stay JVM-side, never pair rows blindly, and prune the message scan."""

import re

import pytest

from shopstream.plans import jobs

PLANNED = [
    "cleaned_events", "fct_conversion_funnel", "dim_product_performance", "user_sessions",
    "user_sequential_funnel", "rolling_7day_active_users", "ingest_lag_profile",
    "funnel_by_category", "user_daily_activity", "duplicate_delivery_report",
    "product_performance_full_catalog", "dash_total_revenue", "schema_drift_fields",
    "quality_check_suite", "top_products_per_category",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_is_jvm_only_and_pairs_nothing(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_message_scan_reads_only_needed_columns(spark, sf001):
    plan = jobs.daily_orders(spark, sf001)._jdf.queryExecution().toString()
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<value:binary,partition:int,offset:bigint,timestamp:timestamp>"}


def test_dedup_limits_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.cleaned_events(spark, sf001))
    assert "WindowGroupLimit" in plan
