"""The command line runs jobs, checks and the refresh against folders."""

import pytest

from shopstream.__main__ import main
from shopstream.operators.bronze import parse_messages
from shopstream.plans import refresh
from shopstream.sources.tables import read_table
from tests.messages import GOLDEN, event, messages_df


def test_job_writes_its_result(spark, sf001, workdir):
    main(["job", "daily_viewers", sf001, "--output", f"{workdir}/out"])
    assert spark.read.parquet(f"{workdir}/out").count() == 28


def test_refresh_then_checks(spark, workdir):
    bronze, silver, gold = f"{workdir}/bronze", f"{workdir}/silver", f"{workdir}/gold"
    parse_messages(messages_df(spark, GOLDEN)).write.parquet(bronze)
    main(["refresh", "--bronze", bronze, "--silver", silver, "--gold", gold, "--run-id", "t1"])
    assert refresh.read_gold(spark, gold)["fct_conversion_funnel"].count() == 2
    main(["dashboards", "--gold", gold, "--output", f"{workdir}/dashboards"])
    assert read_table(spark, f"{workdir}/dashboards/dash_funnel_stages").count() == 3
    main(["checks", "--silver", silver])
    reused = event("order_placed", "e16", "u2", "2024-01-01T15:00:00", "A", 1, 19.99, "o1", 19.99,
                   "success")
    parse_messages(messages_df(spark, [reused], 100)).write.mode("append").parquet(bronze)
    refresh.silver_refresh(spark, spark.read.parquet(bronze), silver)
    with pytest.raises(SystemExit):
        main(["checks", "--silver", silver])


def test_ingest_once_appends_landed_messages(spark, workdir):
    landing, bronze = f"{workdir}/landing", f"{workdir}/bronze"
    messages_df(spark, GOLDEN).coalesce(1).write.parquet(f"{landing}/part1")
    main(["ingest", "--source", f"{landing}/*", "--bronze", bronze, "--once"])
    main(["ingest", "--source", f"{landing}/*", "--bronze", bronze, "--once"])
    assert spark.read.parquet(bronze).count() == len(GOLDEN)


def test_silver_and_gold_run_as_steps_of_their_own(spark, workdir):
    bronze, silver, gold = f"{workdir}/bronze", f"{workdir}/silver", f"{workdir}/gold"
    parse_messages(messages_df(spark, GOLDEN)).write.parquet(bronze)
    main(["silver", "--bronze", bronze, "--silver", silver])
    for _ in range(2):  # a retry works from what is stored
        main(["gold", "--silver", silver, "--gold", gold])
    assert refresh.read_gold(spark, gold)["fct_conversion_funnel"].count() == 2
