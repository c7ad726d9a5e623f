import datetime as dt

from shopstream.functions import conversion_rate, event_time, is_failed, line_total, money_sum


def test_event_time_accepts_only_iso_text(spark):
    cases = {
        "2025-02-10T18:04:11.250113": dt.datetime(2025, 2, 10, 18, 4, 11, 250113),
        "2025-02-10 18:04:11": dt.datetime(2025, 2, 10, 18, 4, 11),
        "2025-02-10T18:04:11Z": dt.datetime(2025, 2, 10, 18, 4, 11),
        "2025-02-10T18:04:11+00:00": dt.datetime(2025, 2, 10, 18, 4, 11),
        "2025-02-10T18:04:11.5+02:00": dt.datetime(2025, 2, 10, 16, 4, 11, 500000),
        "2025-02-30T10:00:00": None,
        "1738559034": None,
        "03/02/2025 10:34:41": None,
        "not-a-time": None,
        "": None,
        " 2025-02-10T18:04:11": None,
        "2025-02-10T18:04:11.1234567": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", event_time("s").alias("t")).collect()}
    assert got == cases


def test_conversion_rate_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 3), (23, 4000), (None, 5), (1, 0), (1, 8), (2, 1)],
                               "n bigint, d bigint")
    got = [r[0] for r in df.select(conversion_rate("n", "d")).collect()]
    assert got == [33.33, 0.58, 0.0, None, 12.5, 200.0]


def test_line_total_and_failure_flag(spark):
    df = spark.createDataFrame([(3, 19.99, "failed"), (2, 1.005, "FAILED"), (1, 0.125, None)],
                               "q int, p double, s string")
    rows = df.select(line_total("q", "p").alias("t"), is_failed("s").alias("f")).collect()
    assert [(r["t"], r["f"]) for r in rows] == [(59.97, True), (2.01, False), (0.13, False)]


def test_large_counts_and_amounts_stay_exact(spark):
    df = spark.createDataFrame([(500, 10_000_001, 1, 1e20), (5, 0, 2, 0.005)], "n long, d long, q int, p double")
    rows = df.select(conversion_rate("n", "d"), line_total("q", "p")).collect()
    assert [tuple(r) for r in rows] == [(0.0, 1e20), (None, 0.01)]
    totals = lambda amounts: spark.createDataFrame([(a,) for a in amounts], "a double").agg(money_sum("a")).first()[0]
    assert totals([0.004] * 3) == 0.01
    assert totals([1e20, 1.0]) == 1e20 and totals([1e40, 1.0]) == 1e40
    assert totals([None]) is None


def test_event_time_ends_where_the_text_ends(spark):
    df = spark.createDataFrame([("2025-02-03T10:00:00\n",)], "t string")
    assert df.select(event_time("t")).first()[0] is None
