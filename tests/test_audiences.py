import datetime as dt

from pyspark.sql import functions as F

from shopstream.operators import audiences
from shopstream.plans import jobs
from shopstream.plans.layers import Layers


def exact_overlap(staging):
    users = {}
    for name, (table, day) in audiences.AUDIENCES.items():
        for r in staging[table].select(F.date_trunc("week", day).cast("date").alias("week"), "user_id").distinct().collect():
            users.setdefault(r["week"], {n: set() for n in audiences.AUDIENCES})[name].add(r["user_id"])
    none = dict.fromkeys(audiences.AUDIENCES, set())
    pairs = lambda u, before: [(u["viewers"], u["carters"]), (u["viewers"], u["buyers"]), (u["carters"], u["buyers"]), (u["viewers"], before["viewers"])]
    return {w: [(len(u[n]), len(u[n])) for n in audiences.AUDIENCES]
            + [(len(a & b), len(a | b)) for a, b in pairs(u, users.get(w - dt.timedelta(days=7), none))] for w, u in users.items()}


def test_estimates_stay_close_to_exact_counts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    expected = exact_overlap(Layers.from_folder(spark, folder).staging)
    rows = jobs.audience_overlap(spark, folder).collect()
    assert {r["week_start"] for r in rows} == expected.keys()
    for row in rows:
        for got, (exact, together) in zip(tuple(row)[1:], expected[row["week_start"]]):
            assert abs(got - exact) <= max(0.05 * exact, 0.01 * together, 2)


def test_a_new_day_leaves_other_days_alone(spark, workdir):
    def staging(day, *users):
        rows = spark.createDataFrame([(day, u) for u in users], "day date, user_id string")
        return {table: rows.withColumnRenamed("day", name) for table, name in audiences.AUDIENCES.values()}

    path = f"{workdir}/days"
    monday = dt.date(2025, 2, 3)
    audiences.store_days(audiences.daily_summaries(staging(monday, "a", "b", "")), path)
    files = set(audiences.read_days(spark, path).inputFiles())
    audiences.store_days(audiences.daily_summaries(staging(monday + dt.timedelta(days=7), "b", "c")), path)
    assert files < set(audiences.read_days(spark, path).inputFiles())
    rows = [tuple(r)[1:] for r in audiences.weekly_overlap(audiences.read_days(spark, path)).orderBy("week_start").collect()]
    assert rows == [(3, 3, 3, 3, 3, 3, 0), (2, 2, 2, 2, 2, 2, 1)]
