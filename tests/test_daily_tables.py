import datetime as dt
import random

import pytest

from shopstream.sources.daily_tables import DAY, read_days, replace_days, upsert_days

SCHEMA = "id string, at timestamp, value int"


def files_by_day(spark, path):
    found = {}
    for file in read_days(spark, path, SCHEMA).inputFiles():
        found.setdefault(file.split("stored_day=")[1][:10], set()).add(file)
    return found


def rows_of(spark, path):
    return {r["id"]: (r["at"], r["value"]) for r in read_days(spark, path, SCHEMA).collect()}


def test_updates_follow_a_dictionary_and_leave_other_days_alone(spark, workdir):
    pick, path, expected = random.Random(5), f"{workdir}/table", {}
    start = dt.datetime(2025, 2, 3)
    for batch in range(6):
        days = range(10) if batch == 0 else [pick.randint(0, 9), pick.randint(0, 9)]
        rows = {f"k{pick.randint(0, 60)}": (start + dt.timedelta(days=pick.choice(days), hours=pick.randint(0, 23)), batch) for _ in range(40 if batch == 0 else 8)}
        before = files_by_day(spark, path) if batch else {}
        touched = {at.date() for at, _ in rows.values()} | {expected[k][0].date() for k in rows if k in expected}
        written = upsert_days(path, spark.createDataFrame([(k, *v) for k, v in rows.items()], SCHEMA), "id", "at")
        expected |= rows
        assert rows_of(spark, path) == expected and set(written) == touched
        after = files_by_day(spark, path)
        assert all(after[d] == files for d, files in before.items() if dt.date.fromisoformat(d) not in touched)


def test_a_day_can_lose_all_its_rows(spark, workdir):
    path, early, late = f"{workdir}/table", dt.datetime(2025, 2, 3), dt.datetime(2025, 2, 5)
    upsert_days(path, spark.createDataFrame([("a", early, 1), ("b", late, 1)], SCHEMA), "id", "at")
    moved = spark.createDataFrame([("a", late, 2)], SCHEMA)
    for _ in range(2):
        upsert_days(path, moved, "id", "at")
        assert rows_of(spark, path) == {"a": (late, 2), "b": (late, 1)}
    assert upsert_days(path, moved.limit(0), "id", "at") == []


def test_a_failed_upsert_changes_nothing_and_can_be_repeated(spark, workdir):
    path, early, late = f"{workdir}/table", dt.datetime(2025, 2, 3), dt.datetime(2025, 2, 5)
    upsert_days(path, spark.createDataFrame([("a", early, 1), ("b", early, 1)], SCHEMA), "id", "at")
    moved, seen = spark.createDataFrame([("a", late, 2)], SCHEMA), []

    def fail_once(rows, days):
        seen.append((sorted(r["id"] for r in rows.collect()), days))
        if len(seen) == 1:
            raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        upsert_days(path, moved, "id", "at", follow=fail_once)
    assert rows_of(spark, path) == {"a": (early, 1), "b": (early, 1)}
    upsert_days(path, moved, "id", "at", follow=fail_once)
    assert rows_of(spark, path) == {"a": (late, 2), "b": (early, 1)}
    assert seen[0] == seen[1] == (["a", "b"], [early.date(), late.date()])


def test_only_rows_with_new_copies_are_merged(spark, workdir):
    path, day = f"{workdir}/table", dt.datetime(2025, 2, 3)
    upsert_days(path, spark.createDataFrame([(k, day, 1) for k in "abc"], SCHEMA), "id", "at")
    seen = []

    def merge(stored, new):
        seen.extend(r["id"] for r in stored.collect())
        return new

    upsert_days(path, spark.createDataFrame([("b", day, 2), ("d", day, 2)], SCHEMA), "id", "at", merge)
    assert seen == ["b"]
    assert rows_of(spark, path) == {"a": (day, 1), "b": (day, 2), "c": (day, 1), "d": (day, 2)}


def test_very_many_new_copies_are_merged_by_a_shuffle(spark, workdir, monkeypatch):
    path, day = f"{workdir}/table", dt.datetime(2025, 2, 3)
    monkeypatch.setattr("shopstream.sources.daily_tables.BROADCAST_KEYS", 1)
    upsert_days(path, spark.createDataFrame([(k, day, 1) for k in "abc"], SCHEMA), "id", "at")
    upsert_days(path, spark.createDataFrame([(k, day, 2) for k in "bcd"], SCHEMA), "id", "at")
    assert rows_of(spark, path) == {"a": (day, 1), "b": (day, 2), "c": (day, 2), "d": (day, 2)}


def test_rows_read_by_day_are_stored_as_they_are(spark, workdir):
    days = [dt.datetime(2025, 2, d) for d in (3, 4, 5)]
    upsert_days(f"{workdir}/table", spark.createDataFrame([(f"k{i}", days[i % 3], i) for i in range(30)], SCHEMA), "id", "at")
    rows = read_days(spark, f"{workdir}/table", SCHEMA).where("value < 20")
    replace_days(f"{workdir}/copy", rows, [d.date() for d in days], read_by_day=True)
    assert rows_of(spark, f"{workdir}/copy") == {f"k{i}": (days[i % 3], i) for i in range(20)}
    assert DAY in rows.columns and all(len(files) == 1 for files in files_by_day(spark, f"{workdir}/copy").values())
