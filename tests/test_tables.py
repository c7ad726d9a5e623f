import pytest
from pyspark.sql import functions as F
from shopstream.sources import tables


def test_upsert_replaces_inserts_and_is_idempotent(spark, workdir):
    path = f"{workdir}/t"
    tables.upsert_table(spark, path, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), "k")
    updates = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    tables.upsert_table(spark, path, updates, "k")
    first = sorted(tuple(r) for r in tables.read_table(spark, path).collect())
    assert first == [("a", 1), ("b", None), ("c", 3)]
    tables.upsert_table(spark, path, updates, "k")
    assert sorted(tuple(r) for r in tables.read_table(spark, path).collect()) == first


def test_upsert_rejects_null_or_repeated_keys(spark, workdir):
    bad = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    with pytest.raises(tables.KeyViolationError):
        tables.upsert_table(spark, f"{workdir}/t", bad, "k")
    nulls = spark.createDataFrame([(None, 1)], "k string, v int")
    with pytest.raises(tables.KeyViolationError):
        tables.upsert_table(spark, f"{workdir}/t", nulls, "k")


def test_failed_write_leaves_previous_version_readable(spark, workdir):
    path = f"{workdir}/t"
    tables.write_table(spark.createDataFrame([("a", 1)], "k string, v int"), path)
    boom = spark.createDataFrame([("x", 0)], "k string, v int").select(
        "k", F.raise_error(F.lit("failure during write")).cast("int").alias("v"))
    with pytest.raises(Exception):
        tables.write_table(boom, path)
    assert [tuple(r) for r in tables.read_table(spark, path).collect()] == [("a", 1)]
