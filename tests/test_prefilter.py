"""Rows split by a bitmap of keys: no partner is ever missed."""

from pyspark.sql import functions as F

from tunestack.operators.prefilter import split_by_keys


def test_partners_are_never_missed_and_few_others_come_along(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("a"), F.concat(F.lit("n "), "id").alias("dotted.name"))
    keys = rows.filter("a % 50 = 7 or a is null").select("a")
    near, far = split_by_keys(rows, keys, ["a"], bits=1 << 20)
    found = {r.a for r in near.collect()}
    assert {r.a for r in keys.collect()} <= found and len(found) < 450
    assert near.count() + far.count() == 20_000 and near.columns == far.columns == rows.columns
    assert not found & {r.a for r in far.collect()}


def test_without_keys_no_row_may_have_a_partner_and_a_full_bitmap_keeps_all(spark):
    rows = spark.range(100)
    near, far = split_by_keys(rows, rows.limit(0), ["id"])
    assert (near.count(), far.count()) == (0, 100)
    near, far = split_by_keys(rows, rows.unionByName(spark.range(10_000)), ["id"], bits=64)
    assert (near.count(), far.count()) == (100, 0)
