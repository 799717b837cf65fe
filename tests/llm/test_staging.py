"""Shared tables and the sieve before large joins."""

from __future__ import annotations

from salescope.llm.staging import sifted, stored


def test_sifted_keeps_all_matches_and_drops_most_others(spark):
    rows = spark.range(-5000, 5000).selectExpr("id AS node", "'t' AS text")
    keys = spark.range(0, 5000, 7).selectExpr("id AS node")
    left = sifted(rows, keys, "node")
    assert left.columns == ["node", "text"]
    assert left.join(keys, "node").count() == keys.count()
    assert left.count() < keys.count() + 50


def test_stored_tables_read_back_equal(spark):
    rows = spark.range(10).selectExpr("id", "array(id) AS a", "CAST(NULL AS string) AS s")
    assert stored(rows, "test").orderBy("id").collect() == rows.orderBy("id").collect()
