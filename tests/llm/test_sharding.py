"""The hash tree spreads rows by weight and moves them only into what grew."""

import zlib

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wattrail.llm.queries import sharded_documents
from wattrail.llm.sharding import assign_shards, even_tree, grown_tree, number_slots


def test_shares_follow_weights_and_growth_moves_into_the_new_shard(spark):
    df = spark.range(60_000).withColumn("shard", F.lit("clash"))
    tree = even_tree(24)
    tree["region0"]["rack0"][0] = 3.0
    both = assign_shards(assign_shards(df, "id", tree), "id", grown_tree(tree), "grown")
    counts = {r["shard"]: r["count"] for r in both.groupBy("shard").count().collect()}
    assert sorted(counts) == list(range(24))
    assert all(abs(n - 60_000 * (3 if s == 0 else 1) / 26) < 350 for s, n in counts.items())
    moved = both.where("grown != shard")
    assert [r[0] for r in moved.select("grown").distinct().collect()] == [24]
    assert abs(moved.count() - 60_000 / 27) < 350


def test_a_changed_weight_keeps_other_regions_rows_in_place(spark):
    tree, heavier = even_tree(24), even_tree(24)
    heavier["region1"]["rack2"][8] = 2.0
    both = assign_shards(assign_shards(spark.range(20_000), "id", tree), "id", heavier, "later")
    region = lambda c: F.floor(F.col(c) / 8)
    assert both.where((F.col("shard") != F.col("later")) & (region("later") != 1)).count() == 0


def test_slots_have_no_gaps(spark):
    df = spark.createDataFrame([(i if i else None, i % 3) for i in range(50)], "id long, shard int")
    for shard in range(3):
        slots = sorted(r["slot"] for r in number_slots(df, "shard", "id").where(F.col("shard") == shard).collect())
        assert slots == list(range(len(slots)))


def test_documents(spark):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()}
    rows = sharded_documents(spark, data_dir("sf0.001")).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    assert all(r["grown_shard"] in (r["shard"], 24) for r in rows)
