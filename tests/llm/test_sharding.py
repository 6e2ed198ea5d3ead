from __future__ import annotations

import zlib
from collections import Counter

from platewise.llm import sharding
from pyspark.sql import functions as F
from tests.llm.cases import COLUMNS, corpus, frame, saved


def test_documents(spark, tmp_path):
    rows = corpus(4, 200)
    got = sharding.document_shards(spark, saved(spark, rows, tmp_path)).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert Counter(r["doc_id"] for r in got) == Counter(list(texts))
    slots = {}
    for r in got:
        assert r["size"] == len(texts[r["doc_id"]]) + 1 and r["text_crc32"] == zlib.crc32(texts[r["doc_id"]])
        assert r["grown_shard"] in (r["shard"], 16) and 0 <= r["shard"] < 16
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_weights_and_moves(spark):
    keys = spark.range(40000)
    share = lambda w: Counter(r[0] for r in keys.select(sharding.shard_of(F.col("id"), w)).collect())
    got = share([1, 2, 0, 5])
    assert 2 not in got and all(abs(got[s] / 40000 - w / 8) < 0.015 for s, w in ((0, 1), (1, 2), (3, 5)))
    moved = keys.select(sharding.shard_of(F.col("id"), [1] * 8).alias("a"), sharding.shard_of(F.col("id"), [1] * 9).alias("b"))
    moved = moved.filter("a <> b").collect()
    assert {r["b"] for r in moved} == {8} and abs(len(moved) / 40000 - 1 / 9) < 0.015


def test_odd_rows(spark):
    assert sharding.shard_documents(spark.createDataFrame([], COLUMNS)).count() == 0
    rows = [(None, None, "", "", 0), (None, "a", "", "", 0), (1, "a", "", "", 0), (1, "a", "", "", 0)]
    got = sharding.shard_documents(frame(spark, rows).withColumn("shard", F.lit("x"))).collect()
    assert len(got) == 4 and len({(r["shard"], r["slot"]) for r in got}) == 4
