"""Sharding by rendezvous hashing: every record goes to the shard that scores highest for it.

A record's score on a shard depends on the record's key, the shard's number and its weight
alone. A new shard therefore takes over only the records it wins itself, and a removed shard's
records spread over the others; no other record moves. Shards receive rows in proportion to
their weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.sources.tables import read_table

SHARDS = 16
# Rows of a shard are numbered within so many cells, each small enough to sort in one task.
CELLS = 4096


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of each ``key`` among ``len(weights)`` shards.

    With u uniform in (0, 1) from a hash of key and shard, the largest ln(u) / weight wins a
    shard in proportion to its weight. A null key is a key like any other. Equal keys share a
    shard. A shard of weight 0 gets nothing; one weight at least has to be above 0.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("one shard at least needs a weight above 0")
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
            uniform = (bits.cast("double") + 0.5) / float(1 << 53)
            # Between equal scores the smaller shard number wins.
            scores.append(F.struct((F.log(uniform) / F.lit(float(weight))).alias("score"),
                                   F.lit(-shard).alias("shard")))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return (-best["shard"]).cast("int")


def number_in_shards(rows: DataFrame, keys: DataFrame, order: Sequence[Column], cells: int = CELLS) -> DataFrame:
    """Add ``slot``, which counts the rows of each ``shard`` from 0 without gaps.

    ``keys`` holds the columns ``shard`` and ``key`` of the same rows, as cheap to read as can
    be; ``rows`` holds them besides its own columns. Each shard is dealt into ``cells`` by a
    hash of the key. The sizes of all cells, at most shards x cells rows, give each cell's
    first slot; the rows are then numbered cell by cell in ``order``, so no task sorts a whole
    shard.
    """
    cell = F.pmod(F.xxhash64(F.col("key").cast("string"), F.lit("cell")), F.lit(cells)).cast("int")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (keys.groupBy("shard", cell.alias("cell")).agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("shard", "cell").orderBy(*order)
    # At most shards x cells rows of three numbers: a bounded broadcast.
    return (rows.withColumn("cell", cell)
            .join(F.broadcast(firsts), ["shard", "cell"])
            .withColumn("slot", F.col("first") + F.row_number().over(within) - 1)
            .drop("cell", "first"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place each document in one of ``shards`` equal shards by its ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, law ('key'), shard,
    slot (the row's place in its shard, from 0 without gaps) and grown_shard, the shard it
    would have with one shard more. A null text is empty. Rows that share an id share a shard
    and have slots of their own; which of two identical rows comes first is not fixed. An
    empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    shard = shard_of(F.col("doc_id"), [1.0] * shards)
    rows = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard.alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
        F.col("doc_id").alias("key"))
    keys = docs.select(shard.alias("shard"), F.col("doc_id").alias("key"))
    order = [F.col("key"), F.col("size"), F.col("text_crc32")]
    return (number_in_shards(rows, keys, order)
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, for writing training shards of equal share."""
    return shard_documents(read_table(spark, root, "documents"))
