"""Row numbering: global (over a whole table) and per group (top-n)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.session import materialize

# monotonically_increasing_id() packs the partition index above bit 33.
_PARTITION_SHIFT = 1 << 33


def number_rows(df: DataFrame, order: list[Column], name: str = "rank_no",
                start: int = 1, partitions: int | None = None, spread_ties: bool = False) -> DataFrame:
    """Add ``name`` (bigint) = position of each row in ``order``, counting from ``start``.

    A window without a partition key would sort the whole table in one task. Instead the
    rows are range-partitioned on the full order, sorted inside each partition and given a
    position there; the partitions' row counts (one small row per partition) then give each
    partition its offset. The tagged rows are stored so that recomputation cannot
    shift a number. ``order`` should be total (ending in a key) for a repeatable result;
    rows equal in every order column get consecutive numbers in some order.

    With ``spread_ties`` the rows first get a unique tag that ends the order, so a run of
    identical rows (a heavily repeated record) is split over several range partitions
    instead of landing in one.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spread_ties:
        df = materialize(df.withColumn("_tie", F.monotonically_increasing_id()))
        order = list(order) + [F.col("_tie")]
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(ranged
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_pos", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition: a bounded broadcast.
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    within = F.col("_pos") - F.col("_pid").cast("long") * F.lit(_PARTITION_SHIFT)
    return (numbered
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + within + F.lit(start)).cast("bigint"))
            .drop("_pid", "_pos", "_offset", "_tie"))


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int | None,
                    name: str = "rank_no") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` with a 1-based ``name``.

    Ties are cut, not shared. With a literal ``n`` Spark applies a per-partition group
    limit before the shuffle, so a large group never travels whole. ``n=None`` keeps all.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    if n is not None:
        ranked = ranked.filter(F.col(name) <= n)
    return ranked


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "rank_no") -> DataFrame:
    """Global top ``n`` rows in ``order`` with a 1-based ``name``.

    ``orderBy().limit()`` runs as a partial top-n per partition plus a final merge of at
    most n rows per partition, so only n rows ever meet in one task.
    """
    head = df.orderBy(*order).limit(n)
    # The n rows are numbered after the limit; the window sees at most n rows.
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
