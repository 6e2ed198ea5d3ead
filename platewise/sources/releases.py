"""Stored tables that are replaced together and read by key.

A release is a set of tables that belong together. Each table is written to a folder of its own, and
the table of contents last: its success mark is the one switch from the old release to the new one, so
nobody sees half of it. Files of earlier releases stay, and whoever opened them reads on undisturbed.

Tables are Spark's bucketed Parquet tables. Rows with equal keys lie in one bucket, and the key columns
carry Bloom filters, so a request for a few keys opens only their buckets and skips the row groups
that cannot hold them. A join on the key does not shuffle the stored side.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.session import free_unused, last_version, new_version

# Requests for up to so many keys name them in the filter; larger ones are joined.
MOST_KEYS_NAMED = 100
_CONTENTS = "table_name string, path string, columns string, keys array<string>, buckets int, row_count bigint"


def _catalog_name(path: str) -> str:
    return "platewise_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:20]


def _write_by_key(rows: DataFrame, path: str, keys: list[str], buckets: int) -> None:
    """Write ``rows`` to the new folder ``path``, one sorted file per bucket of the keys."""
    writer = (rows.repartition(buckets, *keys).write.format("parquet").option("path", path)
              .option("parquet.bloom.filter.adaptive.enabled", "true").bucketBy(buckets, *keys).sortBy(*keys))
    for key in keys:
        # Parquet writes no Bloom filter for a column that a dictionary covers.
        writer = (writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
                  .option(f"parquet.enable.dictionary#{key}", "false"))
    writer.saveAsTable(_catalog_name(path))


def _open(spark: SparkSession, folder: str, entry) -> DataFrame:
    """A stored table with its buckets known to Spark, also in a session that did not write it."""
    path = f"{folder}/{entry['path']}"
    clustered = ", ".join(f"`{key}`" for key in entry["keys"])
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_catalog_name(path)} ({entry['columns']}) USING parquet "
              f"CLUSTERED BY ({clustered}) SORTED BY ({clustered}) INTO {entry['buckets']} BUCKETS "
              f"LOCATION '{location}'")
    return spark.table(_catalog_name(path))


def contents(spark: SparkSession, folder: str) -> dict:
    """What the newest complete release in ``folder`` holds, by table name; empty without one."""
    newest = last_version(spark, f"{folder}/releases")
    rows = spark.read.schema(_CONTENTS).parquet(newest).collect() if newest else []
    return {row["table_name"]: row for row in rows}


def publish(spark: SparkSession, folder: str, tables: dict[str, tuple[DataFrame, list[str]]],
            buckets: int | None = None) -> dict[str, DataFrame]:
    """Replace tables of ``folder`` at once; returns them as stored.

    ``tables`` gives each table's rows and key columns. A key should have few rows, as they all go
    to one bucket; the number of buckets is that of the session's shuffle partitions unless given.
    Other tables of the folder stay as they are. One job at a time may publish to a folder.
    """
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries, stored = contents(spark, folder), {}
    for name, (rows, keys) in tables.items():
        path = new_version(name)
        _write_by_key(rows, f"{folder}/{path}", keys, count)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        entry = {"table_name": name, "path": path, "columns": columns, "keys": keys, "buckets": count}
        stored[name] = _open(spark, folder, entry)
        entries[name] = entry | {"row_count": stored[name].count()}
        free_unused(spark)  # what is left of making the table
    order = [c.split()[0] for c in _CONTENTS.replace(", ", ",").split(",")]
    listed = spark.createDataFrame([tuple(entry[c] for c in order) for entry in entries.values()], _CONTENTS)
    listed.coalesce(1).write.parquet(new_version(f"{folder}/releases"))
    return stored


def published(spark: SparkSession, folder: str, name: str, since: str = "") -> DataFrame | None:
    """The table ``name`` of the newest release in ``folder``, or None if there is none.

    ``since`` is the name of a version, as ``new_version`` makes them: older tables do not count.
    """
    entry = contents(spark, folder).get(name)
    return _open(spark, folder, entry) if entry and entry["path"].rsplit("/", 1)[1] > since else None


def rows_of_keys(table: DataFrame, keys: DataFrame, key: str, most_named: int = MOST_KEYS_NAMED) -> DataFrame:
    """Rows of ``table`` whose ``key`` stands in the column of that name in ``keys``.

    Few keys become a filter, which prunes buckets and row groups of a published table; more are
    joined. A key without rows gives none, and a null key matches nothing.
    """
    wanted = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    few = [row[0] for row in wanted.limit(most_named + 1).collect()]
    if len(few) <= most_named:
        return table.filter(F.col(key).isin(few)) if few else table.filter(F.lit(False))
    return table.join(wanted, key, "left_semi")
