"""Exact deduplication with an index of live digests that can grow and shrink.

The index is dealt into buckets by digest. A bucket keeps a cuckoo filter, two candidate slots
rows of short fingerprints per digest, beside the full digests it stands for with their owner
(the smallest document id) and the number of documents. A digest the filter does not know is
new without a look at the stored digests; one it seems to know is searched among them.
Filters forget digests as easily as they learn them. A filter that overflows is rebuilt at
twice its size from the stored digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.storage import stored
from platewise.llm.words import SPACE_PATTERN
from platewise.sources.tables import read_table

# Digests per bucket to aim at: a few dozen MB in the task that holds the bucket.
BUCKET_DIGESTS = 200_000
# Rows of one digest are first combined within so many parts of the table.
PARTS = 64
SLOTS = 4
MAX_KICKS = 200
# Stands for a null id, which comes after all others.
NO_ID = (1 << 63) - 1
STATE = "bucket int, digests binary, owners array<long>, counts array<long>, slots binary"


class CuckooFilter:
    """A set of digests in about two bytes each, with insertion, deletion and rare false hits.

    Each digest has a 16-bit fingerprint and two rows of four slots it may lie in; the second
    row follows from the first and the fingerprint, so entries can move without the digest.
    """

    def __init__(self, capacity: int):
        rows = 1
        while rows * SLOTS * 0.9 < max(capacity, SLOTS):
            rows *= 2
        self.rows = rows
        self.slots = [0] * (rows * SLOTS)

    @classmethod
    def load(cls, state: bytes) -> "CuckooFilter":
        out = cls(1)
        out.slots = np.frombuffer(state, "<u2").tolist()
        out.rows = len(out.slots) // SLOTS
        return out

    def dump(self) -> bytes:
        return np.array(self.slots, "<u2").tobytes()

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[4:6], "little") or 1
        first = int.from_bytes(digest[6:14], "little") & (self.rows - 1)
        return mark, first, self._other(first, mark)

    def _other(self, row: int, mark: int) -> int:
        return row ^ (mark * 0x5BD1E995 & (self.rows - 1))

    def __contains__(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        return mark in self.slots[a * SLOTS:a * SLOTS + SLOTS] or mark in self.slots[b * SLOTS:b * SLOTS + SLOTS]

    def _put(self, row: int, mark: int) -> bool:
        for i in range(row * SLOTS, row * SLOTS + SLOTS):
            if not self.slots[i]:
                self.slots[i] = mark
                return True
        return False

    def add(self, digest: bytes) -> bool:
        """Insert a digest. False means overflow: an entry is lost and the filter has to be rebuilt."""
        mark, a, b = self._places(digest)
        if self._put(a, mark) or self._put(b, mark):
            return True
        row = b
        for kick in range(MAX_KICKS):
            i = row * SLOTS + kick % SLOTS
            mark, self.slots[i] = self.slots[i], mark
            row = self._other(row, mark)
            if self._put(row, mark):
                return True
        return False

    def discard(self, digest: bytes) -> None:
        """Remove a digest that was inserted before."""
        mark, a, b = self._places(digest)
        for row in (a, b):
            for i in range(row * SLOTS, row * SLOTS + SLOTS):
                if self.slots[i] == mark:
                    self.slots[i] = 0
                    return


class Bucket:
    """The live digests of one bucket, each with its owner and number of documents.

    Stored digests stay the sorted bytes they are on disk; only one that the filter seems to know is
    searched among them. New ones are kept apart until the bucket is written.
    """

    def __init__(self, state: pd.Series | None = None, expected: int = 0):
        self.new: dict[bytes, list[int]] = {}
        self.filter = CuckooFilter(expected) if state is None else CuckooFilter.load(state["slots"])
        self.stored = np.frombuffer(b"" if state is None else state["digests"], "S32")
        self.owners, self.counts = (np.array([] if state is None else state[c], np.int64) for c in ("owners", "counts"))

    def _place(self, digest: bytes) -> int | None:
        """Where a live digest is stored."""
        i = int(np.searchsorted(self.stored, np.array(digest, "S32")))
        # Compared as raw bytes: NumPy's strings drop zeros at their end.
        return i if self.stored[i:i + 1].tobytes() == digest and self.counts[i] > 0 else None

    def insert(self, digest: bytes, owner: int, documents: int) -> None:
        if digest in self.filter:
            known = self.new.get(digest)
            if known is not None:
                known[:] = min(known[0], owner), known[1] + documents
                return
            i = self._place(digest)
            if i is not None:
                self.owners[i] = min(self.owners[i], owner)
                self.counts[i] += documents
                return
        self.new[digest] = [owner, documents]
        if not self.filter.add(digest):
            self._resize()

    def remove(self, digest: bytes, documents: int) -> None:
        """Take away documents; a digest without any is forgotten. Unknown digests are left alone."""
        if digest not in self.filter:
            return
        if digest in self.new:
            self.new[digest][1] -= documents
            left = self.new[digest][1]
            if left <= 0:
                del self.new[digest]
        else:
            i = self._place(digest)
            if i is None:
                return
            self.counts[i] -= documents
            left = self.counts[i]
        if left <= 0:
            self.filter.discard(digest)

    def rename(self, digest: bytes, owner: int) -> None:
        """Give a live digest another owner."""
        if digest in self.new:
            self.new[digest][0] = owner
        elif digest in self.filter and (i := self._place(digest)) is not None:
            self.owners[i] = owner

    def live(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Digests in order, owners and numbers of documents."""
        keep = self.counts > 0
        changed = np.array(list(self.new.values()), np.int64).reshape(-1, 2)
        digests = np.concatenate([self.stored[keep], np.array(list(self.new), "S32")])
        order = np.argsort(digests, kind="stable")
        return (digests[order], np.concatenate([self.owners[keep], changed[:, 0]])[order],
                np.concatenate([self.counts[keep], changed[:, 1]])[order])

    def _resize(self) -> None:
        data, capacity = self.live()[0].tobytes(), 2 * self.filter.rows * SLOTS
        while True:
            self.filter = CuckooFilter(capacity)
            if all(self.filter.add(data[i:i + 32]) for i in range(0, len(data), 32)):
                return
            capacity *= 2

    def state(self, number: int) -> pd.DataFrame:
        digests, owners, counts = self.live()
        return pd.DataFrame({"bucket": [number], "digests": [digests.tobytes()], "owners": [owners], "counts": [counts],
                             "slots": [self.filter.dump()]})


def normal_digest(text: Column) -> Column:
    """SHA-256 in hex of a text with each run of white space as one space; a null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_PATTERN, " "), 256)


def bucket_of(digest: Column, buckets: int) -> Column:
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(buckets)).cast("int")


def combined(digests: DataFrame, buckets: int) -> DataFrame:
    """(bucket, digest, owner, documents) for (doc_id, digest), up to PARTS rows per digest.

    A digest that a large part of all documents share arrives at its bucket as a few rows.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    return (digests.groupBy(bucket_of(F.col("digest"), buckets).alias("bucket"), F.unhex("digest").alias("digest"),
                            part.alias("part"))
            .agg(F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("owner"), F.count(F.lit(1)).alias("documents")).drop("part"))


def build_index(digests: DataFrame, buckets: int) -> DataFrame:
    """An index of the documents of (doc_id, digest): one row of state per bucket."""
    return update_index(None, combined(digests, buckets))


# What a change does to a digest, in the order in which changes apply.
ADD, REMOVE, RENAME = 1, -1, -2


def update_index(index: DataFrame | None, added: DataFrame, removed: DataFrame | None = None,
                 renamed: DataFrame | None = None) -> DataFrame:
    """The index after insertions, deletions and new owners, all as rows of ``combined``.

    Buckets are worked on side by side, each in one task with its own changes. After a deletion the
    owner stays as it was, even if it is the document deleted; ``delete_documents`` finds a live one.
    """
    changes = added.withColumn("sign", F.lit(ADD))
    for rows, sign in ((removed, REMOVE), (renamed, RENAME)):
        if rows is not None:
            changes = changes.unionByName(rows.withColumn("sign", F.lit(sign)))

    def apply(number: int, state: pd.DataFrame | None, rows: pd.DataFrame) -> pd.DataFrame:
        bucket = Bucket(state.iloc[0]) if state is not None and len(state) else Bucket(expected=len(rows))
        rows = rows.sort_values(["sign", "owner"], ascending=[False, True], kind="stable")
        for digest, owner, n, sign in zip(rows["digest"], rows["owner"], rows["documents"], rows["sign"]):
            if sign == ADD:
                bucket.insert(bytes(digest), int(owner), int(n))
            elif sign == REMOVE:
                bucket.remove(bytes(digest), int(n))
            else:
                bucket.rename(bytes(digest), int(owner))
        return bucket.state(number)

    if index is None:
        return changes.groupBy("bucket").applyInPandas(
            lambda key, rows: apply(int(key[0]), None, rows), STATE)
    return index.groupBy("bucket").cogroup(changes.groupBy("bucket")).applyInPandas(
        lambda key, state, rows: apply(int(key[0]), state, rows), STATE)


def live_digests(index: DataFrame) -> DataFrame:
    """The digests of an index, in hex, with owner and group_size."""
    def rows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for data, owners, counts in zip(part["digests"], part["owners"], part["counts"]):
                yield pd.DataFrame({"digest": [data[i:i + 32].hex() for i in range(0, len(data), 32)],
                                    "owner": owners, "group_size": counts})
    return index.mapInPandas(rows, "digest string, owner long, group_size long")


def deal_anew(index: DataFrame, buckets: int) -> DataFrame:
    """The same index in another number of buckets, so that a growing one keeps fitting its tasks.

    Filters are built from the stored digests; the documents are not read again.
    """
    rows = live_digests(index)
    return update_index(None, rows.select(bucket_of(F.col("digest"), buckets).alias("bucket"),
                                          F.unhex("digest").alias("digest"), "owner",
                                          F.col("group_size").alias("documents")))


def delete_documents(index: DataFrame, removed: DataFrame, live: DataFrame, buckets: int) -> DataFrame:
    """The index without the documents ``removed``; every digest is owned by a document that is still there.

    ``removed`` and ``live``, the documents that stay, have (doc_id, digest). Only digests that lost their
    owner are looked up among the live documents. The index has to be stored, as it is read twice.
    """
    gone = removed.select(F.col("digest").alias("of"), F.coalesce("doc_id", F.lit(NO_ID)).alias("was")).distinct()
    held = live_digests(index)
    orphans = held.join(gone, (held["digest"] == gone["of"]) & (held["owner"] == gone["was"]), "left_semi")
    heirs = combined(live.join(orphans.select("digest"), "digest", "left_semi"), buckets)
    least = heirs.groupBy("bucket", "digest").agg(F.min("owner").alias("owner"), F.lit(0).cast("long").alias("documents"))
    return update_index(index, heirs.limit(0), combined(removed, buckets), least)


def with_first_id(digests: DataFrame) -> DataFrame:
    """Add ``first_id``, the smallest id with an equal digest, to (doc_id, digest).

    The smallest ids are stored before the join, so it reads two plain shuffles, and Spark can
    split the partition of a digest that a large part of all documents share.
    """
    firsts = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "first-ids")
    return digests.join(firsts, "digest")


def find_copies(docs: DataFrame) -> DataFrame:
    """For each document of (doc_id, text), the document that stays of all with an equal text.

    Returns doc_id, keep_id (smallest id of the group), group_size, kept and text_sha256. Texts
    are equal if they are after each run of white space became one space; a null is an empty
    text. Of rows with equal id and text each counts, and each has kept set if the id stays. Rows
    without an id come last: they stay only if no document of the group has an id.
    """
    digests = stored(docs.select("doc_id", normal_digest(F.col("text")).alias("digest")), "text-digests")
    buckets = max(1, -(-digests.count() // BUCKET_DIGESTS))
    groups = live_digests(build_index(digests, buckets))
    return (digests.join(groups, "digest")
            .withColumn("keep_id", F.nullif("owner", F.lit(NO_ID)))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of ``docs`` for each text, all columns: the one with the smallest id.

    Of several rows with this id and text one stays, chosen by a hash of the row.
    """
    copies = stored(find_copies(docs).filter("group_size > 1").groupBy("doc_id", "text_sha256")
                    .agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n")).filter("NOT kept OR n > 1"),
                    "copies")
    # Most tables have no such rows; an empty table of them spares a second look at the texts.
    repeated = stored(copies.filter("kept"), "repeated-rows")
    rows = docs.select("doc_id", normal_digest(F.col("text")).alias("digest"),
                       F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    same = lambda other: rows["doc_id"].eqNullSafe(other["doc_id"]) & (rows["digest"] == other["text_sha256"])
    chosen = (rows.join(repeated, same(repeated), "left_semi").groupBy("doc_id", "digest")
              .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")))
    return (rows.join(copies, same(copies), "left_anti").select("row").union(chosen.select("row"))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns]))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies of one another, and which of each group stays."""
    return find_copies(read_table(spark, root, "documents"))
