"""Removal of passages that repeat across documents, by suffix trees over words.

Every word starts a suffix of its document. Two documents share a passage of 50 words exactly
if two of their suffixes share a prefix of 50 words, so the inner nodes of a suffix tree at that
depth are the repeats. The tree of a whole corpus fits nowhere; it is cut into subtrees by
prefixes, short ones where few suffixes begin alike and longer ones where many do. Spark's range
partitioning picks these prefixes from the suffixes themselves, and sorting a partition puts its
subtree in order: each node is a run of neighbours, read once from left to right.

Edges of the tree are hashes of word runs, so a suffix is three numbers rather than its words.
Only suffixes that may repeat enter it. A passage shared by two documents has the same smallest
10-word run in both; a first pass over all texts finds the runs that occur in different texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.exact_dedup import with_first_id
from platewise.llm.storage import for_texts, stored
from platewise.llm.words import Words, hash_runs, hash_words, mix, sliding_min, slices, split_words
from platewise.sources.tables import read_table

WINDOW = 50
# Words of the runs that pick suffixes, and of the tree's upper and middle edges.
SEED_WORDS = 10
MIDDLE_WORDS = 25


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the starts of whole windows, and the smallest seed run of every window."""
    hashes = hash_words(words)
    starts = np.flatnonzero(np.arange(len(hashes)) + window <= words.row_ends())
    seeds = sliding_min(hash_runs(hashes, min(SEED_WORDS, window)), window - min(SEED_WORDS, window) + 1)
    return hashes, starts, seeds.view(np.int64)


def seeds_of(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The seed runs of each text of (doc_id, text_key, text): (doc_id, text_key, seed)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in slices(batch.column("text")):
                words = split_words(batch.column("text")[first:end])
                _, starts, seeds = _windows(words, window)
                rows, seeds = words.rows[starts], seeds[starts]
                new = np.ones(len(starts), bool)
                new[1:] = (seeds[1:] != seeds[:-1]) | (rows[1:] != rows[:-1])
                take = pa.array(rows[new] + first)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(take), batch.column("text_key").take(take),
                                                  pa.array(seeds[new])], ["doc_id", "text_key", "seed"])

    return for_texts(docs).mapInArrow(run, "doc_id long, text_key long, seed long")


def suffixes_of(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The suffixes of (doc_id, text, seeds) that may repeat: (upper, lower, doc_id, at, again, spread).

    ``upper`` holds the tree's edges down to 25 words, ``lower`` the one down to the window's end;
    ``at`` is the first word. Where a document repeats itself, its equal suffixes are one row, and
    ``again`` lists the first words of the others. Of equal suffixes in one batch only the smallest document's goes
    into the tree. The others are repeats already and pass by it: for them ``upper`` and ``lower``
    are random, so that they spread, and ``spread`` is set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("seeds").is_valid())
            for first, end in slices(batch.column("text")):
                part = batch.slice(first, end - first)
                words = split_words(part.column("text"))
                hashes, starts, seeds = _windows(words, window)
                known = part.column("seeds")
                keys = mix(known.flatten().to_numpy().view(np.uint64))
                keys += np.repeat(np.arange(len(part)), known.value_lengths().to_numpy()).astype(np.uint64)
                rows = words.rows[starts]
                mine = mix(seeds[starts].view(np.uint64)) + rows.astype(np.uint64)
                starts, rows = (x[np.isin(mine, keys)] for x in (starts, rows))
                yield _combine(hashes, starts, rows, part.column("doc_id").to_numpy(), words, window)

    return docs.mapInArrow(run, "upper long, lower long, doc_id long, at int, again array<int>, spread boolean")


def _combine(hashes: np.ndarray, starts: np.ndarray, rows: np.ndarray, ids: np.ndarray, words: Words,
             window: int) -> pa.RecordBatch:
    top = hash_runs(hashes, min(SEED_WORDS, window))[starts]
    middle = hash_runs(hashes, min(MIDDLE_WORDS, window))[starts]
    whole = hash_runs(hashes, window)[starts]
    upper = (top & np.uint64(0xFFFFFFFF00000000)) | (middle >> np.uint64(32))
    docs = ids[rows]
    at = starts - np.searchsorted(words.rows, rows)
    order = np.lexsort((at, docs, whole, upper))
    upper, whole, docs, at = upper[order], whole[order], docs[order], at[order]
    node = np.ones(len(order), bool)
    node[1:] = (upper[1:] != upper[:-1]) | (whole[1:] != whole[:-1])
    smallest = docs[np.flatnonzero(node)][np.cumsum(node) - 1] if len(order) else docs
    own = node.copy()
    own[1:] |= docs[1:] != docs[:-1]
    again = _further(at, own)
    upper, whole, docs, at, smallest = (x[own] for x in (upper, whole, docs, at, smallest))
    later = docs > smallest
    salt = mix(docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + at.astype(np.uint64))
    upper, whole = np.where(later, salt, upper), np.where(later, mix(salt), whole)
    return pa.RecordBatch.from_arrays([pa.array(upper.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(docs),
                                       pa.array(at.astype(np.int32)), again, pa.array(later)],
                                      ["upper", "lower", "doc_id", "at", "again", "spread"])


def _further(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each run of ``values`` that begins at a ``first``, the list of its other values; null if there are none."""
    sizes = np.diff(np.append(np.flatnonzero(first), len(values))) - 1
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[~first].astype(np.int32)), mask=pa.array(sizes == 0))


def repeated_windows(suffixes: DataFrame) -> DataFrame:
    """(doc_id, at) of each window that also starts in a document with a smaller id.

    A partition holds whole subtrees, sorted. A node as deep as the window is a run of equal
    suffixes, the smallest document first; all others of the run repeat it. A run may go on in
    the next batch, so its node and first document are carried over; nothing else is kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper_before = lower_before = first_before = None
        for batch in batches:
            upper, lower, docs, at = (batch.column(i).to_numpy() for i in range(4))
            if not len(docs):
                continue
            spread = batch.column("spread").to_numpy(zero_copy_only=False)
            node = np.ones(len(docs), bool)
            node[1:] = (upper[1:] != upper[:-1]) | (lower[1:] != lower[:-1])
            firsts = docs[np.flatnonzero(node)]
            if upper[0] == upper_before and lower[0] == lower_before:
                firsts[0] = first_before
            first = firsts[np.cumsum(node) - 1]
            upper_before, lower_before, first_before = upper[-1], lower[-1], first[-1]
            found = spread | (docs > first)
            again = batch.column("again").filter(pa.array(found))
            more = again.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([docs[found], np.repeat(docs[found], more)])),
                 pa.array(np.concatenate([at[found], again.flatten().to_numpy()]))], ["doc_id", "at"])

    return (suffixes.repartitionByRange("upper", "lower").sortWithinPartitions("upper", "lower", "doc_id")
            .mapInArrow(run, "doc_id long, at int"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Take every passage of ``window`` words out of all documents but the first that has it.

    ``docs`` has doc_id (a whole number) and text. Returns doc_id, n_words, n_removed, repeats and
    kept_text: the words that stay, joined by single spaces. A word goes if a window that covers it
    also starts in a document with a smaller id; windows are judged on the texts as given. ``repeats``
    lists the repeated passages as (first, end) in words, the end exclusive. Each is as long as can be:
    all windows within it repeat, and one word more on either side would add one that does not.

    A null text is empty, a text shorter than the window stays whole. Rows without an id neither
    lose nor take words. Where an id stands on different texts, its rows stay whole; repeated
    rows are treated alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"),
                        text.alias("text"))
    # Exact copies: the first document of a text speaks for all of them in the tree.
    ids = keyed.select("doc_id", F.sha2("text", 256).alias("digest")).filter("doc_id IS NOT NULL")
    known = stored(with_first_id(ids).groupBy("doc_id")
                   .agg(F.min("first_id").alias("first_id"), F.count_distinct("digest").alias("texts"))
                   .filter("texts > 1 OR first_id < doc_id"), "copied-texts")

    seeds = stored(seeds_of(keyed.filter("doc_id IS NOT NULL"), window), "seeds")
    shared = (seeds.groupBy("seed").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"))
              .filter("a <> b").select("seed"))
    of_docs = (seeds.join(shared, "seed").join(known, "doc_id", "left_anti")
               .groupBy("doc_id").agg(F.collect_set("seed").alias("seeds")))

    texts = keyed.select("doc_id", "text")
    suffixes = suffixes_of(texts.join(of_docs, "doc_id", "left").select("doc_id", "text", "seeds"), window)
    found = repeated_windows(suffixes).groupBy("doc_id").agg(F.collect_list("at").alias("found"))
    marks = (found.join(known, "doc_id", "full")
             .select("doc_id", "found", F.coalesce(F.col("texts") == 1, F.lit(False)).alias("copied")))
    return texts.join(marks, "doc_id", "left").select("doc_id", "text", "found", "copied").mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, "
        "repeats array<struct<first: int, end: int>>, kept_text string")


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in slices(batch.column("text")):
                part = batch.slice(first, end - first)
                yield _keep_words(part, split_words(part.column("text")), window)
    return run


def _keep_words(part: pa.RecordBatch, words: Words, window: int) -> pa.RecordBatch:
    """The words of each text that no found window covers; a copied text has only found windows."""
    counts = words.counts
    starts_of = np.cumsum(counts) - counts
    found = part.column("found")
    rows = np.repeat(np.arange(len(part)), found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    copied = part.column("copied").fill_null(False).to_numpy(zero_copy_only=False)
    hit = copied[words.rows] & (np.arange(len(words.rows)) + window <= words.row_ends())
    hit[starts_of[rows] + found.flatten().to_numpy()] = True
    hits = np.flatnonzero(hit)
    cover = np.zeros(len(hit) + 1, np.int64)
    cover[hits] += 1
    cover[hits + window] -= 1
    gone = np.cumsum(cover[:-1]) > 0
    removed = np.bincount(words.rows[gone], minlength=len(part))

    # Bytes to keep: those of words that stay, and one space after each but the text's last.
    stay = np.flatnonzero(~gone)
    edges = np.zeros(len(words.data) + 2, np.int8)
    edges[words.starts[stay]] += 1
    edges[words.ends[stay]] -= 1
    keep = np.cumsum(edges[:-2], dtype=np.int8).astype(bool)
    data = words.data.copy()
    last = np.ones(len(stay), bool)
    last[:-1] = words.rows[stay][1:] != words.rows[stay][:-1]
    gaps = words.ends[stay[~last]]
    keep[gaps], data[gaps] = True, 0x20
    ends = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    kept = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep]))
    return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts.astype(np.int64)),
                                       pa.array(removed.astype(np.int64)), _passages(hits, words.rows, starts_of, window),
                                       kept.cast(pa.string())],
                                      ["doc_id", "n_words", "n_removed", "repeats", "kept_text"])


def _passages(hits: np.ndarray, row_of: np.ndarray, starts_of: np.ndarray, window: int) -> pa.Array:
    """Join found windows that follow one another word by word into (first, end), a list per text."""
    rows = row_of[hits]
    edge = np.ones(len(hits) + 1, bool)
    edge[1:-1] = (hits[1:] != hits[:-1] + 1) | (rows[1:] != rows[:-1])
    first, last = edge[:-1], edge[1:]
    begin = (hits - starts_of[rows])[first].astype(np.int32)
    end = (hits - starts_of[rows])[last].astype(np.int32) + np.int32(window)
    offsets = np.concatenate([[0], np.cumsum(np.bincount(rows[first], minlength=len(starts_of)))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(begin), pa.array(end)],
                                                                                  ["first", "end"]))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document keeps once passages of earlier documents are gone, as a digest."""
    return (remove_repeats(read_table(spark, root, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))
