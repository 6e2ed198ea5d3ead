"""Quality rules for documents, the chief of them on lines that many documents share.

Menus, notices and other boilerplate come back on document after document of a host. Lines are
normalised and hashed, the distinct documents that hold a line are counted per host, lines that
too large a part of the host's documents hold are removed, and a document that loses more than half its words is rejected.
Identical texts count as one document. Plain rules on length and repetition come first, and the first
document that passes them and holds a frequent line is kept whole, so text that was merely copied
often never vanishes altogether.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.storage import for_texts, stored
from platewise.llm.words import (SPACE_PATTERN, hash_runs, hash_words, join_hashes, slices, split_words)
from platewise.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is boilerplate if more than this part of the distinct texts of a host hold it,
MAX_LINE_SHARE = 0.05
# and more than this number of them, as a few texts say little about a host.
MIN_DOCUMENTS_PER_LINE = 5
# A document is depleted when removed lines held more than this part of its words.
MAX_REMOVED = 0.5
_SYMBOLS = np.zeros(256, dtype=np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    """Hash of a line in lower case, without outer white space, inner runs as one space."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, SPACE_PATTERN, " "))))


def _repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line of the text."""
    full = F.filter(_lines(text), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (F.size(full) - F.size(F.array_distinct(full))).cast("long")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the word figures of each text to the other columns of its row."""
    for batch in batches:
        texts = batch.column("text")
        for first, end in slices(texts):
            words = split_words(texts[first:end])
            counts, rows = words.counts, words.rows
            starts_char = (words.data & 0xC0) != 0x80
            chars = np.concatenate([[0], np.cumsum(starts_char)])
            symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[words.data])])[words.offsets]
            word_chars = np.bincount(rows, chars[words.ends] - chars[words.starts], len(counts))
            columns = {name: batch.column(name)[first:end] for name in batch.schema.names if name != "text"}
            yield pa.RecordBatch.from_pydict(columns | {
                "n_words": counts.astype(np.int64), "word_chars": word_chars.astype(np.int64),
                "n_symbols": np.diff(symbols), "n_repeat_words": _repeated_words(words, counts)})


def _repeated_words(words, counts: np.ndarray) -> np.ndarray:
    """Words of each row that lie in a run of three words found twice or more in the row."""
    n = len(words.rows)
    if n < 3:
        return np.zeros(len(counts), np.int64)
    runs = join_hashes(hash_runs(hash_words(words), 3), words.rows.astype(np.uint64))
    at = np.flatnonzero(np.arange(n) + 3 <= words.row_ends())
    order = at[np.argsort(runs[at], kind="stable")]
    same = runs[order][1:] == runs[order][:-1]
    twice = np.zeros(len(order), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    hit = np.zeros(n + 2, dtype=bool)
    for shift in range(3):
        hit[order[twice] + shift] = True
    return np.bincount(words.rows[hit[:n]], minlength=len(counts))


def text_figures(docs: DataFrame) -> DataFrame:
    """Word figures of each document of (doc_id, host, text), and whether it fails the base rules."""
    text = F.coalesce(F.col("text"), F.lit(""))
    kind = lambda name: docs.schema[name].dataType.simpleString()
    failed = (F.col("n_words") < MIN_WORDS) | \
             (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (for_texts(docs).select("doc_id", "host", F.xxhash64(text).alias("text_key"),
                                   _repeated_lines(text).alias("n_dup_lines"), text.alias("text"))
            .mapInArrow(_count, f"doc_id {kind('doc_id')}, host {kind('host')}, text_key long, n_dup_lines long, "
                                "n_words long, word_chars long, n_symbols long, n_repeat_words long")
            .withColumn("base_failed", failed))


def frequent_lines(docs: DataFrame, figures: DataFrame, limit: int = MIN_DOCUMENTS_PER_LINE,
                   max_share: float = MAX_LINE_SHARE) -> DataFrame:
    """(doc_id, host, text_key, hits): the frequent lines of each document that has any.

    A line is frequent if more than ``limit`` distinct texts of a host and more than ``max_share``
    of them hold it. A share gives hosts of any size the same verdict. Hits are structs of at (the
    place in the text), line and words. Counts are combined before the shuffle, so a line on
    every document is no burden to a single task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = lambda x: F.regexp_count(x, F.lit(r"[^\x20\x09-\x0D]+"))
    lines = (docs.select("doc_id", "host", F.xxhash64(text).alias("text_key"),
                         F.posexplode(F.transform(_lines(text), lambda x: F.struct(
                             _line_hash(x).alias("line"), words(x).alias("words")))).alias("at", "x"))
             .select("doc_id", "host", "text_key", "at", "x.line", "x.words").filter("words > 0"))
    texts = stored(figures.groupBy(F.col("host").alias("of")).agg(F.count_distinct("text_key").alias("texts")),
                   "host-texts")
    # Few lines are this frequent. Stored, their size is known, and Spark sends them to the
    # documents' lines instead of shuffling those, if they are small enough.
    frequent = stored(lines.groupBy("host", "line").agg(F.count_distinct("text_key").alias("documents"))
                      .filter(F.col("documents") > limit)
                      .join(texts, F.col("host").eqNullSafe(F.col("of")))
                      .filter(F.col("documents") > max_share * F.col("texts"))
                      .select("of", F.col("line").alias("known")), "frequent-lines")
    return (lines.join(frequent, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("known")))
            .groupBy("doc_id", "host", "text_key").agg(F.collect_set(F.struct("at", "line", "words")).alias("hits")))


def _same(x: DataFrame, y: DataFrame) -> Column:
    """Whether two rows are of one document."""
    return x["doc_id"].eqNullSafe(y["doc_id"]) & x["host"].eqNullSafe(y["host"]) & (x["text_key"] == y["text_key"])


def judge(docs: DataFrame, limit: int = MIN_DOCUMENTS_PER_LINE, max_removed: float = MAX_REMOVED,
          max_share: float = MAX_LINE_SHARE) -> DataFrame:
    """Figures and verdict for each document of (doc_id, host, text).

    Returns doc_id, host, text_key, n_dup_lines, n_words, word_chars, n_symbols, n_repeat_words,
    base_failed, gone (the hashes of its removed lines, or null), removed_share (part of its words in
    them) and kept. The first text of a host that passes the base rules and has a frequent line loses
    no lines at all, so it cannot be depleted and the line stays in the corpus. A null text is empty and
    fails the base rules, a null host is a host of its own. Repeated rows get equal verdicts.
    """
    figures = stored(text_figures(docs), "text-figures")
    hits = frequent_lines(docs, figures, limit, max_share)
    found = stored(figures.join(hits, _same(figures, hits), "left").select(*[figures[c] for c in figures.columns], "hits"),
                   "line-hits")
    whole = stored(found.filter(~F.col("base_failed"))
                   .select("doc_id", "host", "text_key", F.explode("hits.line").alias("line"))
                   .groupBy("host", "line").agg(F.min(F.struct("doc_id", "text_key"))["text_key"].alias("first_text"))
                   .select(F.col("host").alias("of"), "first_text").distinct(), "whole-texts")
    lost = F.aggregate("gone", F.lit(0).cast("long"), lambda n, x: n + x["words"])
    return (found.join(whole, F.col("host").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("first_text")), "left")
            .withColumn("gone", F.when(F.col("first_text").isNull(), F.col("hits")))
            .withColumn("removed_share", F.coalesce(F.try_divide(lost, "n_words"), F.lit(0.0)))
            .withColumn("gone", F.col("gone.line"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("removed_share") <= max_removed))
            .drop("hits", "of", "first_text"))


def clean_documents(docs: DataFrame, host: str = "source", limit: int = MIN_DOCUMENTS_PER_LINE,
                    max_removed: float = MAX_REMOVED, max_share: float = MAX_LINE_SHARE) -> DataFrame:
    """The documents that pass, without the lines above the limit, in the columns of ``docs``."""
    named = docs.select("doc_id", F.col(host).alias("host"), "text")
    passed = (judge(named, limit, max_removed, max_share).filter("kept")
              .select("doc_id", "host", "text_key", "gone").dropDuplicates(["doc_id", "host", "text_key"]))
    rows = docs.select("doc_id", F.col(host).alias("host"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"),
                       F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    rest = F.filter(_lines(F.col("row.text")), lambda x: ~F.array_contains("gone", _line_hash(x)))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(rest, "\n"))
    return (rows.join(passed, _same(rows, passed))
            .select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdict of every document, with its source as the host."""
    docs = read_table(spark, root, "documents").select("doc_id", F.col("source").alias("host"), "text")
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_share")
