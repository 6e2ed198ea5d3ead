"""How the filters of a corpus interact: what each one removes, whatever order they run in.

Every document is reduced to a mask of the filters it fails. Counts per part of the corpus and mask
make a small decision diagram: each level asks for one filter, the left branch leads to documents
that pass it, the right branch to those that fail, and equal branches are one node. The leftmost path
shows what every filter removes in the diagram's order. Swapping neighbouring levels turns one
order into the next, so all orders are visited without counting documents again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.storage import for_texts, stored
from platewise.llm.words import hash_words, slices, split_words
from platewise.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = b"#$%&*|"
MEASURES = ["documents", "good", "toxic"]

_COPY = 1 << FILTERS.index("E")
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


# --- the diagram -----------------------------------------------------------------------

class Diagram:
    """Counts of failure masks as a decision diagram with one level per filter.

    A node is (left, right) with the branches of documents that pass and fail the level's filter; a
    leaf is a tuple of counts. Equal nodes are one object, so work on a node is done once.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], levels: int):
        self.order = list(range(levels))
        self._nodes: dict = {}
        self._leaves: dict = {}
        self._nothing = tuple(0 for _ in next(iter(counts.values()), (0,)))
        self.total = cache(self._total)
        self.root = self._build(counts, 0, 0)

    def _node(self, left, right):
        key = (id(left), id(right))
        return self._nodes.setdefault(key, (left, right))

    def _leaf(self, counts: tuple[int, ...]) -> tuple[int, ...]:
        return self._leaves.setdefault(counts, counts)

    def _build(self, counts: dict[int, tuple[int, ...]], level: int, mask: int):
        if level == len(self.order):
            return self._leaf(counts.get(mask, self._nothing))
        return self._node(self._build(counts, level + 1, mask), self._build(counts, level + 1, mask | 1 << level))

    def _total(self, node, level: int) -> tuple[int, ...]:
        """Sum of the leaves below ``node``."""
        if level == len(self.order):
            return node
        return tuple(map(sum, zip(self.total(node[0], level + 1), self.total(node[1], level + 1))))

    def swap(self, level: int) -> None:
        """Exchange ``level`` with the one below it; the levels above and further below keep their nodes."""
        @cache
        def changed(node_id: int, depth: int):
            left, right = seen[node_id]
            if depth == level:
                return self._node(self._node(left[0], right[0]), self._node(left[1], right[1]))
            seen[id(left)], seen[id(right)] = left, right
            return self._node(changed(id(left), depth + 1), changed(id(right), depth + 1))

        seen = {id(self.root): self.root}
        self.root = changed(id(self.root), 0)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """(filter, counts kept, counts removed) along the path of documents that pass everything."""
        node = self.root
        for level, name in enumerate(self.order):
            left, right = node
            yield name, self.total(left, level + 1), self.total(right, level + 1)
            node = left


def neighbour_swaps(size: int) -> Iterator[int]:
    """Positions whose swap with the next one leads through every order once, from the first on."""
    if size < 2:
        return
    inner, down = neighbour_swaps(size - 1), True
    while True:
        # The last item moves through all places; then the others make one step.
        yield from range(size - 2, -1, -1) if down else range(size - 1)
        step = next(inner, None)
        if step is None:
            return
        yield step + 1 if down else step
        down = not down


def audit_masks(counts: dict[int, tuple[int, int, int]], filters: str = FILTERS) -> list[tuple]:
    """Every step of every filter order, from the counts (documents, good, toxic) per failure mask.

    Returns (filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley).
    """
    diagram = Diagram(counts, len(filters))
    orders = [("".join(filters[f] for f in diagram.order), list(diagram.steps()))]
    for level in neighbour_swaps(len(filters)):
        diagram.swap(level)
        orders.append(("".join(filters[f] for f in diagram.order), list(diagram.steps())))
    fails, alone, shapley = {}, {}, dict.fromkeys(range(len(filters)), 0)
    for _, steps in orders:
        fails[steps[0][0]] = steps[0][2][0]      # the first filter meets all documents
        alone[steps[-1][0]] = steps[-1][2][0]    # the last one only those that pass all others
        for name, _, removed in steps:
            shapley[name] += removed[0]
    return [(order, step, kept[0], removed[0], fails[name] - removed[0], alone[name], removed[1], removed[2],
             shapley[name]) for order, steps in orders for step, (name, kept, removed) in enumerate(steps, 1)]


# --- the documents ---------------------------------------------------------------------

def _text_masks(texts: pa.Array) -> np.ndarray:
    """For each text, the failures that show in the text itself (filters A to D)."""
    words = split_words(texts)
    count = words.counts
    keys = np.stack([words.rows.astype(np.uint64), hash_words(words)], axis=1) if len(words.rows) else \
        np.empty((0, 2), np.uint64)
    keys = keys[np.lexsort((keys[:, 1], keys[:, 0]))]
    first = np.ones(len(keys), dtype=bool)
    first[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    distinct = np.bincount(keys[first, 0].astype(np.int64), minlength=len(count))

    def number(hits: np.ndarray) -> np.ndarray:
        before = np.concatenate([[0], np.cumsum(hits)])
        return before[words.offsets[1:]] - before[words.offsets[:-1]]

    points = number((words.data & 0xC0) != 0x80)  # bytes that begin a character
    return ((count < MIN_WORDS) * 1 + (100 * distinct < MIN_DISTINCT_PERCENT * count) * 2
            + (100 * number(_CAPITAL[words.data]) > MAX_CAPITALS_PERCENT * points) * 4
            + (number(_SYMBOL[words.data]) > 0) * 8)


def _masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end in slices(batch.column("text")):
            part = batch.slice(first, end - first)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("part"), part.column("digest"),
                 pa.array(_text_masks(part.column("text")), pa.int32())], ["doc_id", "part", "digest", "mask"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, documents, good, toxic): documents per source and set of failed filters.

    Of equal texts only those with the smallest doc_id pass filter E. Firsts and documents are joined
    by digest and id together, so a text with very many copies is no hot key.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    facts = stored(for_texts(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                                         F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text")))
                   .mapInArrow(_masks, f"doc_id {kind}, part string, digest binary, mask int"), "failure-masks")
    firsts = facts.groupBy("digest").agg(F.min("doc_id").alias("first")).withColumnRenamed("digest", "of")
    own = (facts["digest"] == firsts["of"]) & facts["doc_id"].eqNullSafe(firsts["first"])
    marked = facts.join(firsts, own, "left").select(
        "doc_id", "part", F.when(F.col("of").isNull(), F.col("mask") + _COPY).otherwise(F.col("mask")).alias("mask"))
    known = labels.groupBy(F.col("doc_id").alias("label_of")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return (marked.join(known, marked["doc_id"] == known["label_of"], "left").groupBy("part", "mask")
            .agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each source in each of their 120 orders.

    A document fails A with fewer than 50 words, B if fewer than 65% of its words are distinct, C if
    more than 5% of its characters are capitals A to Z, D if it holds one of ``#$%&*|``, and E if a
    document with a smaller id has the same text. ``docs`` has (doc_id, text, source), ``labels``
    (doc_id, quality, toxic); other columns are not read.

    Returns, per part (source), filter_order and step: kept, removed, redundant (fail this filter
    but are gone already), unique_fails (fail this filter only), good_lost and toxic_lost (removed here
    with that label) and shapley (removed by this filter, summed over all orders). A null text is empty,
    a null source is the part ''. Documents without an id count as later than all others; repeated rows
    of one id are no copies of each other. An id with several labels has each one that any row gives it.
    An empty table has no parts.
    """
    def audit(part: pd.DataFrame) -> pd.DataFrame:
        # One row per mask: 32 at most.
        counts = dict(zip(part["mask"].tolist(), part[MEASURES].itertuples(index=False, name=None)))
        rows = pd.DataFrame(audit_masks(counts), columns=names)
        rows.insert(0, "part", part["part"].iloc[0])
        return rows

    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
             "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names[2:])
    return failure_counts(docs, labels).groupBy("part").applyInPandas(audit, schema)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The filter audit of every source of the corpus, to choose and order its filters."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
