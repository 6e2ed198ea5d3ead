"""Documents whose sets of word shingles are similar: an n-gram Jaccard join by MinHash.

Each of several trees has its own sequence of minimal hashes, and documents that share a prefix of it
are candidates. The length of the prefix follows from the probability with which pairs at the threshold
are to meet in some tree, so it is the same for all documents and known before any is read. All
candidates are then compared on their full shingle sets.

Candidates of all trees are first put together into families, so each document's shingles
travel once and not once per tree. A family is compared within one task if it is small enough
and else block by block. Only counts of links and one connection per document leave a task, never
the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.exact_dedup import normal_digest, with_first_id
from platewise.llm.graph import components
from platewise.llm.storage import for_texts, stored
from platewise.llm.words import Words, hash_runs, hash_words, join_hashes, mix, slices, split_words
from platewise.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 24
LONGEST_PREFIX = 12
RECALL = 0.999
# Shingles that one task compares at a time.
BLOCK_SHINGLES = 500_000
# A shorter text counts as so many shingles: short texts have many more pairs for their size.
LEAST_SHINGLES = 125
# Entries of the table of common shingles that is filled at a time.
TABLE_CELLS = 500_000


def prefix_length(similarity: float = SIMILARITY, trees: int = TREES, recall: float = RECALL,
                  longest: int = LONGEST_PREFIX) -> int:
    """The longest prefix at which pairs of ``similarity`` share one in some tree with probability ``recall``."""
    for length in range(longest, 1, -1):
        if 1 - (1 - similarity ** length) ** trees >= recall:
            return length
    return 1


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the row of each.

    A text with fewer words has one shingle, all its words; a text without words has none.
    """
    hashes, counts = hash_words(words), words.counts
    ends = np.cumsum(counts)
    full = np.flatnonzero(np.arange(len(hashes)) + size <= words.row_ends())
    values, rows = [hash_runs(hashes, size)[full]], [words.rows[full]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        values.append(hash_runs(hashes, n)[(ends - counts)[short]] if len(short) else np.empty(0, np.uint64))
        rows.append(short)
    rows, values = np.concatenate(rows), np.concatenate(values)
    order = np.argsort(rows, kind="stable")
    return values[order], rows[order]


def signatures(docs: DataFrame, trees: int, length: int) -> DataFrame:
    """Replace ``text`` by ``words``, its number of words, and ``prefixes``, one for each tree.

    A prefix is the hash of its minimal hashes and the tree's number. Texts without words have
    no prefixes.
    """
    factors = mix(np.arange(1, trees * length + 1, dtype=np.uint64)) | np.uint64(1)
    names = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in slices(batch.column("text")):
                part = batch.slice(first, end - first)
                words = split_words(part.column("text"))
                values, rows = shingles(words)
                present, starts = np.unique(rows, return_index=True)
                prefixes = np.zeros((len(present), trees), np.uint64)
                for i, factor in enumerate(factors):
                    if len(present):
                        least = np.minimum.reduceat(values * factor, starts)
                        tree = i // length
                        prefixes[:, tree] = join_hashes(prefixes[:, tree] + np.uint64(tree), least)
                ends = np.zeros(len(part) + 1, np.int32)
                ends[present + 1] = trees
                keys = pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)),
                                                pa.array(prefixes.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names),
                                                  pa.array(words.counts.astype(np.int64)), keys],
                                                 [*names, "words", "prefixes"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in names)
    return for_texts(docs).mapInArrow(run, f"{kinds}, words long, prefixes array<long>")


def candidate_families(signed: DataFrame) -> DataFrame:
    """(node, component): documents that candidates connect, over all trees.

    Each document is tied to the smallest id below its prefix, which connects all of them.
    """
    entries = signed.select("doc_id", F.explode("prefixes").alias("prefix"))
    shared = (entries.groupBy("prefix").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .filter("first < last").select("prefix", "first"))
    return components(entries.join(shared, "prefix").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))


def shingle_sets(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``: the sorted distinct shingle hashes, eight bytes each."""
    names = [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in slices(batch.column("text")):
                part = batch.slice(first, end - first)
                values, rows = shingles(split_words(part.column("text")))
                cuts = np.searchsorted(rows, np.arange(len(part) + 1))
                sets = [np.unique(values[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(sets, pa.binary())],
                                                 [*names, "shingles"])

    kinds = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in names)
    return for_texts(texts).select(*names, "text").mapInArrow(run, f"{kinds}, shingles binary")


def similar_pairs(sets: list[np.ndarray], similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i < j) of shingle sets with at least this Jaccard similarity, part by part.

    Common shingles are counted over lists of the sets that hold each shingle. The counts fill
    a table of a few sets against all, so memory stays bounded.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held[shingle] > 1
    owner, shingle = owner[common], shingle[common]
    order = np.argsort(shingle, kind="stable")
    holders, begins = owner[order], np.concatenate([[0], np.cumsum(np.bincount(shingle, minlength=len(held)))])
    work = np.concatenate([[0], np.cumsum(held[shingle])])
    bounds = np.searchsorted(owner, np.arange(len(sets) + 1))
    first = 0
    while first < len(sets):
        end = first + 1
        while (end < len(sets) and (end + 1 - first) * len(sets) <= TABLE_CELLS
               and work[bounds[end + 1]] - work[bounds[first]] <= TABLE_CELLS):
            end += 1
        mine = slice(bounds[first], bounds[end])
        counts = held[shingle[mine]]
        if len(counts):
            step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            others = holders[np.repeat(begins[shingle[mine]], counts) + step]
            cells = np.bincount(np.repeat(owner[mine] - first, counts) * len(sets) + others)
            cell = np.flatnonzero(cells)
            both = cells[cell]
            i, j = cell // len(sets) + first, cell % len(sets)
            close = (i < j) & (both >= similarity * (sizes[i] + sizes[j] - both) - 1e-9)
            yield i[close], j[close]
        first = end


def _ends(nearest: np.ndarray) -> np.ndarray:
    """Where each index arrives that follows ``nearest`` to its end."""
    while (nearest != nearest[nearest]).any():
        nearest = nearest[nearest]
    return nearest


def _connect(nearest: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of ``i`` and ``j``; following ``nearest`` leads to the smallest index of a group."""
    while len(i):
        nearest[:] = _ends(nearest)
        i, j = np.minimum(nearest[i], nearest[j]), np.maximum(nearest[i], nearest[j])
        apart = i != j
        i, j = i[apart], j[apart]
        np.minimum.at(nearest, j, i)


def compare(members: DataFrame, similarity: float = SIMILARITY, block: int = BLOCK_SHINGLES) -> DataFrame:
    """(doc_id, links, nearest) for the members (doc_id, family, words, text) of families.

    ``links`` counts the similar documents met in one task and ``nearest`` is the smallest id
    that they connect the document to; a document of a large family has a row per task.
    Small families share tasks. A family above ``block`` shingles is dealt into parts, and each
    task compares two of them. Repeated rows are compared once.
    """
    weights = members.groupBy("family").agg(F.sum(F.greatest("words", F.lit(LEAST_SHINGLES))).alias("n"))
    weights = stored(weights.withColumn("parts", F.ceil(F.col("n") / F.lit(block)).cast("int")), "families")
    bins = max(1, int((weights.agg(F.sum("n")).first()[0] or 0) // block) * 2)
    part = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    tasks = F.when(F.col("parts") == 1, F.array(F.struct(F.pmod(F.xxhash64("family"), F.lit(bins)).alias("task"),
                                                         F.lit(-1).alias("a"), F.lit(-1).alias("b")))) \
             .otherwise(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
                 F.col("family").alias("task"), F.least(other, "part").alias("a"),
                 F.greatest(other, "part").alias("b"))))
    sets = shingle_sets(members.select("doc_id", "family", "text")).distinct().join(weights.select("family", "parts"), "family")
    dealt = sets.withColumn("part", part).withColumn("task", F.explode(tasks)).select("task.*", "doc_id", "part", "shingles")

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable")
        ids, parts = rows["doc_id"].to_numpy(), rows["part"].to_numpy()
        links, nearest = np.zeros(len(ids), np.int64), np.arange(len(ids))
        # Pairs are added up part by part and then forgotten; a family of templates has millions.
        for i, j in similar_pairs([np.frombuffer(x, "<u8") for x in rows["shingles"]], similarity):
            keep = parts[i] != parts[j] if key[1] != key[2] else ids[i] != ids[j]
            i, j = i[keep], j[keep]
            links += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
            _connect(nearest, i, j)
        nearest = _ends(nearest)
        linked = links > 0
        return pd.DataFrame({"doc_id": ids[linked], "links": links[linked], "nearest": ids[nearest[linked]]})

    return dealt.groupBy("task", "a", "b").applyInPandas(run, "doc_id long, links long, nearest long")


def join_similar(docs: DataFrame, similarity: float = SIMILARITY, trees: int = TREES,
                 recall: float = RECALL) -> DataFrame:
    """Group the documents of (doc_id, text) that are connected by similar texts.

    Returns a row per document: doc_id, text_id (the smallest id with an equal text), class_id
    (the smallest id of all texts that links connect) and links, the number of other texts whose
    sets of five-word shingles have a Jaccard similarity of ``similarity`` or more with its own;
    and text_key, a hash of the text as it stands.

    Texts are equal if they are after each run of white space became one space; a null is an
    empty text. Texts without words link to nothing. Rows without an id get no class unless an
    equal text has one. Rows that share an id share its class.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normal_digest(F.col("text")).alias("digest"),
                        _text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    signed = stored(signatures(texts, trees, prefix_length(similarity, trees, recall)), "signatures")
    copies = stored(with_first_id(signed.select("doc_id", "digest", "text_key"))
                    .select("doc_id", "text_key", F.col("first_id").alias("text_id")), "texts")
    unique = copies.filter("doc_id = text_id").select("doc_id").distinct()
    families = candidate_families(signed.join(unique, "doc_id", "left_semi"))
    members = (signed.select("doc_id", "words").join(families, signed["doc_id"] == families["node"])
               .groupBy("doc_id", F.col("component").alias("family")).agg(F.max("words").alias("words")))
    members = stored(members, "family-members")
    found = stored(compare(texts.select("doc_id", "text").join(members, "doc_id"), similarity), "links")
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = components(found.select(F.col("doc_id").alias("a"), F.col("nearest").alias("b")))
    return (copies.join(links.withColumnRenamed("doc_id", "text_id"), "text_id", "left")
            .join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
            .select("doc_id", "text_id", F.coalesce("component", "text_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("links"), "text_key"))


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def drop_similar(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents of ``docs``, all columns, with only the smallest id of each class.

    Where an id stands on different texts, the class may be that of only one of them; such rows
    go only if a smaller id has an equal text. Rows without an id go only if a row with an id
    has an equal text. Repeated rows stay or go together.
    """
    found = stored(join_similar(docs, similarity).filter(~F.col("doc_id").eqNullSafe(F.col("class_id")))
                   .select("doc_id", "text_key", "text_id").distinct(), "near-copies")
    unclear = (found.filter("doc_id = text_id").groupBy("doc_id")
               .agg(F.min("text_key").alias("a"), F.max("text_key").alias("b")).filter("a <> b")
               .select(F.col("doc_id").alias("text_id")))
    equal = F.coalesce(F.col("doc_id") != F.col("text_id"), F.lit(True))
    gone = found.filter(equal).union(found.filter(~equal).join(unclear, "text_id", "left_anti").select(found.columns))
    gone = stored(gone.select("doc_id", "text_key"), "near-copies")
    rows = docs.select("doc_id", _text_key().alias("text_key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    same = rows["doc_id"].eqNullSafe(gone["doc_id"]) & (rows["text_key"] == gone["text_key"])
    return (rows.join(gone, same, "left_anti")
            .select(*[F.col("row")[c].alias(c) for c in docs.columns]))


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document and its number of similar texts."""
    return join_similar(read_table(spark, root, "documents")).drop("text_key")
