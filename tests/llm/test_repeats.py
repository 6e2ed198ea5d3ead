from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from platewise.llm import repeats
from tests.llm.cases import COLUMNS, corpus, frame, saved, words


def brute_force(rows, window=50):
    """Remove covered words by comparing every window with every smaller document's."""
    first = {}
    for doc_id, text, *_ in sorted(rows):
        w = words(text)
        for i in range(len(w) - window + 1):
            first.setdefault(tuple(w[i:i + window]), doc_id)
    out = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[doc_id] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_equals_brute_force(spark, tmp_path):
    rows = corpus(1, 150)
    got = {r[0]: tuple(r)[1:] for r in repeats.document_repeats(spark, saved(spark, rows, tmp_path)).collect()}
    want = brute_force(rows)
    assert sum(x[1] > 0 for x in want.values()) > 20
    assert got == want


def test_short_window_and_repetition_within_a_document(spark):
    rows = [(1, "a b c d a b c d", "", "", 0), (2, "x a b c d y", "", "", 0), (3, "b c d x a b", "", "", 0),
            (4, "a b c d a b c d", "", "", 0)]
    got = {r["doc_id"]: r["kept_text"] for r in repeats.remove_repeats(frame(spark, rows), 3).collect()}
    # All words of document 3 go: "b c d" is in 1 and "x a b" in 2.
    assert got == {1: "a b c d a b c d", 2: "x y", 3: "", 4: ""}


def test_passages_are_as_long_as_can_be(spark):
    """Against every window of every smaller document, also for texts that repeat themselves."""
    rng, window = random.Random(4), 4
    rows = [(i, " ".join(rng.choice("abc") for _ in range(rng.randrange(0, 40))), "", "", 0) for i in range(60)]
    rows += [(100, "x y " * 300, "", "", 0), (101, "z " + "x y " * 200, "", "", 0), (102, "x y " * 300, "", "", 0)]
    runs = lambda text: [tuple(text.split()[i:i + window]) for i in range(len(text.split()) - window + 1)]
    seen, want = set(), {}
    for key, text, *_ in rows:
        hits = [run in seen for run in runs(text)] + [False]
        want[key], begin = [], None
        for i, hit in enumerate(hits):
            if hit and begin is None:
                begin = i
            elif not hit and begin is not None:
                want[key].append((begin, i - 1 + window))
                begin = None
        seen.update(runs(text))
    got = {r["doc_id"]: [tuple(p) for p in r["repeats"]] for r in repeats.remove_repeats(frame(spark, rows), window).collect()}
    assert got == want
    assert got[101] == [(1, 401)] and got[102] == [(0, 600)]


def test_a_text_that_repeats_itself_has_few_suffixes(spark):
    """A phrase said over and over is no hot key: its suffixes are one row for each of its words."""
    docs = spark.createDataFrame([(1, "x y z " * 5000)], "doc_id long, text string")
    seeds = repeats.seeds_of(docs.selectExpr("doc_id", "0L AS text_key", "text")).groupBy("doc_id").agg(
        F.collect_set("seed").alias("seeds"))
    found = repeats.suffixes_of(docs.join(seeds, "doc_id")).collect()
    assert len(found) == 3
    assert sorted(at for r in found for at in [r["at"], *r["again"]]) == list(range(15000 - repeats.WINDOW + 1))


def test_odd_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], COLUMNS)).count() == 0
    text = " ".join(map(str, range(60)))
    rows = [(None, text, "", "", 0), (5, text, "", "", 0), (5, text, "", "", 0), (7, text, "", "", 0),
            (9, text, "", "", 0), (9, "other", "", "", 0), (None, None, "", "", 0)]
    got = sorted((str(r["doc_id"]), r["n_words"], r["n_removed"]) for r in
                 repeats.remove_repeats(frame(spark, rows)).collect())
    assert got == [("5", 60, 0), ("5", 60, 0), ("7", 60, 60), ("9", 1, 0), ("9", 60, 0), ("None", 0, 0), ("None", 60, 0)]
