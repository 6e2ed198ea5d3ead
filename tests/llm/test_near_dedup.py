from __future__ import annotations

import random

import numpy as np

from platewise.llm import near_dedup
from platewise.llm.graph import components
from platewise.llm.storage import stored
from tests.llm.cases import COLUMNS, corpus, frame, saved, words


def brute_force(rows, similarity=0.8):
    """Links by comparing all pairs of texts, classes by following the links."""
    texts = {}
    for doc_id, text, *_ in sorted(rows):
        key = " ".join(words(f"x{text or ''}x"))
        texts.setdefault(key, (doc_id, text))
    sets = {}
    for doc_id, text in texts.values():
        w = words(text)
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    ids, links, parent = list(sets), dict.fromkeys(sets, 0), {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            both = len(sets[a] & sets[b])
            if both and both >= similarity * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    own = {key: i for key, (i, _) in texts.items()}
    copy = {r[0]: own[" ".join(words(f"x{r[1] or ''}x"))] for r in rows}
    return {(i, t, root(t), links[t]) for i, t in copy.items()}


def edited(seed, size):
    """A group of made-up near copies of one text, each with one to three words changed."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    for i in range(size):
        text = list(base)
        for _ in range(rng.randrange(1, 4)):
            text[rng.randrange(len(text))] = f"new{rng.randrange(99)}"
        yield (50000 + i, " ".join(text), "", "", 0)


def test_equals_all_pairs(spark, tmp_path):
    rows = corpus(8, 200) + list(edited(1, 80))
    want = brute_force(rows)
    assert sum(x[3] > 5 for x in want) > 20
    assert {tuple(r) for r in near_dedup.document_links(spark, saved(spark, rows, tmp_path)).collect()} == want


def test_large_family_is_compared_in_blocks(spark):
    rows = list(edited(2, 60))
    members = frame(spark, rows).selectExpr("doc_id", "text", "50000L AS family", "150L AS words")
    found = {}
    for block in (10**6, 1500):
        out = near_dedup.compare(members, 0.8, block).collect()
        found[block] = {}
        for r in out:
            found[block][r["doc_id"]] = found[block].get(r["doc_id"], 0) + r["links"]
    assert found[1500] == found[10**6] and len(found[1500]) > 40


def test_template_pages(spark):
    """Made-up short pages that differ in one word: every pair is similar."""
    rows = [(i, " ".join(f"w{n}" for n in range(30)) + f" page{i}", "", "", 0) for i in range(3000)]
    members = frame(spark, rows).selectExpr("doc_id", "text", "0L AS family", "31L AS words")
    links, nearest = {}, {}
    for r in near_dedup.compare(members, 0.8, 100_000).collect():
        links[r["doc_id"]] = links.get(r["doc_id"], 0) + r["links"]
        nearest.setdefault(r["doc_id"], set()).add(r["nearest"])
    assert set(links.values()) == {2999} and len(links) == 3000
    assert all(min(x) <= i for i, x in nearest.items())


def test_groups_join_in_any_order():
    rng = np.random.default_rng(4)
    nearest, edges = np.arange(200), rng.integers(0, 200, size=(12, 2, 15))
    for i, j in edges:
        near_dedup._connect(nearest, i, j)
    want = list(range(200))
    for _ in range(200):
        for i, j in edges.transpose(0, 2, 1).reshape(-1, 2):
            want[i] = want[j] = min(want[i], want[j])
    assert near_dedup._ends(nearest).tolist() == want


def test_prefix_shortens_until_recall():
    assert near_dedup.prefix_length(0.8, 24, 0.999) == 6
    assert near_dedup.prefix_length(0.8, 24, 0.5) > 6 > near_dedup.prefix_length(0.5, 24, 0.999)


def test_components(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(300, 420)] + [(7, i) for i in range(100, 200)] + [(5, 5), (42, 7), (42, 7)]
    rng.shuffle(edges)
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 300 for i in range(300, 421)} | {i: 7 for i in [7, 42, *range(100, 200)]}


def test_odd_rows(spark):
    assert near_dedup.join_similar(spark.createDataFrame([], COLUMNS)).count() == 0
    rows = [(None, None, "", "", 0), (None, "some words here", "", "", 0), (3, "some words here", "", "", 0),
            (4, "", "", "", 0), (5, None, "", "", 0), (6, "some  words\there ", "", "", 0), (7, "some words", "", "", 0)]
    got = {(r["doc_id"], r["class_id"], r["links"]) for r in near_dedup.join_similar(frame(spark, rows)).collect()}
    assert got == {(None, 4, 0), (None, 3, 1), (3, 3, 1), (4, 4, 0), (5, 4, 0), (6, 3, 1), (7, 7, 0)}
    docs = frame(spark, rows).selectExpr("*", "1 AS node", "2 AS `row`")
    kept = near_dedup.drop_similar(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {3, 4, 7}
    assert stored(kept, "kept").count() == 3


def test_missing_and_shared_ids(spark):
    """Texts that only share a missing or repeated id with a near copy are not lost."""
    first = " ".join(f"v{i}" for i in range(100))
    near, other = first.replace("v50 ", "changed "), " ".join(f"u{i}" for i in range(80))
    rows = [(1, first, "", "", 0), (2, near, "", "", 0), (5, near + " end", "", "", 0), (5, other, "", "", 0),
            (None, first, "", "", 0), (None, "a text of its own", "", "", 0)] + [(1, first, "", "", 0)] * 50
    kept = {(r["doc_id"], r["text"]) for r in near_dedup.drop_similar(frame(spark, rows)).collect()}
    assert kept == {(1, first), (5, near + " end"), (5, other), (None, "a text of its own")}
    links = {r["doc_id"]: r["links"] for r in near_dedup.join_similar(frame(spark, rows)).collect() if r["doc_id"] in (1, 2)}
    assert links == {1: 2, 2: 2}
