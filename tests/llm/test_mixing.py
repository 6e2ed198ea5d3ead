from __future__ import annotations

import pytest

from platewise.llm import mixing
from tests.llm.cases import COLUMNS, corpus, frame, saved, words


def shared_out(sizes, weights, share=1.5, cap=2.0):
    """Targets by clamping and sharing the excess again until no source is above its cap."""
    left, out = share * sum(sizes.values()), {}
    while len(out) < len(sizes):
        open_ = [s for s in sizes if s not in out]
        unit = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if unit * weights[s] > cap * sizes[s]]
        for s in full or open_:
            out[s] = cap * sizes[s] if full else unit * weights[s]
            left -= out[s]
    return out


def test_targets_and_words_taken(spark, tmp_path):
    rows = corpus(5, 400)
    got = mixing.document_mix(spark, saved(spark, rows, tmp_path)).collect()
    sizes = {}
    for _, text, _, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(words(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = shared_out(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)})
    taken = {}
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
        assert r["taken"] <= 2 * r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    largest = max(r["size"] for r in got)
    assert all(abs(taken[s] - want[s]) <= largest for s in sizes)
    assert len(got) == len(rows)


def test_mix_repeats_rows_and_reruns_agree(spark):
    docs = frame(spark, corpus(6, 200)).selectExpr("*", "7 AS copies", "8 AS times", "9 AS `row`")
    once, again = (sorted(r["doc_id"] for r in mixing.mix_documents(d).collect()) for d in (docs, docs.repartition(7)))
    assert once == again
    assert mixing.mix_documents(docs).columns == docs.columns


def test_no_documents_and_no_words(spark):
    assert mixing.mix_documents(spark.createDataFrame([], COLUMNS)).count() == 0
    rows = [(1, None, "", "a", 0), (2, "", "", None, 0), (2, "", "", None, 0)]
    assert mixing.mix_documents(frame(spark, rows)).count() == 0
