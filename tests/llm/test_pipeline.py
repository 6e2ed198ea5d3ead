"""Which documents each stage keeps. All texts are made up from random words."""

from __future__ import annotations

import random

import corpus_pipeline
from platewise.llm.bpe import decode_documents, load_ranks
from tests.llm.cases import frame, words


def test_stages_keep_clean_documents(spark):
    rng = random.Random(9)
    say = lambda n: [f"word{rng.randrange(3000)}" for _ in range(n)]
    texts = {i: say(rng.randrange(80, 160)) for i in range(60)}
    near = list(texts[2])
    near[40] = "changed"
    docs = {i: " ".join(t) for i, t in texts.items()} | {100: " ".join(texts[1]), 101: " ".join(near), 102: "too short",
                                                         103: " ".join(["again and again"] * 40), 104: None}
    kept = frame(spark, [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in docs.items()])
    columns, left = kept.columns, []
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = corpus_pipeline.stored(stage(spark, kept, ""), "stage")
        assert kept.columns == columns
        left.append({r["doc_id"] for r in kept.collect()})
    clean = set(texts)
    assert left[:3] == [clean | {100, 101}, clean | {101}, clean]
    mixed = kept.collect()
    assert left[3] <= clean and all(r["text"] == docs[r["doc_id"]] for r in mixed)
    taken = {s: sum(len(words(r["text"])) for r in mixed if r["source"] == s) for s in "ab"}
    assert 2.5 * taken["b"] > taken["a"] > 1.2 * taken["b"]

    ids = corpus_pipeline.STAGES[4][1](spark, kept, "")
    back = decode_documents(ids, load_ranks()).collect()
    assert sorted((r["doc_id"], r["decoded"].decode()) for r in back) == sorted((r["doc_id"], r["text"]) for r in mixed)
