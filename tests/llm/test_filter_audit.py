"""The filter audit, compared with applying the filters one after the other in every order."""

from __future__ import annotations

import random
from itertools import permutations

from platewise.llm.filter_audit import audit_filters, audit_masks, neighbour_swaps
from tests.llm.cases import corpus, frame, words

LABELS = "doc_id long, quality int, toxic int, part string"


def failed(rows: list[tuple]) -> list[set[str]]:
    first: dict[str, int] = {}
    for key, text, *_ in rows:
        if key is not None:
            first[text or ""] = min(first.get(text or "", key), key)
    out = []
    for key, text, *_ in rows:
        text, own = text or "", words(text)
        out.append({name for name, fails in {
            "A": len(own) < 50, "B": 100 * len(set(own)) < 65 * len(own),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": first.get(text, key) != key}.items() if fails})
    return out


def one_by_one(rows: list[tuple], labels: list[tuple]) -> set[tuple]:
    good, toxic = {k for k, q, _, _ in labels if q == 1}, {k for k, _, t, _ in labels if t == 1}
    fails, out = failed(rows), set()
    for part in {r[3] or "" for r in rows}:
        docs = [(r[0], f) for r, f in zip(rows, fails) if (r[3] or "") == part]
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [k for k, f in left if name in f]
                left = [d for d in left if name not in d[1]]
                shapley[name] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone),
                              sum(name in f for _, f in docs) - len(gone), sum(f == {name} for _, f in docs),
                              sum(k in good for k in gone), sum(k in toxic for k in gone)))
        out |= {(*s, shapley[s[1][s[2] - 1]]) for s in steps}
    return out


def test_matches_filters_one_by_one(spark):
    rng = random.Random(3)
    rows = [(k, t and rng.choice([t, t.upper(), t + " #", t]), lang, source, n)
            for k, t, lang, source, n in corpus(7)]
    rows += [rows[30], rows[31], (None, rows[32][1], "xx", "a", 0), (None, "only here", "xx", "a", 0),
             (99999, rows[33][1], "xx", "", 0)]
    labels = [(r[0], rng.choice([0, 1, None]), rng.choice([0, 1]), "clash") for r in rows[::2]] + [(None, 1, 1, "")]
    labels.append((labels[5][0], 1, 0, "again"))
    got = audit_filters(frame(spark, rows), spark.createDataFrame(labels, LABELS))
    assert {tuple(r) for r in got.collect()} == one_by_one(rows, [x for x in labels if x[0] is not None])


def test_no_documents(spark):
    got = audit_filters(frame(spark, []), spark.createDataFrame([], LABELS))
    assert got.count() == 0 and got.columns[:3] == ["part", "filter_order", "step"]


def test_swaps_reach_every_order():
    for size, orders in ((1, 1), (2, 2), (3, 6), (5, 120)):
        order, seen = list(range(size)), set()
        for at in [None, *neighbour_swaps(size)]:
            if at is not None:
                order[at], order[at + 1] = order[at + 1], order[at]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == orders


def test_large_counts_stay_exact():
    rows = audit_masks({0: (10 ** 17, 3, 1), 3: (10 ** 17 + 1, 1, 1)})
    first = next(r for r in rows if r[:2] == ("ABCDE", 1))
    assert first == ("ABCDE", 1, 10 ** 17, 10 ** 17 + 1, 0, 0, 1, 1, 60 * (10 ** 17 + 1))
