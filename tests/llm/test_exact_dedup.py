from __future__ import annotations

import hashlib
import random
import re

from platewise.llm import exact_dedup as dedup
from pyspark.sql import functions as F
from platewise.llm.storage import stored
from tests.llm.cases import COLUMNS, corpus, frame, saved


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def test_documents(spark, tmp_path):
    rows = corpus(7, 200)
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(digest(text), []).append(doc_id)
    want = {(i, min(g), len(g), i == min(g), d) for d, g in groups.items() for i in g}
    assert len(want) > len(groups) + 10
    assert {tuple(r) for r in dedup.document_copies(spark, saved(spark, rows, tmp_path)).collect()} == want


def test_filter_overflows_and_forgets():
    rng = random.Random(0)
    keys = [rng.randbytes(32) for _ in range(3000)]
    bucket = dedup.Bucket(expected=10)  # far too small: has to grow many times
    for i, key in enumerate(keys):
        bucket.insert(key, i, 1)
    assert bucket.filter.rows * dedup.SLOTS >= 3000 and all(key in bucket.filter for key in keys)
    assert sum(rng.randbytes(32) in bucket.filter for _ in range(20000)) < 20
    for key in keys[:1500]:
        bucket.remove(key, 1)
    bucket.remove(b"unknown".ljust(32), 1)
    assert bucket.live()[0].tobytes() == b"".join(sorted(keys[1500:])) and all(key in bucket.filter for key in keys[1500:])
    assert sum(key in bucket.filter for key in keys[:1500]) < 20


def test_stored_digests_are_searched_only_after_a_hit(monkeypatch):
    """Against a dictionary, over many changes to a stored bucket; some digests end in zeros."""
    rng = random.Random(1)
    keys = [rng.randbytes(30) + (b"\0\0" if i % 3 else b"\0\1") for i in range(4000)]
    bucket, want = dedup.Bucket(expected=2000), {}
    for i, key in enumerate(keys[:2000]):
        bucket.insert(key, i + 10_000, 2)
        want[key] = [i + 10_000, 2]
    bucket = dedup.Bucket(bucket.state(0).iloc[0])
    searched, place = [], dedup.Bucket._place
    monkeypatch.setattr(dedup.Bucket, "_place", lambda self, key: searched.append(key) or place(self, key))
    for i, key in enumerate(keys[2000:]):
        bucket.insert(key, i, 1)
        want[key] = [i, 1]
    assert len(searched) < 20
    for _ in range(6000):
        key, n = rng.choice(keys), rng.randrange(1, 3)
        if rng.random() < 0.5:
            bucket.insert(key, n, n)
            old = want.get(key, [n, 0])
            want[key] = [min(old[0], n), old[1] + n]
        elif want.get(key, [0, 0])[1] >= n:
            bucket.remove(key, n)
            want[key][1] -= n
            if not want[key][1]:
                del want[key]
    bucket = dedup.Bucket(bucket.state(0).iloc[0])
    digests, owners, counts = bucket.live()
    data = digests.tobytes()
    assert {data[32 * i:32 * i + 32]: [o, c] for i, (o, c) in enumerate(zip(owners, counts))} == want


def test_index_takes_insertions_and_deletions(spark):
    rows = [(i, f"text {i % 40}", "", "", 0) for i in range(100)]
    of = lambda rs: dedup.combined(frame(spark, rs).select("doc_id", dedup.normal_digest(F.col("text")).alias("digest")), 4)
    index = dedup.update_index(None, of(rows[:60]))
    index = dedup.update_index(index, of(rows[60:]), of(rows[:5] + rows[40:45] + rows[80:85]))
    got = {r["digest"]: (r["owner"], r["group_size"]) for r in dedup.live_digests(index).collect()}
    assert got == {digest(f"text {i}"): (i, 3 if i < 20 else 2) for i in range(5, 40)}


def test_deleted_owners_are_replaced_and_buckets_added(spark):
    rows = [(i, f"text {i % 40}", "", "", 0) for i in range(100)]
    of = lambda rs: frame(spark, rs).select("doc_id", dedup.normal_digest(F.col("text")).alias("digest"))
    gone = rows[:10] + rows[40:45] + rows[90:95] + [rows[30], rows[70]]
    left = [r for r in rows if r not in gone]
    index = stored(dedup.build_index(of(rows), 3), "index")
    index = stored(dedup.delete_documents(index, of(gone), of(left), 3), "index")
    want = {}
    for i, text, *_ in left:
        owner, n = want.get(digest(text), (i, 0))
        want[digest(text)] = (min(owner, i), n + 1)
    for state in (index, dedup.deal_anew(index, 11)):
        assert {r["digest"]: (r["owner"], r["group_size"]) for r in dedup.live_digests(state).collect()} == want
    assert dedup.deal_anew(index, 11).count() > 3
    again = dedup.update_index(stored(dedup.deal_anew(index, 11), "index"), dedup.combined(of([(0, "text 5", "", "", 0)]), 11))
    assert {r["owner"] for r in dedup.live_digests(again).filter(F.col("digest") == digest("text 5")).collect()} == {0}


def test_odd_rows(spark):
    assert dedup.find_copies(spark.createDataFrame([], COLUMNS)).count() == 0
    rows = [(None, "a  b", "", "", 0), (3, "a\tb", "", "", 0), (2, "a b", "", "", 0), (None, "alone", "", "", 0),
            (4, None, "", "", 0), (5, "", "", "", 0), (2**62 + 1, "big", "", "", 0), (2**62, "big", "", "", 0)]
    docs = frame(spark, rows).selectExpr("*", "1 AS digest", "2 AS kept")
    kept = dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(2, "a b"), (None, "alone"), (4, None), (2**62, "big")}


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "same", "en", "", 0), (1, "same", "en", "", 0), (1, "same", "de", "", 0), (1, "other", "", "", 0),
            (2, "same", "", "", 0), (None, "alone", "", "", 0), (None, "alone", "", "", 0), (3, "once", "", "", 0)]
    docs = frame(spark, rows).withColumn("tags", F.create_map(F.lit("a"), F.lit(1)))
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in dedup.drop_copies(docs).collect())
    assert kept == [(0, "alone"), (1, "other"), (1, "same"), (3, "once")]
