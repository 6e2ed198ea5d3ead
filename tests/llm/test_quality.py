from __future__ import annotations

import re
from collections import Counter

from platewise.llm import quality
from tests.llm.cases import COLUMNS, corpus, frame, saved, words


def figures(text):
    text = text or ""
    w = words(text)
    lines = [x for x in text.split("\n") if words(x)]
    runs = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    hit = {i + k for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for k in range(3)}
    failed = len(w) < 50 or 100 * len(hit) > 50 * len(w)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit), failed)


def test_figures_equal_brute_force(spark, tmp_path):
    rows = corpus(2) + [(99999, "a # b\na # b\n\n\nA # b |<\n" * 3, "", "", 0)]
    got = {r[0]: tuple(r)[1:8] for r in quality.document_quality(spark, saved(spark, rows, tmp_path)).collect()}
    for doc_id, text, *_ in rows:
        assert got[doc_id][:6] == figures(text), text
        assert not (got[doc_id][5] and got[doc_id][6])


def test_frequent_lines_go_and_depleted_documents_with_them(spark):
    own = lambda n, size: " ".join(f"w{n}x{i}" for i in range(size))
    menu = "Home  News About " + own("menu", 60)
    rows = [(i, f"{menu}\n{own(i, 100)}", "", "a", 0) for i in range(6)]
    rows += [(10 + i, f"{menu.upper()}\n{own(10 + i, 20)}", "", "a", 0) for i in range(3)]
    rows += [(20, f"{menu}\n{own(20, 10)}", "", "b", 0), (21, None, "", None, 0)]
    rows += [(30 + i, own("copied", 80), "", "a", 0) for i in range(9)]  # one text, however often
    got = {r["doc_id"]: r["text"] for r in quality.clean_documents(frame(spark, rows), limit=5).collect()}
    assert set(got) == {0, 1, 2, 3, 4, 5, 20, *range(30, 39)}
    assert got[0].startswith(menu) and got[3] == own(3, 100) and got[20].startswith(menu)


def test_line_limit_is_a_share_of_the_host(spark):
    own = lambda n: " ".join(f"w{n}x{i}" for i in range(60))
    rows = []
    for host, size in (("small", 90), ("large", 900)):
        for i in range(size):
            some = "\nsaid by few" if i % 30 == 1 else ""
            rows.append((len(rows), f"Home News About\n{own(len(rows))}{some}", "", host, 0))
    got = quality.clean_documents(frame(spark, rows)).collect()
    for host, size in (("small", 90), ("large", 900)):
        texts = [r["text"] for r in got if r["source"] == host]
        assert len(texts) == size
        assert sum("Home" in x for x in texts) == 1
        assert sum("said by few" in x for x in texts) == size // 30


def test_a_frequent_line_stays_in_a_kept_document(spark):
    own = lambda n, size: " ".join(f"w{n}x{i}" for i in range(size))
    story, first, second = own("story", 45), own("first", 40), own("second", 30)
    rows = [(0, story, "", "a", 0)]  # too short to be kept
    rows += [(i, f"{story}\n{own(i, 9)}", "", "a", 0) for i in range(1, 9)]
    rows += [(20, f"{first}\n{own(20, 60)}", "", "b", 0)]
    rows += [(i, f"{first}\n{second}\n{own(i, 5)}", "", "b", 0) for i in range(21, 29)]
    got = {r["doc_id"]: r["text"] for r in quality.clean_documents(frame(spark, rows)).collect()}
    assert got == {r[0]: r[1] for r in rows if r[0] in (1, 20, 21)}


def test_empty_table_and_clashing_columns(spark):
    assert quality.clean_documents(spark.createDataFrame([], COLUMNS)).count() == 0
    docs = frame(spark, corpus(3, 60)).selectExpr("*", "1 AS kept", "2 AS text_key", "3 AS `row`", "4 AS host", "5 AS gone")
    got = quality.clean_documents(docs)
    assert got.columns == docs.columns
    assert {tuple(r)[5:] for r in got.collect()} == {(1, 2, 3, 4, 5)}
