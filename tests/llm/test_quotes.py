"""The mails here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from platewise.llm import quotes

MESSAGES = "scope string, message_id string, sent long, role string, text string"


def test_mail_thread(spark):
    rows = [
        ("l", "m1", 1, "user", "Does the oven work?\n\nIt was cold yesterday."),
        ("l", "m2", 2, "assistant", "> Does the oven  work?\nYes, since noon.\n>\n> It was cold yesterday."),
        ("l", "m3", 3, "user", "Thank you!\n> Yes, since NOON.\n>> Does the oven work?\n> > It was cold yesterday."),
        ("l", "m4", 4, "user", "And the grill?\n\n> It was cold yesterday."),
        ("l", "m5", 5, "user", "New topic"),
        ("k", "m6", 6, "user", "Hm.\n> New topic"),
        ("l", "m7", 7, "user", "> never said\n>> New topic\nOnly the inner quote is known."),
        ("l", "m8", 0, "user", "Earlier than what it quotes\n> New topic"),
    ]
    got = {r["message_id"]: r for r in quotes.build_conversations(spark.createDataFrame(rows, MESSAGES)).collect()}
    links = {m: (r["parent_id"], r["thread_id"], r["depth"], r["turn"]) for m, r in got.items()}
    assert links == {"m1": (None, "m1", 0, 0), "m2": ("m1", "m1", 1, 1), "m4": ("m1", "m1", 1, 2),
                     "m3": ("m2", "m1", 2, 3), "m5": (None, "m5", 0, 0), "m7": ("m5", "m5", 1, 1),
                     "m6": (None, "m6", 0, 0), "m8": (None, "m8", 0, 0)}
    assert got["m2"]["content"] == "Yes, since noon." and got["m3"]["content"] == "Thank you!"


def test_long_chain(spark):
    rows = [("l", f"m{i:03}", i, "user", f"words of {i}" + (f"\n> words of {i - 1}" if i else "")) for i in range(70)]
    got = quotes.build_conversations(spark.createDataFrame(rows, MESSAGES)).collect()
    assert {(r["message_id"], r["turn"], r["depth"], r["thread_id"]) for r in got} == \
        {(f"m{i:03}", i, i, "m000") for i in range(70)}


@pytest.mark.parametrize("chunk", [2, 10_000])
def test_repeated_passage_belongs_to_its_latest_writer(spark, monkeypatch, chunk):
    monkeypatch.setattr(quotes, "CHUNK_ROWS", chunk)
    rows = [("l", "undated", None, "user", "Yes, please.")]
    for n in range(0, 40, 4):
        rows += [("l", f"m{n:02}", n, "user", f"Tea number {n}?"),
                 ("l", f"m{n + 1:02}", n + 1, "user", f"Yes, please.\n> Tea number {n}?"),
                 ("l", f"m{n + 2:02}", n + 2, "user", "Here it is.\n> Yes, please."),
                 ("l", f"m{n + 3:02}", n + 2, "user", "Coming.\n> Yes, please.")]
    got = {r["message_id"]: (r["parent_id"], r["thread_id"], r["depth"], r["turn"])
           for r in quotes.build_conversations(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert got.pop("undated") == (None, "undated", 0, 0)
    for n in range(0, 40, 4):
        first, second = f"m{n:02}", f"m{n + 1:02}"
        assert [got[f"m{n + i:02}"] for i in range(4)] == \
            [(None, first, 0, 0), (first, first, 1, 1), (second, first, 2, 2), (second, first, 2, 3)]


def test_odd_rows(spark):
    assert quotes.build_conversations(spark.createDataFrame([], MESSAGES)).count() == 0
    rows = [(None, "a", 1, None, None), (None, "b", 2, "user", "hello there"), (None, "c", None, "user", "> hello there"),
            (None, "d", 3, "user", "> hello there\nhi"), (None, "d", 3, "user", "> hello there\nhi"), (None, None, 4, "user", "x")]
    got = quotes.build_conversations(spark.createDataFrame(rows, MESSAGES)).collect()
    assert sorted((r["message_id"], r["parent_id"], r["content"]) for r in got) == [
        ("a", None, ""), ("b", None, "hello there"), ("c", None, ""), ("d", "b", "hi"), ("d", "b", "hi")]


def test_an_id_used_twice_makes_no_circle(spark):
    rows = [("l", "a", 1, "user", "First words."), ("l", "b", 5, "user", "Second words.\n> First words."),
            ("l", "a", 10, "user", "Third words.\n> Second words."), ("l", "c", 11, "user", "> Third words.\nYes.")]
    got = {(r["message_id"], r["parent_id"], r["turn"]) for r in
           quotes.build_conversations(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert got == {("a", None, 0), ("b", "a", 1), ("c", "a", 2)}


def test_introductions_of_quotes(spark):
    rows = [("l", "a", 1, "user", "Is it open?\n\nOn Mondays he wrote: nothing."),
            ("l", "b", 2, "user", "Yes.\n\nOn Mon, 1 Jan 2024 at 10:00, Ann <ann@example.org>\nwrote:\n\n> Is it open?"),
            ("l", "c", 3, "user", "Gut.\n> Am 2. Januar schrieb Bo:\n>> Is it open?\n> Yes.")]
    got = {r["message_id"]: (r["parent_id"], r["content"]) for r in
           quotes.build_conversations(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert got == {"a": (None, rows[0][4]), "b": ("a", "Yes."), "c": ("b", "Gut.")}


def links_by_hand(rows):
    """Each message's parent, by looking through all earlier messages."""
    first, said = {}, []
    for scope, name, sent, _, text in rows:
        first[name] = min(first.get(name, sent), sent)
    for scope, name, _, _, text in rows:
        levels = {}
        for line in text.split("\n"):
            marks = re.match(r"(?:[ \t]*>)*", line).group()
            levels.setdefault(marks.count(">"), []).append(line[len(marks):].strip())
        for level, lines in levels.items():
            for part in re.split(r"\n\s*\n", "\n".join(lines)):
                if part.strip():
                    said.append((scope, name, level, " ".join(part.lower().split())))
    best = {}
    for scope, name, level, part in said:
        writers = [(first[n], n) for s, n, lv, p in said if lv == 0 and s == scope and p == part and first[n] < first[name]]
        if level and writers:
            best[name] = max(best.get(name, (-99,)), (-level, len(part), *max(writers)))
    return {name: best[name][3] if name in best else None for name in first}


def test_equals_a_search_by_hand(spark):
    """Made-up mails of few different sentences, with ids that are used again and extra columns."""
    rng, rows = random.Random(6), []
    for i in range(250):
        lines = [f"Sentence {rng.randrange(40)}." for _ in range(rng.randrange(1, 3))]
        for _ in range(rng.randrange(3)):
            lines.insert(rng.randrange(len(lines) + 1), ">" * rng.randrange(1, 4) + f" sentence  {rng.randrange(40)}.")
        rows.append((rng.choice("kl"), f"m{rng.randrange(230)}", rng.randrange(120), "user", "\n".join(lines)))
    rows.append(("l", "long", 500, "user", "> " + rows[0][4].split("\n")[0].lstrip("> ") + "\n" + "word " * 200_000))
    mails = spark.createDataFrame(rows, MESSAGES).selectExpr("*", "1 AS of", "2 AS level", "3 AS place", "4 AS turn")
    got = quotes.build_conversations(mails).collect()
    assert {r["message_id"]: r["parent_id"] for r in got} == links_by_hand(rows)
    turns = {r["message_id"]: (r["thread_id"], r["turn"]) for r in got}
    assert all(turns[r["parent_id"]][0] == r["thread_id"] and turns[r["parent_id"]][1] < r["turn"]
               for r in got if r["parent_id"])
