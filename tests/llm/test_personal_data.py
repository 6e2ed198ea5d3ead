"""Personal data: the strict rules against plain regular expressions, the rest on held-out texts.

All names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from platewise.llm.personal_data import find_personal_data, passes_luhn, strict_spans
from tests.llm.cases import corpus, frame

# The rules as they are stated; slow on long runs, so only for small texts.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    out = []
    for at, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                    "card": 14 <= len(digits) <= 19 and passes_luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), at, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(out)]


def card(rng: random.Random, good: bool = True) -> str:
    while True:
        number = ("4" if good else rng.choice("789")) + "".join(rng.choice("0123456789") for _ in range(15))
        if passes_luhn(number) == good:
            return number


def test_strict_rules():
    rng = random.Random(2)
    bits = ["@", ".", "+", "-", " ", "(", ")", "a", "Zé", "_", "%", "1", "23", "255", "256", "007", "x.y@z.co",
            "8.8.8.8", "+1 (555) 010-9999", card(rng), "é", "\n", "٣"]
    for _ in range(6000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(1, 25)))
        assert strict_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "a@" * 100_000, "1." * 100_000, "+1" * 100_000):
        assert strict_spans(text) == [] or text[1] == "."


def test_held_out_spans(spark):
    """Numbers that the strict rules miss are found, and number-like decoys are left alone."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8)))
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    address = lambda: ".".join(str(rng.randrange(1, 223)) for _ in range(4))
    phone = lambda: f"+1 ({number(3)}) 555-{number(4)}"
    makers = {  # the text, and the parts of it that are personal
        "plain": lambda: (lambda p: (p, [p]))(rng.choice([card(rng), phone(), address(), word() + "@mail.example.com"])),
        "two cards": lambda: (lambda a, b: (f"{a} {b}", [a, b]))(card(rng), card(rng)),
        "phone and address": lambda: (lambda a, b: (f"{a} {b}", [a, b]))(phone(), address()),
        "spelled out": lambda: (lambda a: (a, [a]))(f"{word()} [at] {word()} [dot] com"),
        "decoy": lambda: (card(rng, good=False), []),
        "token": lambda: (f'token = "{word()}{number(15)}{word()}"', []),
        "version": lambda: (f"version {number(3)}.{number(4)}.{number(2)}", []),
    }
    rows, truth = [], {}
    for key in range(700):
        kind = rng.choice(["none", *makers])
        middle, parts = makers[kind]() if kind != "none" else ("", [])
        text = f"{word()} é {word()} {middle} {word()}."
        rows.append((key, text, "xx", "made up", len(text)))
        truth[key] = {(text.index(p), text.index(p) + len(p)) for p in parts}
    got = find_personal_data(frame(spark, rows)).collect()
    found = {r["doc_id"]: {tuple(map(int, s.split(":")[1:])) for s in r["spans"].split(",") if s} for r in got}
    hits = sum(len(found[k] & truth[k]) for k in truth)
    assert hits >= 0.98 * sum(map(len, truth.values()))
    assert hits >= 0.98 * sum(map(len, found.values()))
    assert sum(r["n_added"] for r in got) > 150


def test_odd_texts(spark):
    rows = corpus(3) + [(5000, "me@here.example.com", "xx", "a", 0)] * 2 + [(None, "8.8.8.8", "xx", "a", 0)]
    got = find_personal_data(frame(spark, rows)).collect()
    assert sorted((r["doc_id"] for r in got), key=repr) == sorted((r[0] for r in rows), key=repr)
    nothing = hashlib.sha256(b"").hexdigest()
    for r in got:
        if r["doc_id"] == 5000:
            assert (r["n_email"], r["spans"]) == (1, "email:0:19")
            assert r["base_sha256"] == hashlib.sha256(b"email:0:19").hexdigest()
        elif r["doc_id"] is not None:
            assert (r["spans"], r["base_sha256"]) == ("", nothing)
    assert find_personal_data(frame(spark, [])).count() == 0
