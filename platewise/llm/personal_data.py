"""Finding personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict rules find what is certain. They miss numbers that run into their neighbours, phone numbers
without a country code and addresses spelled out against harvesters, so wider patterns propose more
spans. Nobody labels these by hand: several weak labelers (written form, checksum, known prefixes, the
words and characters around) vote on each span or abstain. Expectation-maximisation finds out how far
each labeler can be trusted from how often they agree, and its verdicts train the classifier that
decides on a span by its traits.

Only counts of equal votes and traits are gathered, over all documents. There are at most
``4 * 3**5 * 2**8`` of them, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.storage import for_texts, stored
from platewise.llm.words import slices
from platewise.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Spans beyond the strict rules need this probability.
LEAST_CERTAINTY = 0.9

# --- strict rules ----------------------------------------------------------------------

_MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
_MAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_STRICT = {
    # A match never starts within a run of digits: if the run's start fails, so does the rest of it.
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    doubled = "0246813579"
    return sum(int(d if i % 2 == 0 else doubled[int(d)]) for i, d in enumerate(reversed(digits))) % 10 == 0


def _valid(kind: str, match: str) -> bool:
    if kind == "ip":
        parts = [part.lstrip("0") or "0" for part in match.split(".")]
        return all(len(part) <= 3 and int(part) <= 255 for part in parts)
    digits = digits_of(match)
    return 14 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def _strict_emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the longest name before it and a host with a dot behind it."""
    last, at = 0, text.find("@")
    while at >= 0:
        host, start = _MAIL_HOST.match(text, at + 1), at
        while host and start > last and _MAIL_NAME.match(text, start - 1):
            start -= 1
        if host and start < at:
            yield start, host.end()
            last = host.end()
        else:
            last = at + 1
        at = text.find("@", last)


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of everything the strict rules find, in order."""
    found = [(start, end, "email") for start, end in _strict_emails(text)]
    for kind, pattern in _STRICT.items():
        found += [(*m.span(), kind) for m in pattern.finditer(text) if _valid(kind, m.group())]
    return in_order(found)


def in_order(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


# --- candidates, votes and traits ------------------------------------------------------

_WIDE = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?: ?[\[(]at[\])] ?| at )[A-Za-z0-9-]{1,63}+"
                        r"(?:(?: ?[\[(]dot[\])] ?| dot )[A-Za-z0-9-]{1,63}+)++"),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"),
    "card": re.compile(r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-])"
                        r"[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
}
_HOLDS_ANY = re.compile(r"[0-9@]|[\[(]dot[\])]| dot ")

# Gazetteers. Prefixes of card issuers; first digits of country calling codes; common top-level domains.
CARD_PREFIXES = ("2", "34", "35", "36", "37", "38", "39", "4", "51", "52", "53", "54", "55", "60", "62", "64", "65")
CALLING_CODES = ("1", "2", "30", "31", "32", "33", "34", "35", "36", "37", "38", "39", "4", "5", "6", "7", "8", "9")
MAIL_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "it", "uk", "nl", "ch", "at", "eu",
                "cn", "jp", "in", "br", "ru", "us", "ca", "au")
# Networks that stand for no one: this host, private, loopback, link-local, and multicast from 224 on.
LOCAL_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.")
# Words shortly before a span that speak for personal data of a kind, and for some other number.
CUES = {
    "email": {"email", "mail", "contact", "correo", "courriel"},
    "ip": {"ip", "ipv4", "client", "login"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "debit", "karte", "carte", "tarjeta"},
    "phone": {"phone", "telephone", "tel", "call", "mobile", "cell", "fax", "telefon", "téléphone", "teléfono"},
}
OTHER_CUES = {"version", "release", "isbn", "issn", "order", "invoice", "ticket", "sku", "serial", "token", "hash",
              "sha", "build", "tracking"}
_CUE_CHARACTERS = 40

# How often each labeler is taken to be right at first, and how many votes that assumption weighs.
LABELERS = {"form": (0.8, 5), "checksum": (0.98, 50), "gazetteer": (0.8, 5), "words": (0.9, 20), "characters": (0.8, 5)}
ABSTAIN = 2


def judge(text: str, start: int, end: int, kind: str) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """The labelers' votes on a span (1 for, 0 against, or ABSTAIN), and its traits."""
    span = text[start:end]
    digits = digits_of(span)
    before = re.findall(r"\w+", text[max(0, start - _CUE_CHARACTERS):start].lower())[-3:]
    cue, other = not CUES[kind].isdisjoint(before), not OTHER_CUES.isdisjoint(before)
    # A letter or an equal sign right beside a number makes it a part of something else.
    beside = (start > 0 and (text[start - 1].isalnum() or text[start - 1] in "_=/")) or \
        (end < len(text) and (text[end].isalnum() or text[end] in "_=/"))
    marked = span[0] == "+" or "(" in span
    if kind == "email":
        ending = re.split(r"[^A-Za-z0-9-]", span)[-1].lower()
        form, checked, known = ending.isalpha(), ABSTAIN, 1 if ending in MAIL_ENDINGS else ABSTAIN
    elif kind == "ip":
        form = not re.search(r"(?:^|\.)0[0-9]", span)
        checked = _valid("ip", span)
        known = not (span.startswith(LOCAL_NETWORKS) or len(digits) and int(span.split(".")[0][:4]) >= 224)
    elif kind == "card":
        form, checked, known = len(digits) in (14, 15, 16), passes_luhn(digits), digits.startswith(CARD_PREFIXES)
    else:
        form, checked = 1 if marked else ABSTAIN, 10 <= len(digits) <= 15
        known = digits.startswith(CALLING_CODES) if span[0] == "+" else ABSTAIN
    votes = (form, checked, known, 1 if cue else 0 if other else ABSTAIN, not beside)
    traits = (marked, any(c in " -" for c in span), form == 1, checked == 1, known == 1, cue, other, beside)
    return tuple(map(int, votes)), tuple(map(int, traits))


def propose(text: str, strict: list[tuple[int, int, str]]) -> list[dict]:
    """Spans for the labelers: what the strict rules found, and what the wider patterns add to it."""
    spans = {span: True for span in strict}
    for kind, pattern in _WIDE.items():
        for match in pattern.finditer(text):
            spans.setdefault((*match.span(), kind), False)
    out = []
    for span in in_order(list(spans)):
        start, end, kind = span
        votes, traits = judge(text, start, end, kind)
        out.append({"kind": kind, "start": start, "end": end, "strict": spans[span],
                    "votes": "".join(map(str, votes)), "traits": "".join(map(str, traits))})
    return out


_SPANS = "array<struct<kind: string, start: int, end: int, strict: boolean, votes: string, traits: string>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                 ("strict", pa.bool_()), ("votes", pa.string()), ("traits", pa.string())]))


def find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the strict finds and further candidates of every document, with votes and traits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in slices(batch.column("text")):
                part = batch.slice(first, end - first)
                spans = [propose(text, strict_spans(text)) if text and _HOLDS_ANY.search(text) else []
                         for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, _SPAN_TYPE)],
                                                 ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return for_texts(docs.select("doc_id", "text")).mapInArrow(run, f"doc_id {kind}, spans {_SPANS}")


# --- learning --------------------------------------------------------------------------

def weigh_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each vote pattern to be personal data, and each labeler's reliability.

    ``votes`` has a row per pattern and a column per labeler, ``counts`` the spans with that pattern.
    Reliability has two rows: how often a labeler is right about personal data, and about the rest.
    """
    assumed = np.array([(right * weight, (1 - right) * weight) for right, weight in LABELERS.values()])
    right = np.tile(assumed[:, 0] / assumed.sum(axis=1), (2, 1))
    share, cast = 0.5, votes != ABSTAIN
    for _ in range(rounds):
        yes = np.where(votes == 1, np.log(right[0]) - np.log(1 - right[1]), np.log(1 - right[0]) - np.log(right[1]))
        odds = np.log(share / (1 - share)) + np.where(cast, yes, 0.0).sum(axis=1)
        personal = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        for row, (weight, vote) in enumerate(((personal * counts, 1), ((1 - personal) * counts, 0))):
            agreed = (weight[:, None] * (votes == vote)).sum(axis=0)
            right[row] = (agreed + assumed[:, 0]) / ((weight[:, None] * cast).sum(axis=0) + assumed.sum(axis=1))
        share = ((personal * counts).sum() + 1) / (counts.sum() + 2)
    return personal, right


def fit_classifier(traits: np.ndarray, personal: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression on traits (and a constant), from probabilities as labels."""
    x = np.column_stack([np.ones(len(traits)), traits])
    weights, keep = np.zeros(x.shape[1]), np.full(x.shape[1], 0.1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        slope = x.T @ (counts * (personal - p)) - keep * weights
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(keep)
        step = np.linalg.solve(curve, slope)
        weights = weights + step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-9:
            break
    return weights


def learn(found: DataFrame) -> dict[tuple[str, str], float]:
    """Probability of being personal data by kind and traits, learnt from the votes in ``found``."""
    counted = (found.select(F.inline("spans")).groupBy("kind", "votes", "traits").count().collect())
    by_kind = defaultdict(list)
    for row in sorted(counted):
        by_kind[row["kind"]].append(row)
    certainty = {}
    for kind, rows in by_kind.items():
        votes, traits = (np.array([[int(v) for v in row[name]] for row in rows]) for name in ("votes", "traits"))
        counts = np.array([row["count"] for row in rows], dtype=np.float64)
        personal, _ = weigh_votes(votes, counts)
        weights = fit_classifier(traits, personal, counts)
        scores = 1 / (1 + np.exp(-np.clip(weights[0] + traits @ weights[1:], -50, 50)))
        certainty.update({(kind, row["traits"]): float(score) for row, score in zip(rows, scores)})
    return certainty


def choose(spans: list[dict], certainty: dict[tuple[str, str], float], least: float) -> list[tuple[int, int, str]]:
    """The strict spans and each certain candidate that overlaps none of them nor an earlier one."""
    strict = [(s["start"], s["end"], s["kind"]) for s in spans if s["strict"]]
    chosen, at, covered = list(strict), 0, 0
    for span in spans:
        if span["strict"] or certainty.get((span["kind"], span["traits"]), 0.0) < least:
            continue
        # Both lists are in order of their starts.
        while at < len(strict) and strict[at][0] < span["end"]:
            covered, at = max(covered, strict[at][1]), at + 1
        if span["start"] >= covered:
            chosen.append((span["start"], span["end"], span["kind"]))
            covered = span["end"]
    return in_order(chosen)


def find_personal_data(docs: DataFrame, least: float = LEAST_CERTAINTY) -> DataFrame:
    """Personal data in every text of (doc_id, text), one row per document.

    Returns doc_id; n_email, n_ip, n_card and n_phone, the finds of the strict rules; base_sha256, the
    digest of their spans; spans, these and those that the classifier adds; and n_added. Spans are
    written ``kind:start:end`` in code points, the end exclusive, and joined by commas in order. A null
    text is empty. Repeated rows and missing ids each keep their row; other columns are not read.
    """
    found = stored(find_candidates(docs), "personal-data")
    certainty = learn(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        for batch in batches:
            rows = []
            for spans in batch.column("spans").to_pylist():
                strict = [(s["start"], s["end"], s["kind"]) for s in spans if s["strict"]]
                every = choose(spans, certainty, least)
                kinds = [kind for _, _, kind in strict]
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(write(strict).encode()).hexdigest(), write(every),
                             len(every) - len(strict)))
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)], names)

    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_added"]
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"n_{k} long" for k in KINDS)
              + ", base_sha256 string, spans string, n_added long")
    return found.mapInArrow(run, schema)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document, to be masked or left out before training."""
    return find_personal_data(read_table(spark, root, "documents"))
