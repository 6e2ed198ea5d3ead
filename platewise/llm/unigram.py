"""Counting the tokens of a unigram vocabulary without building them.

The best segmentation of a text is the one with the highest sum of piece scores. An
Aho-Corasick automaton lists every vocabulary piece that ends at each character; for each
position the search keeps only the best score so far and the number of pieces behind it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from platewise.llm.storage import for_texts
from platewise.llm.words import slices
from platewise.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
# A space is written as this mark; a run of marks opens a word, and texts begin with one.
MARK = "▁"
# An unknown character scores this much below the lowest piece.
UNKNOWN_PENALTY = 10.0
CACHE_WORDS = 500_000


def read_pieces(data: bytes) -> tuple[list[tuple[str, float]], bool]:
    """Pieces with scores from the contents of a model file, and whether bytes stand in for
    unknown characters."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_proto=data)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    has_bytes = any(model.is_byte(i) for i in range(model.get_piece_size()))
    return [(model.id_to_piece(i), model.get_score(i)) for i in plain], has_bytes


class TokenCounter:
    """Counts the pieces of the best segmentation, word by word.

    A word is a run of marks with the characters up to the next mark, so pieces of several marks,
    as in indented text, find their place. If a piece could cross from one word to the next,
    texts are not divided.

    Between segmentations of equal score the one whose last piece began first wins, at every
    position, as a left-to-right search that only accepts higher scores has it. Unknown
    characters count as their UTF-8 bytes if the vocabulary has ``byte_pieces``, and else a run of
    them as one token.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_pieces: bool):
        self.byte_pieces = byte_pieces
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        # With byte pieces, a line feed that no piece holds divides words like white space does.
        alone = byte_pieces and not any("\n" in piece for piece, _ in pieces)
        # Without byte pieces, an unknown mark would join the unknown characters around it.
        whole = any(MARK in piece.lstrip(MARK) for piece, _ in pieces) or \
            not (byte_pieces or any(piece == MARK for piece, _ in pieces))
        self.split = re.compile(r"(?s:.+)" if whole else
                                rf"[ {MARK}]+[^ {MARK}\n]*|[^ {MARK}\n]+|\n" if alone else
                                rf"[ {MARK}]+[^ {MARK}]*").findall
        self.cache_words = 0 if whole else CACHE_WORDS
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces in the best segmentation of one word."""
        size = len(word)
        score, count, odd = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        found: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.matches.iter(word):
            found[end].append(match)  # the longest piece comes first
        for end, matches in enumerate(found, 1):
            best, pieces, unknown, single = float("-inf"), 0, False, False
            for length, value in matches:
                value += score[end - length]
                if value > best:
                    best, pieces = value, count[end - length] + 1
                single = single or length == 1
            if not single and score[end - 1] + self.unknown > best:
                best, unknown = score[end - 1] + self.unknown, True
                if self.byte_pieces:
                    pieces = count[end - 1] + len(word[end - 1].encode("utf-8"))
                else:
                    pieces = count[end - 1] + (not odd[end - 1])
            score[end], count[end], odd[end] = best, pieces, unknown
        return count[size]

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text; an empty text has none."""
        if len(self.known) > self.cache_words:
            self.known.clear()
        parts = [self.split(text if text[0] in (" ", MARK) else " " + text) if text else [] for text in texts]
        for word in set(chain.from_iterable(parts)).difference(self.known):
            self.known[word] = self.count_word(word.replace(" ", MARK))
        return [sum(map(self.known.__getitem__, part)) for part in parts]


_COUNTERS: dict[int, TokenCounter] = {}


def token_counter(model: bytes) -> TokenCounter:
    """The counter for the contents of a model file, built once per worker process."""
    if hash(model) not in _COUNTERS:
        _COUNTERS[hash(model)] = TokenCounter(*read_pieces(model))
    return _COUNTERS[hash(model)]


def load_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """Contents of a model file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``n_tokens`` of each document of (doc_id, text); a null text has none.

    The vocabulary is about half a megabyte and travels with the tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(model)
        for batch in batches:
            for first, end in slices(batch.column("text")):
                part = batch.slice(first, end - first)
                counts = counter.count([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64())],
                                                 ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return for_texts(docs).select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary, for budgets and packing."""
    return count_tokens(read_table(spark, root, "documents"), load_model())
