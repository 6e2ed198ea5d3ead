from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from platewise.llm import bpe, unigram
from tests.llm.cases import COLUMNS, corpus, frame, saved

ODD = "aab abcé \n\t'stllre 0123한😀\x00\x1c\x85　 …▁<>"


def strange_texts(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice(ODD) for _ in range(rng.randrange(40))) for _ in range(n)]


def test_ids_equal_the_tokenizer_library(spark, tmp_path):
    rows = corpus(9, 150) + [(90000 + i, t, "", "", 0) for i, t in enumerate(strange_texts(1, 500))]
    ranks = bpe.load_ranks()
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    want = set()
    for doc_id, text, *_ in rows:
        ids = np.array(other.encode_ordinary(text or ""), "<u4")
        want.add((doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                  hashlib.sha256((text or "").encode()).hexdigest()))
    assert {tuple(r) for r in bpe.document_tokens(spark, saved(spark, rows, tmp_path)).collect()} == want


def test_appends_and_edits_equal_encoding_anew():
    encoder = bpe.PrefixEncoder(dict(list(bpe.read_ranks(bpe.load_ranks()).items())[:5000]))
    rng, tokens = random.Random(2), list(encoder.ranks)
    some = lambda n: b"".join(rng.choice(tokens) for _ in range(n))
    for _ in range(300):
        text = bpe.EditableEncoding(encoder, some(rng.randrange(80)))
        text.append(some(3))
        at = rng.randrange(len(text.data))
        text.replace(at, min(len(text.data), at + rng.randrange(5)), some(rng.randrange(3)))
        assert text.last == encoder.extend(text.data, [-1]) and text.ids == encoder.encode(text.data)
    long = bpe.EditableEncoding(encoder, some(5000))
    assert long.replace(100, 101, b"x") < 500 < len(long.data)


def test_counts_equal_the_tokenizer_library(spark, tmp_path):
    model = unigram.load_model()
    pieces, has_bytes = unigram.read_pieces(model)
    vocabulary = [("<unk>", 0.0)] + [(f"<0x{i:02X}>", 0.0) for i in range(256)] + pieces
    other = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=has_bytes))
    other.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
    rows = corpus(10, 100) + [(90000 + i, t, "", "", 0) for i, t in enumerate(strange_texts(3, 500))]
    spaced = ["x" + " " * 16 + "y", "a   b", "def f():\n    if x:\n        return  1   ", " " * 40, "   a", "a \n  \n b"]
    rows += [(95000 + i, t, "", "", 0) for i, t in enumerate(spaced)]
    want = {r[0]: len(other.encode(r[1] or "", add_special_tokens=False).ids) for r in rows}
    assert dict(map(tuple, unigram.document_token_counts(spark, saved(spark, rows, tmp_path)).collect())) == want


@pytest.mark.parametrize("crossing", [False, True])
@pytest.mark.parametrize("mark_known", [False, True])
def test_ties_and_unknown_runs_without_byte_pieces(crossing, mark_known):
    rng = random.Random(4)
    drawn = {"".join(rng.choice("ab▁") for _ in range(rng.randrange(1, 5))) for _ in range(40)} - {"▁"}
    pieces = [(p, float(-rng.randrange(3))) for p in sorted(drawn) if crossing or "▁" not in p.lstrip("▁")]
    pieces += [("▁", -1.0)] * mark_known
    other = Tokenizer(models.Unigram([("<unk>", 0.0)] + pieces, unk_id=0, byte_fallback=False))
    other.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
    texts = ["".join(rng.choice("aabb  xy\n") for _ in range(rng.randrange(1, 30))) for _ in range(500)]
    assert unigram.TokenCounter(pieces, False).count(texts) == [len(other.encode(t).ids) for t in texts]


def test_no_documents(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert bpe.encode_and_check(empty, bpe.load_ranks(os.environ["TOKENIZER_DIR"])).count() == 0
    assert unigram.count_tokens(frame(spark, [(None, None, "", "", 0)]), unigram.load_model()).first()["n_tokens"] == 0
