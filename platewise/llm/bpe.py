"""Byte-level BPE by dynamic programming over prefixes.

Merging byte pairs in rank order gives every prefix of a text one encoding, and the last token
of it is enough to know: the encoding of a prefix is the encoding of the part before its last
token, and then that token. So the encoder stores one token per prefix. A token may follow
another only if merging would not have crossed the border between them, which makes the last
token unique. A text can be extended by going on where it ended, and after an edit only the
prefixes near it are worked out anew.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.storage import for_texts
from platewise.llm.words import slices
from platewise.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How texts are split before encoding; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encodings of words and answers about pairs are remembered up to this many, then forgotten.
CACHE_WORDS = 150_000
CACHE_PAIRS = 1_000_000
# So many pieces of at most so many bytes are encoded side by side.
SIDE_BY_SIDE = 20_000
SIDE_BY_SIDE_BYTES = 48
_NEVER = 1 << 62


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the contents of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class PrefixEncoder:
    """Encodes byte strings with the tokens and ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens: dict[bytes, int] = {}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # A trie of the tokens: byte -> [token or -1, the bytes that may follow].
        self._trie: dict[int, list] = {}
        # The tokens that stand at a token's left and right edge while it is put together.
        self._left: dict[int, tuple[int, ...]] = {}
        self._right: dict[int, tuple[int, ...]] = {}
        self._merge: dict[tuple[int, int], int] = {}
        self._may_follow: dict[int, bool] = {}
        for token, rank in sorted(ranks.items(), key=lambda x: (len(x[0]) > 1, x[1])):
            if len(token) == 1:
                self._left[rank] = self._right[rank] = (rank,)
            else:
                # With the tokens of lower rank alone, a token that merging can reach is two.
                parts = self.encode(token)
                if len(parts) != 2:
                    continue
                self._left[rank] = (*self._left[parts[0]], rank)
                self._right[rank] = (*self._right[parts[1]], rank)
                for cut in range(1, len(token)):
                    left, right = self.tokens.get(token[:cut]), self.tokens.get(token[cut:])
                    if left is not None and right is not None:
                        self._merge[left, right] = rank
                # Pairs judged so far may now merge into this token.
                self._may_follow.clear()
            self.tokens[token] = rank
            node, entry = self._trie, None
            for byte in token:
                entry = node.setdefault(byte, [-1, {}])
                node = entry[1]
            entry[0] = rank

    def border_holds(self, first: int, second: int) -> bool:
        """Whether merging leaves a border between two tokens that stand side by side.

        Both tokens grow from single bytes. At each moment the tokens at the border could merge
        across it; they do if that merge ranks before the next merge on either side, and before
        an equal one on the right, because of equal merges the leftmost comes first.
        """
        left, right = self._right[first], self._left[second]
        i = j = 0
        while True:
            next_left = left[i + 1] if i + 1 < len(left) else _NEVER
            next_right = right[j + 1] if j + 1 < len(right) else _NEVER
            across = self._merge.get((left[i], right[j]), _NEVER)
            if across < next_left and across <= next_right:
                return False
            if next_left == next_right == _NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def extend(self, data: bytes, last: list[int], stop: Callable[[int], bool] | None = None) -> list[int]:
        """Append to ``last`` the last token of each longer prefix of ``data``.

        ``last[i]`` belongs to the prefix of i bytes; ``last[0]`` stands for the empty one.
        ``stop`` is asked after each prefix and may end the work early.
        """
        trie, known, done = self._trie, self._may_follow, len(last) - 1
        if len(known) > CACHE_PAIRS:
            known.clear()
        last += [-1] * (len(data) - done)
        # A token that ends in the new part may begin before it.
        for start in range(max(0, done + 1 - self.longest), len(data)):
            if stop and start > done and stop(start):
                del last[start + 1:]
                return last
            before, node = last[start], trie
            pair = before << 32
            for end in range(start, len(data)):
                entry = node.get(data[end])
                if entry is None:
                    break
                token, node = entry
                if token >= 0 and last[end + 1] < 0:
                    if start:
                        holds = known.get(pair + token)
                        if holds is None:
                            holds = known[pair + token] = self.border_holds(before, token)
                        if not holds:
                            continue
                    last[end + 1] = token
        return last

    def read_back(self, last: list[int]) -> list[int]:
        """The encoding of the longest prefix in ``last``."""
        out, end = [], len(last) - 1
        while end:
            out.append(last[end])
            end -= len(self.bytes_of[last[end]])
        return out[::-1]

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one piece of text, as merging its byte pairs in rank order gives them."""
        return self.read_back(self.extend(data, [-1]))

    def encode_piece(self, data: bytes) -> list[int]:
        """Like ``encode``; a piece that is a token itself is that token, reachable or not."""
        whole = self.ranks.get(data)
        return self.encode(data) if whole is None else [whole]


class EditableEncoding:
    """A byte string with the last token of each prefix, kept up to date under changes."""

    def __init__(self, encoder: PrefixEncoder, data: bytes = b""):
        self.encoder, self.data = encoder, data
        self.last = encoder.extend(data, [-1])

    @property
    def ids(self) -> list[int]:
        return self.encoder.read_back(self.last)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what was there keeps its stored tokens."""
        self.data += data
        self.encoder.extend(self.data, self.last)

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from ``start`` to ``end``.

        Work goes on past the edit until as many prefixes as the longest token has bytes end
        in the tokens they had before; the rest then follows unchanged. Returns the number of
        prefixes worked out.
        """
        old, moved = self.last, len(new) - (end - start)
        self.last = old[:start + 1]
        self.data = self.data[:start] + new + self.data[end:]
        same, enough = 0, self.encoder.longest

        def settled(at: int) -> bool:
            nonlocal same
            # Only tokens that lie wholly behind the edit can be the old ones again.
            behind = at - len(self.encoder.bytes_of[self.last[at]]) >= start + len(new)
            same = same + 1 if behind and old[at - moved] == self.last[at] else 0
            return same >= enough

        self.encoder.extend(self.data, self.last, settled)
        worked = len(self.last) - start - 1
        self.last += old[len(self.last) - moved:]
        return worked


class ManyEncoder:
    """Works out the prefixes of many short byte strings side by side, with NumPy.

    The same steps as ``PrefixEncoder.extend``: from each start, in order, the trie is followed
    for all strings at once, and each token met is stored where it may follow the last one.
    """

    SLOTS_BITS = 20

    def __init__(self, encoder: PrefixEncoder):
        self.encoder = encoder
        entries, inner = [[-1, encoder._trie]], 0
        steps, token_of, row_of = [], [], []
        for token, following in entries:  # grows while it is read: breadth first
            token_of.append(token)
            row_of.append(inner if following else -1)
            if following:
                steps.append((list(following), len(entries)))
                entries.extend(following.values())
                inner += 1
        # The entries after a node lie side by side: the first one with its byte, and 1 + the place of
        # each byte. Most nodes have one entry only; they share the first, empty row of places.
        self.first = np.array([first for _, first in steps], np.int32)
        self.byte = np.array([keys[0] for keys, _ in steps], np.uint8)
        forks = [row for row, (keys, _) in enumerate(steps) if len(keys) > 1]
        self.fork = np.zeros(inner, np.int32)
        self.fork[forks] = np.arange(1, len(forks) + 1)
        self.place = np.zeros((len(forks) + 1, 256), np.uint16)
        for at, row in enumerate(forks, 1):
            keys = steps[row][0]
            self.place[at, keys] = np.arange(1, len(keys) + 1)
        self.token_of, self.row_of = np.array(token_of, np.int32), np.array(row_of, np.int32)
        self.length = np.zeros(max(encoder.bytes_of) + 1, np.int32)
        for token, data in encoder.bytes_of.items():
            self.length[token] = len(data)
        # Answers about pairs, each in the one slot its hash gives; -1 is no pair.
        self._pairs = np.full(1 << self.SLOTS_BITS, -1, np.int64)
        self._holds = np.zeros(1 << self.SLOTS_BITS, bool)

    def _borders(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        pairs = (first.astype(np.int64) << 32) | second
        slots = ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                 >> np.uint64(64 - self.SLOTS_BITS)).astype(np.int64)
        out, unknown = self._holds[slots], np.flatnonzero(self._pairs[slots] != pairs)
        if len(unknown):
            new, where = np.unique(pairs[unknown], return_inverse=True)
            holds = np.array([self.encoder.border_holds(x >> 32, x & 0xFFFFFFFF) for x in new.tolist()], bool)
            out[unknown] = holds[where]
            self._pairs[slots[unknown]], self._holds[slots[unknown]] = pairs[unknown], holds[where]
        return out

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece, as little-endian 32-bit numbers."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        width = int(sizes[0])
        data = np.array(pieces, f"S{width}").view(np.uint8).reshape(len(pieces), width)[order].T.copy()
        longer = [int(np.searchsorted(-sizes, -n)) for n in range(width + 1)]  # pieces with over n bytes
        last = np.full((width + 1, len(pieces)), -1, np.int32)
        for start in range(width):
            rows = np.arange(longer[start])
            state = np.zeros(len(rows), np.int32)
            for end in range(start, width):
                live = np.searchsorted(rows, longer[end])
                rows = rows[:live]
                state, byte = state[:live], data[end, rows]
                place = np.where(self.byte[state] == byte, 1, self.place[self.fork[state], byte])
                found = np.flatnonzero(place)
                if not len(found):
                    break
                rows, entry = rows[found], self.first[state[found]] + place[found] - 1
                token = self.token_of[entry]
                fits = np.flatnonzero((token >= 0) & (last[end + 1, rows] < 0))
                if start and len(fits):
                    fits = fits[self._borders(last[start, rows[fits]], token[fits])]
                last[end + 1, rows[fits]] = token[fits]
                state = self.row_of[entry]
                onward = np.flatnonzero(state >= 0)
                rows, state = rows[onward], state[onward]
        return self._read_back(last, sizes, order)

    def _read_back(self, last: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> list[bytes]:
        at, rows, found = sizes.copy(), np.arange(len(sizes)), []
        while len(rows):
            token = last[at[rows], rows]
            found.append((rows, token))
            at[rows] -= self.length[token]
            rows = rows[at[rows] > 0]
        counts = np.zeros(len(sizes), np.int64)
        for rows, _ in found:
            counts[rows] += 1
        ends = np.cumsum(counts)
        ids = np.empty(int(ends[-1]), "<u4")
        for back, (rows, token) in enumerate(found):
            ids[ends[rows] - 1 - back] = token
        flat, cuts = ids.tobytes(), (4 * np.concatenate([[0], ends])).tolist()
        out: list[bytes] = [b""] * len(sizes)
        for i, where in enumerate(order.tolist()):
            out[where] = flat[cuts[i]:cuts[i + 1]]
        return out


class TextEncoder:
    """Encodes and decodes texts; ids are little-endian 32-bit numbers.

    The ids of words are remembered. The new words of a batch of texts are encoded together.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.encoder = PrefixEncoder(ranks)
        self.many = ManyEncoder(self.encoder)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.token_bytes = [self.encoder.bytes_of.get(i, b"") for i in range(max(ranks.values()) + 1)]

    def _learn(self, pieces: set[str]) -> None:
        ranks, short = self.encoder.ranks, []
        for piece in pieces:
            data = piece.encode("utf-8")
            whole = ranks.get(data)
            if whole is not None:  # a piece that is a token is that token, whatever merging gives
                self.known[piece] = whole.to_bytes(4, "little")
            elif len(data) > SIDE_BY_SIDE_BYTES or data[-1] == 0:  # NumPy strips final zero bytes
                self.known[piece] = np.array(self.encoder.encode(data), "<u4").tobytes()
            else:
                short.append((piece, data))
        for i in range(0, len(short), SIDE_BY_SIDE):
            part = short[i:i + SIDE_BY_SIDE]
            self.known.update(zip([x for x, _ in part], self.many.encode([x for _, x in part])))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        parts = [self.split(text) for text in texts]
        self._learn(set(chain.from_iterable(parts)).difference(self.known))
        return [b"".join(map(self.known.__getitem__, part)) for part in parts]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_ENCODERS: dict[int, TextEncoder] = {}


def text_encoder(ranks: bytes, pattern: str = SPLIT_PATTERN) -> TextEncoder:
    """The encoder for the contents of a rank file, built once per worker process."""
    key = hash((ranks, pattern))
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(read_ranks(ranks), pattern)
    return _ENCODERS[key]


def load_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """Contents of a rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids`` to (doc_id, text): the token ids as little-endian unsigned 32-bit numbers.

    The text goes; ``decode_documents`` brings it back. A null text is empty and has no ids.
    The vocabulary is under a megabyte and travels with the tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks, pattern)
        for batch in batches:
            for first, end in slices(batch.column("text")):
                part = batch.slice(first, end - first)
                ids = encoder.encode([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return for_texts(docs).select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that the token ids stand for, to (doc_id, ids)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks)
        for batch in batches:
            for first, end in slices(batch.column("ids"), 16 << 20):
                part = batch.slice(first, end - first)
                texts = [encoder.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 [*part.schema.names, "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return for_texts(encoded).select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")


def encode_and_check(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Digests of the token ids and of the text decoded from them, one row per document."""
    both = decode_documents(encode_documents(docs, ranks), ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and text."""
    return encode_and_check(read_table(spark, root, "documents"), load_ranks())
