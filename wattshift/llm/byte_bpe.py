"""Byte-level BPE encoding and decoding with a given rank file.

A text is split into pieces, and each piece is encoded by dynamic programming
over its prefixes: for every prefix, exactly one token can come last. It is the
suffix token that forms a stable pair with the last token of the prefix before
it, where *stable* means that merging by rank, applied to the bytes of both,
gives the two tokens back. The table of last tokens grows from left to right, so
bytes are appended without touching what is there, and after an edit only the
part from the edit on is computed again.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# White space and the word after it. No piece reaches over such a border. Python
# also counts the four separators \x1c-\x1f as white space; the pieces don't.
SEGMENT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

# Bounds of what an encoder remembers: pairs of tokens, and bytes of known words.
REMEMBERED_PAIRS = 500_000
REMEMBERED_BYTES = 48 * 1024 * 1024
ENTRY_BYTES = 150  # of a known word, besides its text and ids


def read_ranks(path: str) -> bytes:
    """The rank file: a line for each token, its bytes in base 64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Memory(dict):
    """Packed ids of words. When they take half of ``REMEMBERED_BYTES``, they become the
    older ones and replace those before them; words that come again are taken back."""

    size = 0

    def __init__(self):
        super().__init__()
        self.older: dict[str, bytes] = {}

    def keep(self, word: str, ids: bytes) -> bytes:
        size = ENTRY_BYTES + 4 * len(word) + len(ids)
        if self.size + size > REMEMBERED_BYTES // 2:
            self.older = dict(self)
            self.clear()
            self.size = 0
        if size < REMEMBERED_BYTES // 100:
            self[word] = ids
            self.size += size
        return ids


class PrefixEncoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._endings = ahocorasick.Automaton()  # finds every token that ends at a byte
        for token, rank in ranks.items():
            self._endings.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self._endings.make_automaton()
        self._stable: dict[int, bool] = {}
        self._known = Memory()
        # The two tokens that each one is joined from; none for bytes, and where joining
        # by rank doesn't lead to the token.
        self._parts: dict[int, tuple[int, int]] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            for border in range(1, len(token)):
                first, second = ranks.get(token[:border], rank), ranks.get(token[border:], rank)
                if first < rank and second < rank and self._keeps_border(first, second, rank):
                    self._parts[rank] = first, second
                    break

    def _keeps_border(self, first: int, second: int, limit: int) -> bool:
        """Whether joining neighbours, the pair of lowest rank first, leaves these two
        tokens of their bytes, as long as only ranks below ``limit`` are joined.

        The joins are undone, the latest first. Before each of them, the two tokens at
        the border must not have been the better pair.
        """
        ranks, tokens, parts = self.ranks, self.tokens, self._parts
        while True:
            if ranks.get(tokens[first] + tokens[second], limit) < limit:
                return False
            # Of equal ranks, the left pair is joined first.
            if first > second and first in parts or second not in parts:
                if first not in parts:
                    return True
                limit, first = first, parts[first][1]
            else:
                limit, second = second + 1, parts[second][0]

    def is_stable(self, before: int, token: int) -> bool:
        """Whether the two tokens can stand side by side; -1 is the start."""
        pair = before << 32 | token
        known = self._stable.get(pair)
        if known is None:
            is_joined = token in self._parts or len(self.tokens[token]) == 1
            known = is_joined and (before < 0 or self._keeps_border(before, token, len(self.ranks)))
            if len(self._stable) >= REMEMBERED_PAIRS:
                self._stable.clear()
            self._stable[pair] = known
        return known

    def last_tokens(self, data: bytes, last: list[int] | None = None) -> list[int]:
        """The last token of each prefix of ``data``; item 0 is the start, -1.

        ``last`` may hold the items of the first prefixes, as left by an earlier
        call for a text that begins alike.
        """
        last = [-1] if last is None else list(last)
        known, stable = len(last), self._stable
        last += [-1] * (len(data) + 1 - known)
        for end, (before, token) in self._endings.iter(data.decode("latin-1"), max(0, known - self.longest)):
            if end + 1 >= known and last[end + 1] < 0:
                is_stable = stable.get(last[end - before] << 32 | token)
                if self.is_stable(last[end - before], token) if is_stable is None else is_stable:
                    last[end + 1] = token
        return last

    def encode_piece(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        if whole is not None and self.is_stable(-1, whole):
            return [whole]
        last, ids, end = self.last_tokens(data), [], len(data)
        while end:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text. Words come again and again, so their ids are kept,
        packed as bytes: these take little memory and nothing to collect."""
        known, fresh = self._known, self._encode_segment
        return np.frombuffer(b"".join([known.get(s) or fresh(s) for s in SEGMENT.findall(text)]), np.int32)

    def _encode_segment(self, segment: str) -> bytes:
        known = self._known
        ids = known.older.get(segment)
        if ids is None:
            pieces = PIECE.findall(segment)
            if len(pieces) == 1:
                return self._encode_piece(segment)
            ids = b"".join([known.get(p) or self._encode_piece(p) for p in pieces])
        return known.keep(segment, ids)

    def _encode_piece(self, piece: str) -> bytes:
        ids = self._known.older.get(piece)
        return self._known.keep(piece, ids or array("i", self.encode_piece(piece.encode())).tobytes())


def token_table(ranks_file: bytes) -> dict[bytes, int]:
    """The rank of each token."""
    lines = (line.split() for line in ranks_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@functools.lru_cache(maxsize=1)
def _encoder(ranks_file: bytes) -> PrefixEncoder:
    return PrefixEncoder(token_table(ranks_file))


@functools.lru_cache(maxsize=1)
def _tokens(ranks_file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in token_table(ranks_file).items()}


def encode(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document's whole text.

    No special tokens are added or recognised. A missing text has no tokens. The
    rank file, of a fixed size, is read once and sent to the executors.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "token_ids"]
            )

    return documents.select("doc_id", "text").mapInArrow(encode_batches, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Rows of ``encode`` with the bytes that their ids stand for, as ``decoded``."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(ranks.value).__getitem__
        for batch in batches:
            texts = [b"".join(map(token, ids.values.to_numpy().tolist())) for ids in batch.column("token_ids")]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.select("doc_id", "token_ids").mapInArrow(
        decode_batches, "doc_id long, token_ids array<int>, decoded binary"
    )
