"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

Each match of the split pattern (a *pre-token*) is encoded in two tiers.  A
minimal perfect hash over the vocabulary resolves pre-tokens that are one
token as they stand.  The others are merged pair by pair: the bytes form a
linked list, and a heap yields the adjacent pair of lowest rank.

Vocabularies are read, never trained.  Special tokens have no meaning here;
their strings are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cartvec.llm.common import Memo, prepare_python

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENCODED = "ids binary, n_tokens long"
DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class PerfectHash:
    """Byte strings to 0..n-1 without a free slot: hash and displace.

    Keys fall into small buckets.  For each bucket, largest first, the build
    searches the displacement that moves all of its keys to free slots; a
    bucket of one key stores its slot outright, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // 2)
        self.displacements = [0] * self.buckets
        self.keys: list[bytes] = [b""] * self.size
        self.index = np.zeros(self.size, dtype=np.uint32)
        members: dict[int, list[tuple[int, int]]] = {}
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            members.setdefault(h % self.buckets, []).append((h, i))
        free = [True] * self.size
        following = 0
        for bucket, inside in sorted(members.items(), key=lambda x: (-len(x[1]), x[0])):
            if len(inside) == 1:
                while not free[following]:
                    following += 1
                slots = [following]
                self.displacements[bucket] = -following - 1
            else:
                d = 0
                while True:
                    slots = [self._slot(h, d) for h, _ in inside]
                    if len(set(slots)) == len(slots) and all(free[s] for s in slots):
                        break
                    d += 1
                self.displacements[bucket] = d
            for slot, (_, i) in zip(slots, inside):
                free[slot] = False
                self.keys[slot] = keys[i]
                self.index[slot] = i

    def _slot(self, h: int, d: int) -> int:
        return (((h ^ (d * 0x9E3779B97F4A7C15)) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF) >> 32) % self.size

    def find(self, key: bytes) -> int:
        """The key's position in the list it was built from, or -1."""
        if not self.size:
            return -1
        h = xxhash.xxh3_64_intdigest(key)
        d = self.displacements[h % self.buckets]
        slot = -d - 1 if d < 0 else self._slot(h, d)
        return int(self.index[slot]) if self.keys[slot] == key else -1


class Codec:
    """Encoder and decoder of one vocabulary.

    ``tokens`` lists the vocabulary's byte strings in the order of their ids,
    which are also their merge ranks.
    """

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN, memo: int = 200_000):
        self.tokens = tokens
        self.lookup = PerfectHash(tokens)
        # Every merge starts from single bytes and their pairs, so these ranks stand in plain lists.
        self.bytes = [self.lookup.find(bytes([a])) for a in range(256)]
        self.pairs = [self.lookup.find(bytes([a, b])) for a in range(256) for b in range(256)]
        self.pieces = regex.compile(pattern).findall
        self.memo = Memo(self._encode_piece, memo)

    def _encode_piece(self, text: str) -> bytes:
        piece = text.encode("utf-8")
        whole = self.lookup.find(piece)
        ids = [whole] if whole >= 0 else self._merge(piece)
        return np.array(ids, dtype="<u4").tobytes()

    def _merge(self, piece: bytes) -> list[int]:
        """Merge adjacent parts, lowest rank first and leftmost among equals, until no pair is a token."""
        n, find = len(piece), self.lookup.find
        end = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        token, pairs = [self.bytes[b] for b in piece], self.pairs
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := pairs[piece[i] << 8 | piece[i + 1]]) >= 0]
        heapq.heapify(heap)
        while heap:
            merged, left, stop = heapq.heappop(heap)
            right = end[left] if end[left] else n
            if not end[left] or right >= n or end[right] != stop:
                continue
            end[left], end[right], token[left] = stop, 0, merged
            if stop < n:
                before[stop] = left
                if (rank := find(piece[left : end[stop]])) >= 0:
                    heapq.heappush(heap, (rank, left, end[stop]))
            if (previous := before[left]) >= 0 and (rank := find(piece[previous:stop])) >= 0:
                heapq.heappush(heap, (rank, previous, stop))
        return [t for t, stop in zip(token, end) if stop]

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        return b"".join(map(self.memo.__getitem__, self.pieces(text))) if text else b""

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def read_vocabulary(spark: SparkSession, path: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> list[bytes]:
    """Tokens by id from a rank file (a base64 token and its rank on each line).

    ``path`` names the file or its folder; by default the folder that the
    environment variable ``TOKENIZER_DIR`` names.  Every byte must be a token.
    """
    path = path or os.environ["TOKENIZER_DIR"]
    if not path.endswith(".tiktoken"):
        path = f"{path.rstrip('/')}/{name}"
    if urlparse(path).scheme:
        lines = [r[0] for r in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as f:
            lines = f.read().splitlines()
    ranks = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in lines if line))
    if [r for r, _ in ranks] != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} have gaps or repeats")
    if len({t for _, t in ranks if len(t) == 1}) != 256:
        raise ValueError(f"{path} lacks tokens for single bytes")
    return [token for _, token in ranks]


_CODECS: dict[tuple, Codec] = {}


def _codec(shared, key: tuple) -> Codec:
    """The worker's codec for a vocabulary, built once and kept between tasks."""
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = Codec(shared.value, key[1])
    return _CODECS[key]


def _share(spark: SparkSession, tokens: list[bytes], pattern: str):
    prepare_python(spark)
    return spark.sparkContext.broadcast(tokens), (xxhash.xxh3_64_hexdigest(b"\0".join(tokens)), pattern)


def encode(spark: SparkSession, text: str | Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """Struct ``(ids binary, n_tokens long)`` of a text column; a null text counts as empty."""
    shared, key = _share(spark, tokens, pattern)

    @F.pandas_udf(ENCODED)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(shared, key)
        for texts in batches:
            ids = [codec.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "n_tokens": [len(x) // 4 for x in ids]})

    return run(text)


def decode(spark: SparkSession, ids: str | Column, tokens: list[bytes]) -> Column:
    """The text of an ids column as :func:`encode` gives it; null for null ids."""
    shared, key = _share(spark, tokens, SPLIT_PATTERN)

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared, key)
        for column in batches:
            yield pd.Series([None if x is None else codec.decode(x).decode("utf-8", "replace") for x in column], dtype=object)

    return run(ids)


def round_trip_digests(spark: SparkSession, text: str | Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """Encode, decode and digest in one pass: ``(n_tokens, ids_sha256, decoded_sha256)``.

    The ids of a corpus are about as large as its text; where only their
    digests are wanted, they never leave the worker.
    """
    shared, key = _share(spark, tokens, pattern)

    @F.pandas_udf(DIGESTS)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(shared, key)
        for texts in batches:
            rows = []
            for text in texts:
                ids = codec.encode(text)
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return run(text)
