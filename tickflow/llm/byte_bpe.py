"""Byte-level BPE encoding and decoding of whole texts.

Text is cut into pre-tokens by a pattern. A piece that is itself a token is
resolved by a minimal perfect hash over the vocabulary: one slot for each token
and none to spare. Any other piece is merged from its bytes: a heap yields the
best-ranked pair of neighbours in a linked list, so a piece of n bytes takes
n log n steps however long it is. Short pieces already seen by a worker are kept in
a bounded memory, since words repeat.

Defined cases: a null text encodes like an empty one, to no ids, which decode to no
bytes. Control strings in a text are ordinary text. Repeated rows are encoded alike,
texts of any length whole; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES = 200_000
REMEMBERED_LENGTH = 64


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank, from a file of lines with base64 token and rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Minimal perfect hash from tokens to their ids.

    Tokens are dealt into buckets; each bucket, largest first, gets the first
    seed that sends all its tokens to free slots. Buckets of one take the slots
    that are left.
    """

    def __init__(self, tokens: list[bytes]):
        from xxhash import xxh3_64_intdigest

        self._hash, n = xxh3_64_intdigest, len(tokens)
        buckets: list[list[int]] = [[] for _ in range(n)]
        for i, token in enumerate(tokens):
            buckets[self._hash(token) % n].append(i)
        self.tokens, self.ids, self.seeds = [b""] * n, [-1] * n, [0] * n
        for b in sorted(range(n), key=lambda b: -len(buckets[b])):
            if len(buckets[b]) < 2:
                break
            seed, slots = 0, []
            while not slots:
                seed += 1
                slots = [self._hash(tokens[i], seed) % n for i in buckets[b]]
                if len(set(slots)) < len(slots) or any(self.ids[s] >= 0 for s in slots):
                    slots = []
            self.seeds[b] = seed
            for i, slot in zip(buckets[b], slots):
                self.ids[slot], self.tokens[slot] = i, tokens[i]
        free = (s for s in range(n) if self.ids[s] < 0)
        for b in (b for b in range(n) if len(buckets[b]) == 1):
            slot = next(free)
            self.seeds[b] = -slot - 1
            self.ids[slot], self.tokens[slot] = buckets[b][0], tokens[buckets[b][0]]

    def get(self, token: bytes) -> int:
        """The token's id, or -1 if it is not in the vocabulary."""
        seed = self.seeds[self._hash(token) % len(self.ids)]
        slot = -seed - 1 if seed < 0 else self._hash(token, seed) % len(self.ids)
        return self.ids[slot] if self.tokens[slot] == token else -1


class Encoder(dict):
    """Ids of a piece of text as little-endian 32-bit bytes, computed when first asked for."""

    def __init__(self, path: str):
        import regex

        self.vocabulary = read_ranks(path)
        self.lookup = PerfectHash(self.vocabulary)
        self.ranks = {token: rank for rank, token in enumerate(self.vocabulary)}
        self.split = regex.compile(PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.lookup.get(data)
        ids = [whole] if whole >= 0 else self.merge(data)
        packed = np.array(ids, "<i4").tobytes()
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = packed
        return packed

    def merge(self, data: bytes) -> list[int]:
        """Merges neighbours by rank, the leftmost first among equal ranks."""
        rank_of, n = self.ranks.get, len(data)
        ends = list(range(1, n + 1))  # of the part that begins here; 0 once merged away
        before = list(range(-1, n - 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(data[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = ends[i]
            if not middle or middle >= n or ends[middle] != end:
                continue  # one of the two parts has changed since
            ends[i], ends[middle] = end, 0
            if end < n:
                before[end] = i
                if (rank := rank_of(data[i : ends[end]])) is not None:
                    heappush(heap, (rank, i, ends[end]))
            if i and (rank := rank_of(data[before[i] : end])) is not None:
                heappush(heap, (rank, before[i], end))
        out, at = [], 0
        while at < n:
            out.append(self.ranks[data[at : ends[at]]])
            at = ends[at]
        return out

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text))) if text else b""

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _lists(parts: list[bytes]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def encoder(ranks: str) -> Callable[[Column], Column]:
    """A column function from text to token ids; ``ranks`` is a file every executor can read."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        one = _encoder(ranks)
        return _lists([one.encode(text.as_py()) for text in texts])

    return encode


def decoder(ranks: str) -> Callable[[Column], Column]:
    """A column function from token ids back to the text's bytes; null gives none."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        one = _encoder(ranks)
        return pa.array([one.decode(row.values.to_numpy().tolist()) if row.is_valid else b"" for row in ids], pa.binary())

    return decode


def coder(ranks: str) -> Callable[[Column], Column]:
    """A column function from text to both its ids and the bytes they decode to.

    Spark would encode a text again for each column that is built from its ids.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def code(texts: pa.Array) -> pa.Array:
        one = _encoder(ranks)
        parts = [one.encode(text.as_py()) for text in texts]
        decoded = pa.array([one.decode(np.frombuffer(p, "<i4").tolist()) for p in parts], pa.binary())
        return pa.StructArray.from_arrays([_lists(parts), decoded], ["ids", "decoded"])

    return code


def encode_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """Every document's id with its token ids and the bytes they decode to."""
    return documents.select("doc_id", coder(ranks)(F.col("text")).alias("coded")).select("doc_id", "coded.ids", "coded.decoded")


def digest(encoded: DataFrame) -> DataFrame:
    """Token count and digests of ids and decoded text, to compare runs without moving the texts."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encodes and decodes every document with the multilingual ranks in ``folder`` (TOKENIZER_DIR if not given)."""
    ranks = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return digest(encode_documents(spark.read.parquet(f"{root}/documents.parquet"), ranks))
