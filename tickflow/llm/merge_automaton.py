"""Byte-pair encoding by an automaton compiled from the merges of a tokenizer.

The automaton reads tokens. It accepts, for every word, the one sequence of
tokens into which the merges turn it. At first any symbol may follow any other.
The merges are then built in one after the other, each by the same gadget: after
``a`` no token may come that begins with ``b``, as both would have become ``ab``;
``ab`` follows what ``a`` followed, and is followed by what ``b`` was followed by.
A token is a state: what may come next depends on the last token alone.

Tokens that begin alike are numbered side by side, later ones first, so what a
merge forbids is one range of numbers. A state is a sorted list of the bounds of
its forbidden ranges. Exactly one path leads to each place in a word. Its last arc is
found in a table of transitions that spells the tokens which end there, the longest
first: it is the one that the state before it lets follow. Ids are decoded by putting
the labels of their arcs together.

Made for tokenizer files with an end-of-word suffix whose words are normalised to
lower case (NFC) and written as byte symbols, and which have no decoder: labels
are then joined by a space.

Defined cases: a null or empty text, and one of white space only, has no ids and
decodes to an empty text; texts and words of any length are encoded whole, in time
in proportion to their length; repeated rows are encoded alike; an empty table
gives an empty result; other columns are not read.
"""

from __future__ import annotations

import json
import os
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.memory import Memory

WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
LAST = 256
REMEMBERED_WORDS = 200_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class MergeAutomaton:
    """Encodes a word's bytes; ``tokens`` lists each token's bytes with ``LAST`` added to the last byte of a word."""

    def __init__(self, tokens: dict[tuple[int, ...], int], merges: Iterable[tuple[int, int, int]]):
        merges, count = list(merges), max(tokens.values()) + 1
        follows, offset, widths = [1] * count, [0] * count, [0] * len(merges)
        made = {token for _, _, token in merges}
        if len(made) < len(merges):
            raise ValueError("two merges make the same token")
        for k in range(len(merges) - 1, -1, -1):  # how many tokens begin with each one, from this merge on
            a, b, token = merges[k]
            offset[token] = follows[a]
            follows[a] += follows[token]
            widths[k] = follows[b]
        self.places, at = [-1] * count, 0
        for token in set(tokens.values()) - made:
            self.places[token] = at
            at += follows[token]
        forbidden: list[dict[int, int]] = [{} for _ in range(count)]  # begin and end of each range
        first_part: dict[int, int] = {}
        useless = set()  # tokens that no word ever comes to, as earlier merges part them
        for (a, b, token), width in zip(merges, widths):
            if min(self.places[a], self.places[b]) < 0:
                raise ValueError("a merge uses a token that a later merge makes")
            self.places[token], first_part[token], part = self.places[a] + offset[token], a, b
            while part is not None and forbidden[a].get(self.places[part], 0) <= self.places[b]:
                part = first_part.get(part)
            if part is not None or a in useless or b in useless:
                useless.add(token)
                continue
            forbidden[token] = forbidden[b].copy()
            forbidden[a].setdefault(self.places[b], self.places[b] + width)
        self.bounds = [_union(ranges.items()) for ranges in forbidden]
        self.bounds.append([])  # the first state, before any token
        self.first, self.lengths = count, [0] * count
        self.endings: dict[int, list] = {}
        for symbols, token in tokens.items():
            self.lengths[token] = len(symbols)
            if token in useless:
                continue
            steps = self.endings
            for symbol in reversed(symbols):
                arc = steps.setdefault(symbol, [{}, -1])  # the steps before it, and the token that begins here
                steps = arc[0]
            arc[1] = token

    def encode(self, word: bytes) -> list[int]:
        symbols = [*word[:-1], word[-1] + LAST]
        reached = [self.first] + [-1] * len(word)
        waiting = [(len(word), self._ending(symbols, len(word)))]
        while waiting:
            end, tokens = waiting[-1]
            token = tokens[-1]
            begin = end - self.lengths[token]
            if reached[begin] < 0:
                waiting.append((begin, self._ending(symbols, begin)))
                continue
            tokens.pop()
            if not bisect_right(self.bounds[reached[begin]], self.places[token]) & 1:
                reached[end] = token
                waiting.pop()
        ids, at = [], len(word)
        while at:
            ids.append(reached[at])
            at -= self.lengths[reached[at]]
        return ids[::-1]

    def _ending(self, symbols: list[int], end: int) -> list[int]:
        """All tokens that end at a place, the longest last."""
        steps, found = self.endings, []
        while end and (arc := steps.get(symbols[end - 1])):
            steps, token = arc
            if token >= 0:
                found.append(token)
            end -= 1
        return found


def _union(ranges: Iterable[tuple[int, int]]) -> list[int]:
    """Bounds of the union of ranges: an odd number of bounds up to a place means that it is inside."""
    bounds: list[int] = []
    for begin, end in sorted(ranges):
        if bounds and begin <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += [begin, end]
    return bounds


class Tokenizer:
    """Encodes and decodes texts by the automaton of a tokenizer file."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, self.special = settings["model"], {t["content"]: t["id"] for t in settings["added_tokens"]}
        ids, ending = model["vocab"], model["end_of_word_suffix"]
        byte_of = {symbol: b for b, symbol in enumerate(byte_symbols())}
        tokens = {}
        for text, token in ids.items():
            if text not in self.special:
                last = text.endswith(ending) and text != ending
                symbols = [byte_of[c] for c in (text[: -len(ending)] if last else text)]
                tokens[*symbols[:-1], symbols[-1] + LAST * last] = token
        self.automaton = MergeAutomaton(tokens, ((ids[a], ids[b], ids[a + b]) for a, b in model["merges"]))
        self.labels = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for text, token in [*ids.items(), *self.special.items()]:
            self.labels[token] = text.encode()
        self.parts = regex.compile(WORD_PARTS).findall
        self.controls = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.marks = [text.encode() for text in self.special]
        self.of_part = Memory(lambda part: np.array(self.automaton.encode(part.encode()), "<i4").tobytes(), REMEMBERED_WORDS)
        self.of_word = Memory(self._word, REMEMBERED_WORDS)

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        text = text.lower() if text.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", text)))
        return b"".join(map(self.of_part.__getitem__, self.parts(text)))

    def encode(self, text: bytes) -> bytes:
        """Ids as little-endian 32-bit integers; names of control tokens in the text become those tokens."""
        if not any(mark in text for mark in self.marks):
            return b"".join(map(self.of_word.__getitem__, text.split()))
        parts = self.controls.split(text.decode())
        return b"".join(np.array([self.special[p]], "<i4").tobytes() if i % 2 else b"".join(map(self.of_word.__getitem__, p.encode().split())) for i, p in enumerate(parts))

    def decode(self, ids: list[int]) -> bytes:
        return b" ".join(map(self.labels.__getitem__, ids))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer(path)


def coder(path: str) -> Callable[[Column], Column]:
    """A column function from text to its ids and to the text they decode to; every executor can read ``path``."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def code(texts: pa.Array) -> pa.Array:
        one = _tokenizer(path)
        parts = [one.encode(text.as_py()) if text.is_valid else b"" for text in texts.cast(pa.large_binary())]
        ends = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))
        decoded = pa.array([one.decode(np.frombuffer(p, "<i4").tolist()) for p in parts], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return code


def encode_words(documents: DataFrame, path: str) -> DataFrame:
    """Every document's id with its token ids and the text they decode to."""
    return documents.select("doc_id", coder(path)(F.col("text")).alias("coded")).select("doc_id", "coded.ids", "coded.decoded")


def code_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document, to compare runs without moving texts.

    Uses the tokenizer ``word_bpe_49k.json`` in ``folder`` (TOKENIZER_DIR if not given).
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_words(spark.read.parquet(f"{root}/documents.parquet"), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
