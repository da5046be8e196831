"""Words of whole texts as 64-bit hashes, computed batch-wise on Arrow buffers.

A word is a run of bytes without ASCII white space (``[^\\x20\\x09-\\x0D]+``),
with A-Z lower-cased. Hashes are equal for equal words in any text, task or run.
Texts are read in pieces that end at white space, so the scratch memory depends
on the piece size and not on how long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 17
BYTES_AT_ONCE = 1 << 22
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64)[_LOWER] * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Word hashes of a batch; text ``i`` owns words ``rows[i]:rows[i + 1]``."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray
    heads: dict[int, np.ndarray]
    tails: dict[int, np.ndarray]

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def in_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """All texts in runs of about BYTES_AT_ONCE bytes, however large the batch is; at least one run."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // BYTES_AT_ONCE)) + 1
    for begin, end in zip([0, *cuts], [*cuts, len(texts)]):
        yield texts.slice(begin, end - begin)


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after the other, and where each begins; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hashed_words(texts: pa.Array, heads: tuple[int, ...] = (), tails: tuple[int, ...] = ()) -> Words:
    """Hashes every word; ``heads`` and ``tails`` also hash its first or last n bytes."""
    data, offsets = buffer_of(texts)
    parts: list[tuple[np.ndarray, ...]] = []
    at = 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data):  # move on to the next white space
            near = np.flatnonzero(_SPACE[data[end : end + 4096]])
            end = min(end + (near[0] if len(near) else 4096), len(data))
            if len(near):
                break
        parts.append(_scan(data[at:end], offsets, at, heads, tails))
        at = end
    width = 3 + len(heads) + len(tails)
    joined = [np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.int64 if k < 2 else np.uint64) for k in range(width)]
    begins, ends, hashes, *more = joined
    return Words(hashes, begins, ends, np.searchsorted(begins, offsets), data, dict(zip(heads, more)), dict(zip(tails, more[len(heads) :])))


def _scan(piece: np.ndarray, offsets: np.ndarray, at: int, heads: tuple[int, ...], tails: tuple[int, ...]) -> tuple[np.ndarray, ...]:
    inside = ~_SPACE[piece]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, at + len(piece))] - at
    cuts = cuts[(cuts > 0) & (cuts < len(piece))]  # a text's end ends its last word
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[piece] * _powers(_INVERSE, len(piece)), out=sums[1:])
    back = _powers(_FACTOR, len(piece) + 1)

    def span(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((sums[b] - sums[a]) * back[a])

    return (
        begins + at,
        ends + at,
        span(begins, ends),
        *(span(begins, np.minimum(begins + n, ends)) for n in heads),
        *(span(np.maximum(ends - n, begins), ends) for n in tails),
    )


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and the bounds of each text's shingles.

    A text with fewer words, but at least one, has its whole word sequence as its
    only shingle; a text without words has none.
    """
    n = np.diff(words.rows)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    rows = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(rows[-1]) + np.repeat(words.rows[:-1] - rows[:-1], counts)
    length = np.repeat(np.minimum(n, size), counts)
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = length > k
        if there.all():
            out = mix(out + words.hashes[at + k] + np.uint64(k + 1))
        else:
            out[there] = mix(out[there] + words.hashes[at[there] + k] + np.uint64(k + 1))
    return out, rows
