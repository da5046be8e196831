"""Documents made up for the tests: odd rows, and prose from a small invented vocabulary."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

#: Made up for the tests: empty, blank, broken and unusual texts.
ODD_TEXTS = [
    None, "", " ", "\n\n", "word", "two words", "tab\tand\x0bother\x0c space\r\n", "no-break space   wide", "\x00 zero\x00byte",
    "Ünïcode ΣΑΣ İstanbul ß ǅ", "é combining", "👩‍👩‍👧 emoji 🇩🇪", "日本語の文章です", "مرحبا بالعالم", "don't we'll I'M it's 's", "1234567 3.14 ½ ٣",
    "<|endoftext|> </s> <s> [INST] \\ \\\\", "a" * 3000, "xyzzy " * 2000, "   lead and trail   ", "#*$%&|<>" * 5, "line\nline\nline\n",
]


def prose(seed: int, n: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts: list[str | None], langs: list[str | None] | None = None):
    """One document for each text, with ids from 0."""
    rows = [(i, text, langs[i] if langs else None, None, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
