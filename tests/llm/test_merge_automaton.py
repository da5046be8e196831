import os
import random

import pytest
from pyspark.sql import functions as F

from rows import ODD_TEXTS, documents, prose
from tickflow.llm import merge_automaton
from tickflow.llm.memory import Memory


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def test_ids_and_decoded_text_equal_the_library(spark, path, library):
    rng = random.Random(3)
    alphabet = "abcdehinorstXYZ 019 \n\t'.,-éßжλΣİ中文🙂́ ​"
    texts = ODD_TEXTS + [prose(1, 500), "a <|endoftext|> b<|startoftext|>"] + ["".join(rng.choices(alphabet, k=rng.randrange(1, 300))) for _ in range(300)]
    rows = merge_automaton.encode_words(documents(spark, texts), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def _merged(word: str, merges: list[tuple[str, str]]) -> list[str]:
    """Applies one merge after the other, each from left to right."""
    parts = list(word)
    for a, b in merges:
        at = 0
        while at < len(parts) - 1:
            if parts[at] == a and parts[at + 1] == b:
                parts[at : at + 2] = [a + b]
            at += 1
    return parts


def test_automaton_of_random_merges_equals_merging_in_turn():
    rng = random.Random(7)
    for _ in range(60):
        names, merges = list("abc"), []
        for _ in range(rng.randrange(1, 25)):
            a, b = rng.choice(names), rng.choice(names)
            if a + b not in names and len(a + b) < 9:
                names.append(a + b)
                merges.append((a, b))
        last = merge_automaton.LAST
        ids = {name: i for i, name in enumerate(names)}
        tokens = {tuple(name.encode()): i for name, i in ids.items()}
        tokens |= {(c + last,): len(names) + k for k, c in enumerate(b"$")}  # every word ends with a symbol that no merge uses
        automaton = merge_automaton.MergeAutomaton(tokens, [(ids[a], ids[b], ids[a + b]) for a, b in merges])
        for _ in range(60):
            word = "".join(rng.choices("abc", weights=(5, 2, 1), k=rng.randrange(1, 30)))
            assert automaton.encode(word.encode() + b"$")[:-1] == [ids[p] for p in _merged(word, merges)]


def test_very_long_word(path, library):
    word = "".join(random.Random(5).choices("aeinst", k=100_000))
    assert merge_automaton.Tokenizer(path).automaton.encode(word.encode()) == library.encode(word, add_special_tokens=False).ids


def test_empty_table_and_other_columns(spark, path):
    rows = documents(spark, ["some words", None]).withColumn("ids", F.lit("taken")).withColumn("coded", F.lit(1))
    assert merge_automaton.encode_words(rows, path).columns == ["doc_id", "ids", "decoded"]
    assert [len(r.ids) for r in merge_automaton.encode_words(rows, path).orderBy("doc_id").collect()] == [2, 0]
    assert merge_automaton.encode_words(documents(spark, []), path).count() == 0


def test_memory_is_bounded_and_keeps_what_is_in_use():
    computed = []
    memory = Memory(lambda key: computed.append(key) or key.upper(), size=10)
    for k in range(100):
        assert (memory["used"], memory[f"w{k}"], memory["x" * 99]) == ("USED", f"W{k}", "X" * 99)
        assert len(memory) + len(memory.older) <= 20
    assert computed.count("used") == 1 and computed.count("x" * 99) == 100
