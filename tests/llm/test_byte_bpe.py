import os
import random

import pytest

from rows import ODD_TEXTS, documents, prose
from tickflow.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken

    tokens = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(ranks))}
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=tokens, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    rng = random.Random(3)
    alphabet = "abcXYZ 019 \n\t'.,-éßжλ中文🙂́ ​"
    texts = ODD_TEXTS + [prose(1, 500)] + ["".join(rng.choices(alphabet, k=rng.randrange(1, 300))) for _ in range(300)]
    rows = byte_bpe.encode_documents(documents(spark, texts), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_one_very_long_piece_merges_like_the_library(ranks, library):
    rng = random.Random(5)
    piece = "".join(rng.choices("abcdefgh", k=50_000))
    found = byte_bpe.Encoder(ranks).merge(piece.encode())
    assert found == library.encode_ordinary(piece)


def test_perfect_hash_has_one_slot_for_each_token(ranks):
    tokens = byte_bpe.read_ranks(ranks)
    lookup = byte_bpe.PerfectHash(tokens)
    assert sorted(lookup.ids) == list(range(len(tokens)))
    assert [lookup.get(token) for token in tokens[::97]] == list(range(len(tokens)))[::97]
    assert lookup.get(b"surely not a token of any vocabulary") == -1


def test_empty_table(spark, ranks):
    assert byte_bpe.digest(byte_bpe.encode_documents(documents(spark, []), ranks)).count() == 0


def test_each_text_is_encoded_once(spark, ranks):
    digests = byte_bpe.digest(byte_bpe.encode_documents(documents(spark, ["some text"]), ranks))
    plan = digests._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("code(") == 1
