import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rows import ODD_TEXTS, documents, prose
from tickflow.llm.token_files import SEQUENCE, WordEncoder, read_tokens, write_token_files


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_files_hold_what_the_library_encodes(spark, path, library, tmp_path):
    texts = ODD_TEXTS + [prose(k, 700) for k in range(30)]
    index = write_token_files(documents(spark, texts), str(tmp_path), path, end_id=1)
    rows = {r.doc_id: r for r in read_tokens(index).collect()}
    start = 0
    for i, text in enumerate(texts):
        expected = [*library(text), 1]
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == expected
        assert (rows[i].start, rows[i].n_tokens) == (start, len(expected))
        start += len(expected)


def test_sequences_are_of_equal_length_and_masked(spark, path, tmp_path):
    index = write_token_files(documents(spark, [prose(k, 900) for k in range(20)]), str(tmp_path), path, end_id=1)
    by_file = {r.file: r.n for r in index.groupBy("file").agg(F.sum("n_tokens").alias("n")).collect()}
    for file, n in by_file.items():
        with pa.memory_map(file) as source:
            table = pa.ipc.open_file(source).read_all()
            assert table.schema.field("tokens").type.list_size == SEQUENCE
            assert len(table) == -(-n // SEQUENCE)
            assert sum(table["mask"].combine_chunks().flatten().to_pylist()) == n


def test_empty_table_and_repeated_and_null_ids(spark, path, tmp_path):
    assert read_tokens(write_token_files(documents(spark, []), str(tmp_path / "none"), path, end_id=1)).count() == 0
    rows = documents(spark, ["same", "same"]).union(documents(spark, ["same"])).union(documents(spark, ["x"]).withColumn("doc_id", F.lit(None).cast("long")))
    found = read_tokens(write_token_files(rows, str(tmp_path / "repeated"), path, end_id=1)).collect()
    assert len(found) == 4 and len({zlib.crc32(r.ids) for r in found}) == 2


def test_words_are_remembered_within_bounds(path, library, monkeypatch):
    monkeypatch.setattr("tickflow.llm.token_files.REMEMBERED_WORDS", 50)
    encoder = WordEncoder(path)
    for k in range(20):
        text = prose(k, 100)
        ids = encoder.encode(text.encode())
        assert np.frombuffer(ids, encoder.kind).tolist() == library(text)
