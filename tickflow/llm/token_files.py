"""Token ids as Arrow files of equal-length sequences, and random access to them.

Texts are encoded, each ended by one id, and laid end to end in the order of
their ids. The stream is cut into sequences of equal length, stored with a mask
as fixed-size lists in the Arrow file format. A memory-mapped file gives any
sequence, or any document by the index beside the files, without copying what
lies around it. Only the last sequence of a file is padded; its mask says where.

Every task writes a file of its own under a name no other attempt uses. The index
lists the files of the attempts that succeeded, so a lost executor leaves at most
a file that nothing refers to.

Defined cases: a null or empty text is its end id alone; an empty table gives no
files and an empty index; repeated document ids keep one entry for each row.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.memory import Memory
from tickflow.llm.words import buffer_of
from tickflow.session import scratch_path

SEQUENCE = 2048
SEQUENCES_PER_BATCH = 128
REMEMBERED_WORDS = 400_000
#: ASCII letters and a mark or more after them, most words that aren't letters alone.
PUNCTUATED = re.compile(r"([A-Za-z]+)([.,;:!?%$&*#)]+)").fullmatch
INDEX = "doc_id bigint, part int, file string, first bigint, n_tokens bigint"


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins across white space.

    New words go through the library's normaliser, its splitter and its model one
    after the other; parts that several words share reach the model once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.kind = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.tokenize = tokenizer.model.tokenize
        self.plain_letters = [part for part, _ in self.split(self.normalize("Word.,"))] == ["word", ".,"]
        kind = np.dtype(self.kind).char
        self.of_part = Memory(lambda part: array(kind, [t.id for t in self.tokenize(part)]).tobytes(), REMEMBERED_WORDS // 2)
        self.of_word = Memory(self._word, REMEMBERED_WORDS)

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and text.isascii() and self.plain_letters:
            return self.of_part[text.lower()]
        ending = PUNCTUATED(text)
        if ending and self.plain_letters:  # what follows the letters is a part of its own
            return self.of_part[ending[1].lower()] + self.of_part[ending[2]]
        return b"".join([self.of_part[part] for part, _ in self.split(self.normalize(text))])

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.of_word.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _open(path: str, write: bool = False):
    from pyarrow import fs

    files, name = fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else path.replace(":", "://", 1))
    if write:
        files.create_dir(os.path.dirname(name), recursive=True)
        return files.open_output_stream(name)
    return pa.memory_map(name) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(name)


class _Writer:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, path: str, kind: type):
        self.kind, self.waiting, self.size = np.dtype(kind), [], 0
        fields = [("tokens", pa.list_(pa.from_numpy_dtype(self.kind), SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE))]
        self.schema = pa.schema(fields)
        self.sink = _open(path, write=True)
        self.out = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.size += len(ids) // self.kind.itemsize
        if self.size >= SEQUENCE * SEQUENCES_PER_BATCH:
            self.flush(last=False)

    def flush(self, last: bool) -> None:
        ids, full = np.frombuffer(b"".join(self.waiting), self.kind), SEQUENCE * SEQUENCES_PER_BATCH
        while len(ids) >= full or (last and len(ids)):
            part, ids = ids[:full], ids[full:]
            padding = -len(part) % SEQUENCE
            mask = np.arange(len(part) + padding) < len(part)
            arrays = [np.pad(part, (0, padding)), mask]
            self.out.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(a), SEQUENCE) for a in arrays], schema=self.schema))
        self.waiting, self.size = [ids.tobytes()], len(ids)

    def close(self) -> None:
        self.flush(last=True)
        self.out.close()
        self.sink.close()


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Writes the files and their index below ``folder``, a path all executors share; returns the index.

    The index has one row per document: the file, the place of its first id in
    it, the number of ids, and ``start``, the number of ids of all documents before.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, writer, first = TaskContext.get(), None, 0
        path = f"{folder}/tokens/part-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        encoder = _encoder(tokenizer)
        end = np.array([end_id], encoder.kind).tobytes()
        for batch in batches:
            data, offsets = buffer_of(batch.column("text"))
            counts = []
            for a, b in zip(offsets[:-1], offsets[1:]):
                ids = encoder.encode(data[a:b].tobytes()) + end
                writer = writer or _Writer(path, encoder.kind)
                writer.add(ids)
                counts.append(len(ids) // writer.kind.itemsize)
            sizes = np.array(counts, np.int64)
            firsts = first + np.cumsum(sizes) - sizes
            first += int(sizes.sum())
            n = len(sizes)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([task.partitionId()] * n, pa.int32()), pa.array([path] * n, pa.string()), pa.array(firsts), pa.array(sizes)],
                ["doc_id", "part", "file", "first", "n_tokens"],
            )
        if writer:
            writer.close()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    index = documents.sparkSession.read.parquet(f"{folder}/index")
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row for each file
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return index.join(starts, "part").select("doc_id", "file", "first", "n_tokens", (F.col("before") + F.col("first")).alias("start"))


def read_tokens(index: DataFrame) -> DataFrame:
    """Each document's ids, read from the files: ``ids`` holds little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source, place, held = None, None, -1, None

        def ids_of(path: str, first: int, count: int) -> bytes:
            nonlocal name, source, place, held
            if path != name:
                name, source, place = path, pa.ipc.open_file(_open(path)), -1
            out, size = [], SEQUENCE * SEQUENCES_PER_BATCH
            while count:
                if place != first // size:
                    place = first // size
                    held = source.get_batch(place).column("tokens").flatten().to_numpy()
                part = held[first % size : first % size + count]
                out.append(part.astype("<u4").tobytes())
                first, count = first + len(part), count - len(part)
            return b"".join(out)

        for batch in batches:
            where = [batch.column(c).to_pylist() for c in ("file", "first", "n_tokens")]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array([ids_of(*w) for w in zip(*where)], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    return index.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def store_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Writes every document's ids to token files in the shared checkpoint folder and reads them back.

    Uses the tokenizer ``word_bpe_49k.json`` in ``folder`` (TOKENIZER_DIR if not given).
    """
    tokenizer = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    index = write_token_files(documents, scratch_path(spark, "tokens"), tokenizer, end_id=1)
    return read_tokens(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
