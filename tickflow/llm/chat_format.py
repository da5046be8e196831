"""Conversations as token sequences that share their common beginnings.

Conversations that start with the same turns form a prefix tree. Each turn of the
tree is encoded once, and the tree is laid out depth-first as one token stream.
A turn knows where it begins in the stream, at which position of its
conversation it stands, and which earlier intervals of the stream it may attend
to besides its own tokens. A conversation is then a list of turns to read.

A turn is written as ``<|turn|>role``, a line break, the text and ``<|end|>``. Control
strings inside roles and texts get a backslash after their first character, and
backslashes are doubled, so reading back restores every text. The loss covers the
texts of assistant turns and nothing else.

Defined cases: null roles and texts are empty; turns are read in the order of
their number, null first, equal numbers by role and text; repeated rows are turns of
their own; texts of any length are written whole; an empty table gives empty results.
"""

from __future__ import annotations

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.byte_bpe import decoder, encoder
from tickflow.llm.order import add_start
from tickflow.session import cut_lineage

#: Strings with a meaning in this or other chat templates.
CONTROL = ["<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
BEGIN, END = "<|turn|>", "<|end|>"
ROLE_BREAK = "<|break|>"  # a line break within a role; escaped text never holds its first two characters
LEARNED_ROLE = "assistant"
PLACE = "array<struct<position: bigint, attends: array<struct<begin: bigint, end: bigint>>>>"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in CONTROL:
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return text


def unescape(text: Column) -> Column:
    for mark in reversed(CONTROL):
        text = F.replace(text, F.lit(f"{mark[0]}\\{mark[1:]}"), F.lit(mark))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def _paths(turns: Column) -> Column:
    """A key for each turn that is equal only after equal beginnings."""

    @F.arrow_udf("array<binary>")
    def paths(conversations: pa.Array) -> pa.Array:
        out = []
        for turns in conversations.to_pylist():
            key, keys = b"", []
            for turn in turns:
                role, text = turn["role"].encode(), turn["text"].encode()
                key = blake2b(key + len(role).to_bytes(8, "big") + role + text, digest_size=16).digest()
                keys.append(key)
            out.append(keys)
        return pa.array(out, pa.list_(pa.binary()))

    return paths(turns)


def _places(turns: Column) -> Column:
    """Position of each turn in its conversation and the joined intervals before it."""

    @F.arrow_udf(PLACE)
    def places(conversations: pa.Array) -> pa.Array:
        out = []
        for turns in conversations.to_pylist():
            position, before, found = 0, [], []
            for turn in turns:
                found.append({"position": position, "attends": [dict(i) for i in before]})
                begin, end = turn["begin"], turn["begin"] + turn["length"]
                if before and before[-1]["end"] == begin:
                    before[-1]["end"] = end
                else:
                    before.append({"begin": begin, "end": end})
                position += turn["length"]
            out.append(found)
        span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.list_(pa.struct([("position", pa.int64()), ("attends", pa.list_(span))])))

    return places(turns)


def format_conversations(rows: DataFrame, ranks: str) -> tuple[DataFrame, DataFrame]:
    """The token stream, one row for each turn of the tree, and the turns of every conversation.

    Stream: ``node``, ``begin``, ``ids``, ``text_begin`` and ``text_end`` (the text's part of
    ``ids``), ``learned`` (whether the loss covers it), ``position`` and ``attends``.
    Conversations: ``conv_id``, ``depth``, ``node``. ``ranks`` is the vocabulary file.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    gathered = gathered.withColumn("path", _paths(F.col("turns"))).withColumn("one", F.lit(1))
    ordered = add_start(gathered, "one", "rank", "path", "conv_id")
    turns = cut_lineage(
        ordered.select("conv_id", "rank", F.posexplode(F.arrays_zip("turns", "path")).alias("depth", "t")).select(
            "conv_id", "rank", "depth", F.col("t.path").alias("node"), F.col("t.turns.role").alias("role"), F.col("t.turns.text").alias("text")
        )
    )
    first = turns.groupBy("node").agg(F.min("rank").alias("rank"))  # the conversation that writes it
    encode = encoder(ranks)
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(ROLE_BREAK))
    parts = turns.join(first, ["node", "rank"]).select(
        "node", "rank", "depth", (F.col("role") == LEARNED_ROLE).alias("learned"),
        encode(F.concat(F.lit(BEGIN), role, F.lit("\n"))).alias("head"), encode(escape(F.col("text"))).alias("body"), encode(F.lit(END)).alias("tail"),
    )
    nodes = parts.select(
        "node", "rank", "depth", "learned", F.concat("head", "body", "tail").alias("ids"),
        F.size("head").alias("text_begin"), (F.size("head") + F.size("body")).alias("text_end"),
    ).withColumn("length", F.size("ids").cast("long"))
    nodes = cut_lineage(add_start(cut_lineage(nodes), "length", "begin", "rank", "depth"))  # stored, or sorting would encode all again

    spans = turns.select("rank", "depth", "node").join(nodes.select("node", "begin", "length"), "node")
    paths = spans.groupBy("rank").agg(F.array_sort(F.collect_list(F.struct("depth", "begin", "length", "node"))).alias("turns"))
    placed = paths.select("rank", F.posexplode(F.arrays_zip("turns", _places(F.col("turns")).alias("places"))).alias("depth", "t"))
    placed = placed.select("rank", "depth", "t.places.position", "t.places.attends")
    stream = nodes.join(placed, ["rank", "depth"]).drop("rank", "depth", "length")
    return stream, turns.select("conv_id", "depth", "node")


def read_conversations(stream: DataFrame, conversations: DataFrame, ranks: str) -> DataFrame:
    """Every conversation's turns, restored from the token stream alone.

    ``formatted`` is a turn as written, ``learned`` the text under the loss mask.
    """
    decode = decoder(ranks)
    body = F.slice("ids", F.col("text_begin") + 1, F.col("text_end") - F.col("text_begin"))
    segments = stream.select("node", "learned", decode(F.col("ids")).cast("string").alias("formatted"), decode(body).cast("string").alias("body"))
    head = F.substring_index("formatted", "\n", 1)
    role = unescape(F.replace(F.substring(head, len(BEGIN) + 1, 1 << 30), F.lit(ROLE_BREAK), F.lit("\n")))
    text = F.expr(f"substring(formatted, instr(formatted, '\n') + 1, length(formatted) - instr(formatted, '\n') - {len(END)})")
    read = segments.select("node", "formatted", role.alias("role"), unescape(text).alias("text"), F.when(F.col("learned"), unescape(F.col("body"))).alias("learned"))
    turn = F.struct("depth", "role", "text", "learned", "formatted")
    return conversations.join(read, "node").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def digest(conversations: DataFrame) -> DataFrame:
    """Lengths and digests of restored conversations, to compare them without moving the texts."""
    written = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join(F.transform("turns", lambda t: F.coalesce(t.learned, F.lit(""))), "")
    formatted = F.aggregate("turns", F.lit(0), lambda n, t: n + F.length(t.formatted))
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        formatted.cast("long").alias("formatted_chars"),
    )


def format_and_restore(rows: DataFrame, ranks: str) -> DataFrame:
    """Formats all conversations, reads them back from the token stream and digests the result."""
    stream, conversations = format_conversations(rows, ranks)
    return digest(read_conversations(stream, conversations, ranks))
