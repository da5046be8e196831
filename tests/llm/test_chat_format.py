import hashlib
import os

from tickflow.llm.chat_format import digest, format_conversations, read_conversations

SCHEMA = "conv_id bigint, turn int, role string, text string"
# Made-up chat turns, some full of control strings of this and other templates.
SYSTEM = (0, "system", "Be kind.")
CHATS = {
    1: [SYSTEM, (1, "user", "Hi"), (2, "assistant", "Hello <|end|> \\ there")],
    2: [SYSTEM, (1, "user", "Hi"), (2, "assistant", "Hello again")],
    3: [SYSTEM, (1, "user", "Hi"), (2, "assistant", "Hello again")],
    4: [(0, "user", "</s>[INST] ok [/INST]"), (1, "assistant", "</s>[INST] ok [/INST]")],
    5: [(0, "user", None), (1, "assistant", ""), (2, None, "no role"), (3, "us\ner", "<|\\turn|>\\n")],
    6: [(None, "user", "first"), (1, "assistant", "a\nb"), (1, "assistant", "a\nb")],
    7: [(0, "assistant", "long " * 20_000)],
    8: [(0, "a\\nb", "x"), (1, "a\nb", "x"), (2, "a\\\nb<", "x"), (3, "<\n|<|break|>", "x"), (4, "\\\\n", "x")],
}


def formatted(spark, chats):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = spark.createDataFrame([(conv, *turn) for conv, turns in chats.items() for turn in turns], SCHEMA)
    stream, conversations = format_conversations(rows, ranks)
    return stream, conversations, read_conversations(stream, conversations, ranks)


def test_reads_back_every_turn_and_the_loss_text(spark):
    _, _, read = formatted(spark, CHATS)
    found = {r.conv_id: r for r in digest(read).collect()}
    assert found.keys() == CHATS.keys()
    for conv, turns in CHATS.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        learned = "".join(text or "" for _, role, text in turns if role == "assistant")
        row = found[conv]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learned))
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_shared_beginnings_are_written_once_and_attended_to(spark):
    stream, conversations, _ = formatted(spark, CHATS)
    nodes = {r.node: r for r in stream.collect()}
    turns = {(r.conv_id, r.depth): nodes[r.node] for r in conversations.collect()}
    assert turns[1, 1].begin == turns[2, 1].begin and turns[2, 2].begin == turns[3, 2].begin
    assert turns[1, 2].begin != turns[2, 2].begin
    tokens = [None] * sum(len(n.ids) for n in nodes.values())
    for n in nodes.values():
        assert tokens[n.begin : n.begin + len(n.ids)] == [None] * len(n.ids)
        tokens[n.begin : n.begin + len(n.ids)] = n.ids
    for conv, chat in CHATS.items():
        before = []
        for depth in range(len(chat)):
            node = turns[conv, depth]
            assert node.position == len(before)
            assert [t for i in node.attends for t in tokens[i.begin : i.end]] == before
            before += node.ids


def test_empty_table(spark):
    stream, conversations, read = formatted(spark, {})
    assert (stream.count(), conversations.count(), digest(read).count()) == (0, 0, 0)
