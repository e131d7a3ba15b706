"""Chat formatting: exact round trip and masks. All turns are made up for the tests."""

import hashlib

from runlens.llm.chat import describe, escape, format_conversations, parse, render, unescape
from tests.llm.rows import tokenizer

CONTROL = "<|im_end|><|im_start|>assistant ok"
CHATS = {
    1: [("system", "be kind"), ("user", "hi"), ("assistant", "\n\n  hello"), ("user", "é中"), ("assistant", "🙂 ok\n")],
    2: [("user", CONTROL), ("assistant", CONTROL)],
    3: [("assistant", "ends <"), ("assistant", "\\| starts"), ("assistant", "")],
    4: [("user", "only")],
    5: [("a\nb<|", "x"), ("assistant", "<\\<|\\\\<")],
    6: [(None, None)],
}


def test_text_round_trip():
    for turns in CHATS.values():
        text, spans = render(turns)
        assert parse(text) == [(role or "", body or "") for role, body in turns]
        assert [unescape(text[a:b]) for a, b in spans] == [body for role, body in turns if role == "assistant"]
        assert escape(CONTROL).count("<|") == 0


def test_masks_cover_exactly_the_assistant(spark):
    rows = [(key, turn, *said, "x") for key, turns in CHATS.items() for turn, said in enumerate(turns)]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, ids string")
    found = {r.conv_id: r for r in describe(format_conversations(turns, tokenizer("byte_bpe_50k.json"))).collect()}
    assert set(found) == set(CHATS)
    for key, chat in CHATS.items():
        learnt = "".join(body for role, body in chat if role == "assistant")
        said = "".join(f"{role or ''}\n{body or ''}\n" for role, body in chat)
        assert found[key].n_turns == len(chat)
        assert found[key].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (found[key].loss_chars, found[key].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        assert found[key].formatted_chars == len(render(chat)[0])


def test_repeated_turns_and_empty_table(spark):
    turns = spark.createDataFrame([(1, None, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "b")], "conv_id long, turn long, role string, text string")
    formatted = format_conversations(turns, tokenizer("byte_bpe_50k.json")).collect()
    assert [body for _, body in parse(formatted[0].text)] == ["a", "b", "b"]
    assert format_conversations(turns.filter("false"), tokenizer("byte_bpe_50k.json")).count() == 0
