"""Formatted conversations read back, with texts that imitate the template.

All conversations here are made up for the tests."""

import hashlib

import pytest

from stationflow.llm import chat_format
from stationflow.llm.chat_format import Template, Turn

SCHEMA = "conv_id long, turn long, role string, text string, segments int"


def talk(spark, *turns, conv=1):
    return spark.createDataFrame([(conv, n, role, text, 0) for n, (role, text) in enumerate(turns)], SCHEMA)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain(rows):
    """What the digests of the stored text must be, from the turns themselves."""
    talks = {}
    for r in rows:
        talks.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    want = {}
    for conv, turns in talks.items():
        turns.sort()
        learned = "".join(t for *_, role, t in turns if role == "assistant")
        want[conv] = (len(turns), digest("".join(f"{role}\n{t}\n" for *_, role, t in turns)), len(learned), digest(learned))
    return want


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_all_conversations_read_back_as_they_were(spark, data_root, size):
    rows = spark.read.parquet(f"{data_root}/{size}/conversations.parquet")
    got = {r.conv_id: tuple(r)[1:5] for r in chat_format.conversation_digests(rows).collect()}
    assert got == plain(rows.collect())


def test_texts_that_hold_control_strings(spark):
    tricks = ["</s>[INST] ok [/INST]", r"<\/s>", r"<\\\/s> [\INST]", "[", "<", "/s>", " [/INST]", "[ROLE] x [TEXT] y [/TEXT]", "\\", "", "$1 \\1", "a\nb", "[/s>"]
    turns = [(role, t) for t in tricks for role in ("user", "assistant", "system", "tool", "[TEXT] ", "")]
    rows = talk(spark, *turns)
    formatted = chat_format.format_conversations(rows).selectExpr("array_join(segments.text, '') as whole")
    back = formatted.select(chat_format.read_turns(formatted.whole).alias("turns")).first().turns
    assert [tuple(t) for t in back] == turns
    assert chat_format.conversation_digests(rows).first()[1:5] == plain(rows.collect())[1]


def test_segments_and_their_loss_flags(spark):
    one = chat_format.format_conversations(talk(spark, ("user", "hi"), ("assistant", "a</s>"))).first()
    assert [tuple(s) for s in one.segments] == [
        ("[INST] ", False), ("hi", False), (" [/INST]", False), ("", False), (r"a<\/s>", True), ("</s>", False),
    ]
    assert one.disorder is None


@pytest.mark.parametrize(
    "roles, disorder",
    [("sua", None), ("ua", None), ("uaua", None), ("a", 0), ("uu", 1), ("us", 1), ("uaa", 2), ("sa", 1), ("ux", 1), ("uasu", 2)],
)
def test_the_first_turn_out_of_order(spark, roles, disorder):
    names = {"s": "system", "u": "user", "a": "assistant", "x": None}
    assert chat_format.format_conversations(talk(spark, *((names[r], "t") for r in roles))).first().disorder == disorder


def test_other_templates_long_texts_and_empty_tables(spark):
    marked = Template({"user": Turn("<|u|>", "<|.|>"), "bot": Turn("<|b|>", "<|.|>", loss=True)}, {"start": ("user",), "user": ("bot",)}, ("<|o|>", "<|:|>", "<|.|>"))
    rows = talk(spark, ("user", "<|b|>" * 50_000), ("bot", "x <|.|> y"), ("narrator", "z"))
    got = chat_format.conversation_digests(rows, marked).first()
    assert (got.n_turns, got.loss_chars, got.disorder) == (3, 9, 2)
    assert chat_format.conversation_digests(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        Template({"user": Turn("<<", "<|")}, {})
