"""Chat formatting: every conversation is read back as it was. All turns here are made up for the tests."""

import hashlib

import pytest
from hypothesis import given, settings, strategies as st

from storelens.llm.chat import Template, conversation_digests, format_conversations

PIECES = st.sampled_from(["</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE]", "[/ROLE]", "<s>", "<", "[", "\\", "</",
                          "/s>", "[\\", "a", "b>", "ok", "\n", " ", "é"])
SAID = st.lists(PIECES, max_size=8).map("".join)
OVERLAPPING = Template({"user": ("<ab<", "b>ab"), "assistant": ("", "ab>ab")}, ("<r>", "<t>", "<ac>"), ("b>c",))


@pytest.mark.parametrize("template", [Template(), OVERLAPPING], ids=["default", "overlapping"])
def test_any_turns_are_read_back(template):
    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.tuples(st.one_of(st.sampled_from(["system", "user", "assistant", "tool", ""]), SAID), SAID), max_size=4))
    def check(turns):
        rendered = [template.turn(role, text) for role, text in turns]
        assert [(r, t) for r, t, _ in template.parse("".join(text for text, _, _ in rendered))] == turns
        for (text, start, end), (_, said) in zip(rendered, turns):
            assert template.unescape(text[start:end]) == said
            assert not any(mark in text[start:end] for mark in template.marks)
    check()


def test_plain_texts_stay_as_they_are():
    assert Template().turn("assistant", "a < b [1]")[0] == "a < b [1]</s>"
    with pytest.raises(ValueError):
        Template(reserved=("x",)).marks


@pytest.mark.parametrize("max_chars", [1 << 20, 30])
def test_conversations_match_a_plain_digest(spark, max_chars):
    said = "</s>[INST] ok [/INST]"
    turns = [(1, 0, "system", "Be kind."), (1, 2, "assistant", "é" * 50), (1, 1, "user", None), (1, 3, "assistant", said),
             (2, 0, "user", said), (2, 0, "user", said), (2, None, None, "first"), (3, 0, "assistant", None),
             (None, 0, "tool\n", "</s>"), (None, 1, "assistant", "x" * 9000)]
    table = spark.createDataFrame([(r, *t) for r, t in enumerate(turns)],
                                  "rendered int, conv_id long, turn long, role string, text string")
    found = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(
        format_conversations(table.repartition(4), max_chars=max_chars)).collect()}
    expected = {}
    for conv in {t[0] for t in turns}:
        mine = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c == conv)
        learned = "".join(x for _, r, x in mine if r == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        expected[conv] = (len(mine), digest("".join(f"{r}\n{x}\n" for _, r, x in mine)), len(learned), digest(learned))
    assert found == expected


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(format_conversations(turns)).count() == 0
