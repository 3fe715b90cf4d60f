from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from shopflow.llm.chat import conversation_digests, escape, format_conversations, instruction_template, read_turns, spans, unescape

# Made up for the test: texts of control strings and parts of them.
PARTS = st.lists(st.sampled_from(["<", "[", "\\", "/", "s>", "INST]", "SYS]", "ROLE]", "</s>", "[INST]", "a\n", ""]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", "", "[ROLE]"]), PARTS), max_size=5))
def test_turns_come_back(turns):
    text, found = spans(turns, instruction_template)
    assert read_turns(text) == turns
    assert [unescape(text[s["text_start"]:s["text_end"]]) for s in found] == [t for _, t in turns]


@given(PARTS)
def test_escaped_text_has_no_control_string(text):
    assert not any(mark in escape(text) for mark in ["<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]", "[ROLE]", "[/ROLE]"])


def test_template_that_rewrites_history():
    only_last = lambda turns: "".join(f"{r}:{t if k == len(turns) - 1 else '...'};" for k, (r, t) in enumerate(turns))
    assert spans([("user", "a"), ("assistant", "b")], only_last) == ("user:...;assistant:b;", None)


def test_rows(spark):
    # Made-up turns.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (2, None, None, "x"), (None, 0, "user", "y"), (1, 1, "assistant", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.formatted, r.rewrites_history) for r in format_conversations(turns).collect()}
    assert got == {1: ("[INST][/INST]<s>b</s><s>b</s>", False), 2: ("[ROLE][ROLE]x[/ROLE]", False), None: ("[INST]y[/INST]", False)}
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(turns).collect()} == {1: (3, 2), 2: (1, 0), None: (1, 0)}
    assert conversation_digests(turns.limit(0)).count() == 0
