"""Template language, and conversations that come back exactly. All turns are made up for the test."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from folioflow.llm.chat_template import Const, Output, TemplateError, compile_template, parse
from folioflow.llm.conversations import END, SAYS, TURN, conversation_digests, escape, unescape


def render(source, **names):
    return "".join(t for t, _ in compile_template(source)(**names))


def test_template_language():
    source = "{% for m in ms %}{% if loop.first %}<{% elif m.n == 2 and not loop.last %}two{% else %}{{ m['t'] | upper ~ '!' }}{% endif %}{% endfor %}{# note #}"
    assert render(source, ms=iter([{"n": 1}, {"n": 2}, {"n": 2, "t": "end"}])) == "<twoEND!"
    assert parse("a{{ 'b' ~ 1 }}{% if 1 == 2 %}x{% else %}c{% endif %}", {}) == (Output(Const("ab1c")),)
    assert list(compile_template("a{% generation %}{{ x }}{% endgeneration %}")(x="b")) == [("a", False), ("b", True)]
    assert render("{{ x.__class__ }}{{ missing.y }}", x="s") == ""
    for bad in ("{% for x %}", "{{ f() }}", "{% if x %}", "{{ x | nothing }}", "{% odd %}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(bad)


@given(st.lists(st.sampled_from(["<", "turn>", "/", "says>", "\\", "-", "\n", "é"]), max_size=12).map("".join))
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert not any(mark.strip() in escape(text) for mark in (TURN, SAYS, END))


def test_digests_match_the_turns(spark):
    tricky = "\\-</turn>\n<says><turn>"
    rows = [
        (1, 1, "assistant", tricky, "x"), (1, 0, "user", tricky, "x"), (1, 2, "assistant", None, "x"), (1, 2, "assistant", None, "x"),
        (2, None, None, "hi", "x"), (None, 0, "assistant", "long " * 50_000, "x"),
    ] + [(3, i, "assistant", f"turn {i}", "x") for i in range(2500)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, piece string")
    got = {r.conv_id: r for r in conversation_digests(df).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, r in got.items():
        turns = sorted((t if t is not None else -1, role or "", text or "") for c, t, role, text, _ in rows if c == conv)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert conversation_digests(df.limit(0)).count() == 0
