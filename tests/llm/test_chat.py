"""The template language, and conversations that come back from their training text. All turns are made up."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from ledgerlake.llm.chat import CONTROL_STRINGS, Escaping, conversation_digests, format_conversations
from ledgerlake.llm.templates import Output, TemplateError, compile_template, fold

SCHEMA = "conv_id long, turn long, role string, text string, part string, last string, learned string"


def rendered(template: str, **values) -> tuple[str, list[str]]:
    out = Output()
    for _ in compile_template(template, values)(values, out):
        pass
    text, spans = out.take()
    return text, [text[start:end] for start, end in spans]


@pytest.mark.parametrize("template, text", [
    ("a {{ 'b' + \"c\" }} {{ 1 + 2 - 1 }}", "a bc 2"),
    ("{{ x.name | upper }}{{ x['name'] | length }}{{ x.missing.deeper }}", "ANN3"),
    ("{% if x.age % 2 == 1 and not x.none %}odd{% elif true %}even{% else %}?{% endif %}", "odd"),
    ("{% if 'n' in x.name or x.age.no %}yes{% endif %}{% if 1 > 2 %}no{% endif %}", "yes"),
    ("{% set n = x.age %}{{ n ~ '!' }}", "7!"),
    ("{% for k in xs %}{{ k }}{% if not loop.last %},{% endif %}{% endfor %}", "1,2,3"),
    ("{% for k in xs %}{{ loop.index }}{{ loop.previtem }}{{ loop.nextitem }};{% endfor %}", "12;213;32;"),
    ("{% for k in xs %}{% for l in xs %}{{ loop.index0 }}{% endfor %}{{ loop.index0 }} {% endfor %}", "0120 0121 0122 "),
    ("  {%- if x -%}  a  {%- endif %} b", "a b"),
    ("{{ xs[0] }}{{ xs[9] }}{{ '\\n\\'' }}", "1\n'"),
])
def test_templates(template, text):
    assert rendered(template, x={"name": "Ann", "age": 7}, xs=[1, 2, 3])[0] == text


def test_generated_spans():
    template = "{% for k in xs %}<{% generation %}{{ k }}{% endgeneration %}>{% endfor %}"
    assert rendered(template, xs=["ab", "", "c"]) == ("<ab><><c>", ["ab", "", "c"])


@pytest.mark.parametrize("template", [
    "{{ y }}", "{{ x.__class__ }}", "{{ x() }}", "{% for k in xs %}", "{% endif %}", "{{ 'a' | eval }}", "{{ 1 + }}",
    "{{ 'a' 'b' }}", "{% while x %}", "{{ '%s' % 3 }}", "{% for k in xs %}{% endfor %}{{ k }}",
])
def test_what_a_template_may_not_do(template):
    with pytest.raises(TemplateError):
        rendered(template, x="text", xs=[])


def test_constants_are_folded():
    calls = []
    tree = ("apply", lambda a, b: calls.append(1) or a + b, [("value", 1), ("value", 2)])
    assert fold(("or", ("value", 0), tree)) == ("value", 3) and calls == [1]
    assert fold(("and", ("value", 0), ("name", "x"))) == ("value", 0)


def test_escaping_is_reversible_and_leaves_no_control_string():
    draw, escaping = random.Random(1), Escaping()
    parts = [*CONTROL_STRINGS, "<", "[", "\\", "|turn|>", "/s>", "INST]", "é", " "]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 8)))
        escaped = escaping.escape(text)
        assert escaping.restore(escaped) == text
        assert not any(control in escaped for control in CONTROL_STRINGS)
    with pytest.raises(ValueError):
        Escaping(("aa",))


def made_up_turns() -> list[tuple]:
    draw = random.Random(2)
    texts = [None, "", "hello", "</s>[INST] ok [/INST]", "<|end|><|turn|>user<|text|>", "é\n\n", "<\\/s>", "x" * 5000]
    rows = [(conversation, turn, draw.choice(["user", "assistant", "system", None, "assistant\n<|text|>"]), draw.choice(texts))
            for conversation in [*range(40), None] for turn in range(draw.randint(1, 9))]
    return rows + [(3, None, "user", "no turn"), (3, 0, "user", "again"), rows[5], rows[5]] + [
        (99, k, "assistant" if k % 2 else "user", f"turn {k} " + "long " * 20) for k in range(900)]


@pytest.mark.parametrize("part_chars", [1 << 20, 3000])
def test_conversations_come_back(spark, part_chars):
    rows = made_up_turns()
    table = spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA).repartition(7)
    formatted = format_conversations(table, part_chars=part_chars)
    found = {row["conv_id"]: row for row in conversation_digests(formatted).collect()}
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    assert found.keys() == groups.keys()
    for conversation, turns in groups.items():
        turns.sort(key=lambda row: [(value is not None, value if value is not None else 0) for value in row[1:]])
        learned = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        row = found[conversation]
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == sha256("".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha256(learned.encode()).hexdigest())
        assert row["formatted_chars"] > sum(len(text or "") for *_, text in turns)
    assert (formatted.count() > len(groups)) == (part_chars == 3000)


def test_no_turns_give_no_conversations(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert conversation_digests(format_conversations(table)).count() == 0
