"""Chat examples hold every conversation whole and train on each reply once."""

from __future__ import annotations

from meteoflow.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
# Made up: turns with control strings and NULLs.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "What is <|turn|> for?"),
    (1, 2, "assistant", "A mark \\<|text|> <\\|"),
    (1, 3, "user", None),
    (1, 4, "assistant", "ends with <"),
    (1, 5, "user", "thanks"),
    (2, 0, "user", "only a question"),
    (3, 0, None, None),
    (4, 0, "assistant", "twice"),
    (4, 0, "assistant", "twice"),
    (None, None, "assistant", ""),
]


def test_examples(spark):
    turns = spark.createDataFrame([(*t, "other column") for t in TURNS], SCHEMA)
    examples = chat.format_conversations(turns)
    rows = examples.select("*", chat.loss_text(examples).alias("loss"), chat.parse_turns(examples.formatted).alias("turns")).collect()
    for conv in {t[0] for t in TURNS}:
        own = sorted((r for r in rows if r.conv_id == conv), key=lambda r: r.example)
        turns_of = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        replies = [i for i, (role, _) in enumerate(turns_of) if role == "assistant"]
        ends = replies + [len(turns_of) - 1] * (len(turns_of) - 1 not in replies)
        assert [[tuple(t) for t in r.turns] for r in own] == [turns_of[: end + 1] for end in ends]
        assert [r.loss for r in own] == [turns_of[end][1] if end in replies else None for end in ends]
        assert [r.is_last for r in own] == [False] * (len(own) - 1) + [True]


def test_no_python_in_the_plan(spark):
    turns = spark.createDataFrame([(*t, "") for t in TURNS], SCHEMA)
    plan = chat.format_conversations(turns)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert chat.format_conversations(turns.limit(0)).count() == 0
