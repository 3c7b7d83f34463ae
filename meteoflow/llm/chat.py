"""Chat formatting by prefix-target expansion, in DataFrame expressions only.

Every assistant turn becomes a training example of its own: all turns before it
are its context, and only its text is trained on. Turns after the last
assistant turn are kept in a last example without a target, so that the
examples hold every conversation whole.

A turn is written ``<|turn|>ROLE<|text|>TEXT<|end|>``. Inside roles and texts a
backslash is doubled and ``<|`` becomes ``<\\|``, so a control string is always
a mark of the template, and undoing both gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training examples of conversations given as rows (conv_id, turn, role, text).

    Columns: ``conv_id``; ``example`` (from 0, in order of the turns); ``formatted``;
    ``loss_start`` and ``loss_length``, the code points to train on, which are the escaped
    reply (length NULL in the last example if it has no target); ``is_last``.

    NULL roles and texts count as empty. Rows that repeat a turn number are all kept, ordered
    by role and text. Turns with a NULL number come first, rows with a NULL conv_id form one
    conversation. Other columns are ignored. An example repeats its context, so the output
    of one conversation grows with the square of its number of turns.
    """
    role, text = F.coalesce(turns["role"], F.lit("")), F.coalesce(turns["text"], F.lit(""))
    marked = turns.select(
        turns["conv_id"],
        F.struct(
            turns["turn"].alias("turn"),
            role.alias("role"),
            F.concat(F.lit(TURN), escape(role), F.lit(TEXT), escape(text), F.lit(END)).alias("marked"),
        ).alias("t"),
    )
    whole = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    count = F.size("turns")
    # Where examples end: at every assistant turn, and at the last turn whatever its role.
    ends = F.filter(F.sequence(F.lit(1), count), lambda i: (F.get("turns", i - 1)["role"] == "assistant") | (i == count))
    examples = whole.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    last = F.element_at("turns", F.col("end"))
    around = F.char_length(escape(last["role"])) + len(TURN + TEXT + END)
    target = F.when(last["role"] == "assistant", F.char_length(last["marked"]) - around)
    formatted = F.array_join(F.transform(F.slice("turns", 1, F.col("end")), lambda t: t["marked"]), "")
    return examples.select(
        "conv_id",
        "example",
        formatted.alias("formatted"),
        target.alias("loss_length"),
        (F.col("end") == count).alias("is_last"),
    ).select(
        "conv_id",
        "example",
        "formatted",
        (F.char_length("formatted") - len(END) - F.col("loss_length")).alias("loss_start"),
        "loss_length",
        "is_last",
    )


def loss_text(examples: DataFrame) -> Column:
    """The text that an example trains on, as it was before formatting; NULL without a target."""
    return unescape(F.substring(examples["formatted"], examples["loss_start"] + 1, examples["loss_length"]))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30)

    def turn(part: Column) -> Column:
        halves = F.split(part, r"<\|text\|>")
        body = F.get(halves, 1)
        return F.struct(
            unescape(F.get(halves, 0)).alias("role"),
            unescape(F.substr(body, F.lit(1), F.char_length(body) - len(END))).alias("text"),
        )

    return F.transform(parts, turn)
