"""Rows that keep their own columns, whatever these are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(docs: DataFrame, key: str, text: str) -> Column:
    """Names a row by its key and text, either of which may be NULL; rows equal in both share it."""
    return F.xxhash64(docs[key], docs[text]).alias("row_key")


def other_columns(docs: DataFrame, text: str) -> Column:
    """A struct ``row`` of all columns but the text, in their order, named c0, c1, ..."""
    others = [docs[c] for c in docs.columns if c != text] or [F.lit(None).cast("int")]
    return F.struct(*(c.alias(f"c{i}") for i, c in enumerate(others))).alias("row")


def rebuilt(rows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` again, from ``row`` and the column ``text``; n_chars is the new text's length."""
    others = iter(range(len(docs.columns)))
    out = []
    for c in docs.columns:
        value = F.col("text") if c == text else F.col("row")[f"c{next(others)}"]
        if c == "n_chars":
            value = F.char_length("text").cast(docs.schema[c].dataType)
        out.append(value.alias(c))
    return rows.select(*out)
