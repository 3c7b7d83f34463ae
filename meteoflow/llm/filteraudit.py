"""Audit text filters: what each removes under every order in which they can run.

The filters that a document fails are its mask, and an order of the filters removes it at
the first one of its mask. Orders that begin alike are neighbours in lexicographic order, so
a mask's removals at a step cover intervals of order ranks, whose ends follow from Lehmer
codes. Adding a mask's documents at the ends of its intervals and summing along the ranks
gives the removals of every order, so the work per document doesn't depend on the orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteoflow.llm.textscan import Texts, text_slices

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
COUNTS = ("documents", "good", "toxic")


@dataclass(frozen=True)
class TextLimits:
    """A fails texts of fewer words; B those of a smaller share of distinct words; C those of a
    larger share of capitals; D those with one of the symbols. E fails copies of another text."""

    words: int = 100
    distinct_percent: int = 80
    capital_percent: int = 10
    symbols: str = "#$%&*|"


def failed_by_text(texts: Texts, limits: TextLimits) -> np.ndarray:
    """The filters A to D that each text fails, as bits."""
    words = texts.words()
    count = np.diff(words.first)
    # Sorting by text and hash puts equal words of a text side by side.
    owner = words.texts()
    order = np.lexsort((words.hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(owner[order]) != 0) | (np.diff(words.hashes[order]) != 0)
    distinct = np.bincount(owner[order][new], minlength=len(texts))

    def total(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[texts.offsets])

    chars = total(texts.data & 0xC0 != 0x80)
    capitals = total((texts.data >= ord("A")) & (texts.data <= ord("Z")))
    symbols = total(np.isin(texts.data, np.frombuffer(limits.symbols.encode("ascii"), np.uint8)))
    failed = [
        count < limits.words,
        100 * distinct < limits.distinct_percent * count,
        100 * capitals > limits.capital_percent * chars,
        symbols > 0,
    ]
    return sum(f.astype(np.int64) << i for i, f in enumerate(failed))


@cache
def removal_intervals(filters: int) -> np.ndarray:
    """Rows of mask, step, first rank and end rank: the orders that remove a document of the mask at the step."""
    rows = []
    for step in range(filters):
        for begin in permutations(range(filters), step + 1):
            smaller = [f - sum(g < f for g in begin[:i]) for i, f in enumerate(begin)]
            rank = sum(n * factorial(filters - 1 - i) for i, n in enumerate(smaller))
            passed = sum(1 << f for f in begin[:-1])
            rows += [
                (mask, step, rank, rank + factorial(filters - 1 - step))
                for mask in range(1 << filters)
                if mask >> begin[-1] & 1 and not mask & passed
            ]
    return np.array(rows).T


def removals(counts: np.ndarray) -> np.ndarray:
    """From counts by mask (first axis), what each step removes under each order: step, rank, count."""
    filters = len(counts).bit_length() - 1
    mask, step, start, end = removal_intervals(filters)
    ends = np.zeros((filters, factorial(filters) + 1, counts.shape[1]), np.int64)
    np.add.at(ends, (step, start), counts[mask])
    np.subtract.at(ends, (step, end), counts[mask])
    return ends.cumsum(axis=1)[:, :-1]


def _audit(table: pa.Table) -> pa.Table:
    """All orders and steps of one part, from its counts by mask."""
    masks = 1 << len(FILTERS)
    counts = np.zeros((masks, len(COUNTS)), np.int64)
    counts[table["mask"].to_numpy()] = np.stack([table[c].to_numpy() for c in COUNTS], axis=1)
    removed = removals(counts).transpose(1, 0, 2)
    orders = np.array(list(permutations(range(len(FILTERS)))))
    has = np.arange(masks)[:, None] >> np.arange(len(FILTERS)) & 1
    failing, alone = counts[:, 0] @ has, counts[1 << np.arange(len(FILTERS)), 0]
    taken = removed[:, :, 0]
    shapley = np.bincount(orders.ravel(), taken.ravel(), len(FILTERS)).astype(np.int64)
    columns = {
        "kept": counts[:, 0].sum() - taken.cumsum(axis=1),
        "removed": taken,
        "redundant": failing[orders] - taken,
        "unique_fails": alone[orders],
        "good_lost": removed[:, :, 1],
        "toxic_lost": removed[:, :, 2],
        "shapley": shapley[orders],
    }
    steps = orders.size
    names = ["".join(FILTERS[f] for f in order) for order in orders for _ in order]
    return pa.table(
        {
            "part": pa.array(table["part"].to_pylist()[:1] * steps, pa.string()),
            "filter_order": names,
            "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1), len(orders)), pa.int32()),
            **{name: pa.array(values.ravel(), pa.int64()) for name, values in columns.items()},
        }
    )


def audit_filters(docs: DataFrame, labels: DataFrame, key: str, text: str, part: str, limits: TextLimits = TextLimits()) -> DataFrame:
    """What five filters remove from each part of the documents, under all 120 orders.

    One row per ``part``, ``filter_order`` and ``step``, of documents: ``kept`` after the step;
    ``removed`` by it; ``redundant`` if they fail its filter, but were removed before;
    ``unique_fails`` if they fail no other filter; ``good_lost`` and ``toxic_lost`` of those
    removed, by ``labels`` (the key, quality, toxic); and ``shapley``, what the step's filter
    removes over all orders together.

    NULL texts count as empty and a NULL part as the empty text. Of equal texts, over all parts,
    the one with the smallest key passes filter E, a NULL key being the smallest; of rows that
    repeat that key, one passes. A document without a label is neither good nor toxic. No
    documents give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in text_slices(batch.column(3)):
                kept = [batch.column(i).slice(t.row, len(t)) for i in range(3)]
                yield pa.record_batch([*kept, pa.array(failed_by_text(t, limits))], ["key", "part", "digest", "mask"])

    whole = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[part], F.lit("")).alias("part"), F.unhex(F.sha2(whole, 256)).alias("digest"), whole.alias("text"))
    masked = rows.mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, part string, digest binary, mask long")
    known = labels.groupBy(labels[key].alias("key")).agg(*(F.max((labels[c] == 1).cast("long")).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))))
    marked = masked.join(known, "key", "left").fillna(0, ["good", "toxic"])

    # Copies are counted before they move, so a text of any number of copies leaves one row per part.
    first = F.min(F.struct("key", "good", "toxic")).alias("first")
    texts = marked.groupBy("digest", "part", "mask").agg(F.count(F.lit(1)).alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"), first)
    passes = (F.row_number().over(Window.partitionBy("digest").orderBy("first.key", "part")) == 1).cast("long")
    split = texts.withColumn("passes", passes).select(
        "part",
        F.explode(
            F.array(
                F.struct("mask", F.col("passes").alias("documents"), *((F.col("passes") * F.col("first")[c]).alias(c) for c in COUNTS[1:])),
                F.struct(
                    F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask"),
                    (F.col("documents") - F.col("passes")).alias("documents"),
                    *((F.col(c) - F.col("passes") * F.col("first")[c]).alias(c) for c in COUNTS[1:]),
                ),
            )
        ).alias("n"),
    )
    counts = split.groupBy("part", F.col("n.mask").alias("mask")).agg(*(F.sum(F.col("n")[c]).alias(c) for c in COUNTS))
    measures = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return counts.groupBy("part").applyInArrow(_audit, f"part string, filter_order string, step int, {measures}")
