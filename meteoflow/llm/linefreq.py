"""Quality rules from lines that many documents of a host repeat.

Every line is normalised (ASCII case folded, digits alike, white space between
words ignored) and hashed. A line that occurs in more distinct documents of one
host than the limit is boilerplate: it is removed, and a document that loses
most of its words is rejected, as is one that fails the per-document rules.

Copies of a document repeat its lines too, and aren't boilerplate. So a line's
documents are counted as groups of copies. Each document has marks, the smallest
hashes of its word pairs in 64 independent classes, and two documents are copies
if most of their marks agree. A line or block that unrelated documents share
gives them some marks in common, but not most, unless it is nearly all they have.
Finding copies is the work of near-duplicate removal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.rows import row_key
from meteoflow.llm.textscan import Texts, mix, prefix_sums, span_hashes, text_slices, window_hashes
from meteoflow.session import scratch_path

SYMBOLS = b"#*$%&|<>"
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20
_FOLD[0x30:0x3A] = 0x30
_NONE = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class LineLimits:
    """A line is boilerplate in more than ``documents`` and more than ``share`` of its host's documents.
    Copies, documents that agree in ``alike`` of their marks, count once. A document keeps at least
    ``remaining`` of its words or is rejected. ``words`` and ``repeated`` are the per-document rules:
    the fewest words, and the largest share of words in repeated windows of three."""

    documents: int = 20
    share: float = 0.002
    alike: float = 0.75
    remaining: float = 0.4
    words: int = 50
    repeated: float = 0.5


MARKS = 64
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _sum_by(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(groups, weights=values, minlength=n).astype(np.int64)


def _repeats(group: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per item: does its hash occur again in its group; did it occur earlier in it."""
    order = np.lexsort((hashes, group))
    same = (np.diff(hashes[order]) == 0) & (np.diff(group[order]) == 0)
    again, earlier = np.zeros(len(order), bool), np.zeros(len(order), bool)
    again[order[:-1][same]] = again[order[1:][same]] = True
    earlier[order[1:][same]] = True
    return again, earlier


def measure(texts: Texts) -> tuple[list[np.ndarray], np.ndarray, list[np.ndarray]]:
    """Of each text: its measures, its smallest hash of a word pair in each class, and its lines that have words.

    The lines are columns: where each text's begin, number in the text, hash, words, first of its hash in the text.
    """
    n, data, offsets = len(texts), texts.data, texts.offsets
    words = texts.words()
    text, n_words = words.texts(), np.diff(words.first)

    def per_text(flags: np.ndarray) -> np.ndarray:
        seen = np.concatenate([[0], np.cumsum(flags)])
        return seen[offsets[1:]] - seen[offsets[:-1]]

    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = _sum_by(text, letters[words.end] - letters[words.start], n)

    triples = window_hashes(words.hashes, 3)
    inside = text[: len(triples)] == text[2:] if len(triples) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    again, _ = _repeats(text[at], triples[at])
    covered = np.zeros(len(text), bool)
    for step in range(3):
        covered[at[again] + step] = True

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = np.where((ends > starts) & (data[np.maximum(ends - 1, 0)] == 0x0A), ends - 1, ends)
    line_first = np.searchsorted(words.start, starts)
    line_words = np.searchsorted(words.start, ends) - line_first
    owner = np.searchsorted(offsets, starts, "right") - 1
    number = np.arange(len(starts)) - np.searchsorted(starts, offsets[:-1])[owner]
    full = line_words > 0
    raw = span_hashes(words.sums, starts[full], ends[full])
    _, earlier = _repeats(owner[full], raw)

    folded = texts.words(_FOLD[data]).hashes
    normal = span_hashes(prefix_sums(folded), line_first[full], line_first[full] + line_words[full])
    _, seen = _repeats(owner[full], normal)

    pairs = window_hashes(folded, 2)
    same_text = text[: len(pairs)] == text[1:] if len(pairs) else np.zeros(0, bool)
    values = np.where(np.append(same_text, False), np.append(pairs, np.uint64(0)), folded) if len(text) else folded
    values = mix(values)
    least = np.full(n * MARKS, _NONE)
    np.minimum.at(least, text * MARKS + (values % np.uint64(MARKS)).astype(np.int64), values)

    measures = [n_words, word_chars, per_text(_SYMBOL[data]), _sum_by(owner[full], earlier, n), _sum_by(text, covered, n)]
    cuts = np.searchsorted(owner[full], np.arange(n + 1))
    lines = [cuts, number[full], normal.view(np.int64), line_words[full], ~seen]
    return measures, least.reshape(n, MARKS), lines


def _marks(least: np.ndarray) -> pa.Array:
    """A byte for each class of word pairs, 0 if the text has none of it."""
    marks = np.where(least == _NONE, 0, 1 + (least >> np.uint64(6)) % np.uint64(255)).astype(np.uint8)
    places = np.arange(len(marks) + 1, dtype=np.int32) * MARKS
    return pa.Array.from_buffers(pa.binary(), len(marks), [None, pa.py_buffer(places), pa.py_buffer(marks.tobytes())])


def unlike_documents(marks: np.ndarray, most: int, alike: float) -> list[int]:
    """Numbers of documents no two of which are copies, so many that every other one is a copy of one of them.

    The search ends when there are more than ``most``.
    """
    found, left = [], np.arange(len(marks))
    while len(left) and len(found) <= most:
        one, others = marks[left[0]], marks[left]
        found.append(int(left[0]))
        same = ((others == one) & (one > 0)).sum(axis=1)
        left = left[same < alike * ((others > 0) | (one > 0)).sum(axis=1)]
    return found


def _unlike(rows: DataFrame, alike: float) -> DataFrame:
    """Of the documents of each line and part, some that aren't copies of each other: all there are, or more than ``least``."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("marks")
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, MARKS)
        return table.take(unlike_documents(marks, table["least"][0].as_py(), alike))

    return rows.groupBy("host", "line", "part").applyInArrow(run, rows.schema)


def _measured(docs: DataFrame, key: str, text: str, host: str) -> DataFrame:
    """One row per document: measures, marks and lines, without its text. Documents with equal marks share a sketch."""
    types = f"key {docs.schema[key].dataType.simpleString()}, host string, row_key long, {MEASURES}, marks binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(3)):
                measures, least, (cuts, number, line, words, first) = measure(texts)
                kept = [batch.column(i).slice(texts.row, len(texts)) for i in range(3)]
                columns = [pa.array(number, pa.int32()), pa.array(line), pa.array(words, pa.int32()), pa.array(first)]
                parts = pa.StructArray.from_arrays(columns, ["number", "line", "words", "first"])
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), parts)
                names = ["key", "host", "row_key", *(m.split()[0] for m in MEASURES.split(", ")), "marks", "lines"]
                yield pa.record_batch([*kept, *map(pa.array, measures), _marks(least), lists], names)

    rows = docs.select(
        docs[key].alias("key"),
        F.coalesce(docs[host].cast("string"), F.lit("")).alias("host"),
        row_key(docs, key, text),
        docs[text].alias("text"),
    )
    measured = rows.mapInArrow(run, f"{types}, lines array<struct<number: int, line: long, words: int, first: boolean>>")
    return measured.withColumn("sketch", F.xxhash64("marks"))


def _boilerplate(measured: DataFrame, lines: DataFrame, limits: LineLimits) -> DataFrame:
    """The lines (host, line) that occur in more documents than the limits allow, counting copies once."""
    # Equal marks first, so that a line with very many documents is summed before it moves.
    by_sketch = lines.filter("first").select("host", "line", "sketch").distinct()
    per_line = by_sketch.groupBy("host", "line").agg(F.count(F.lit(1)).alias("sketches"))
    sizes = measured.groupBy("host").agg(F.count_distinct("sketch").alias("size"))
    least = F.greatest(F.lit(limits.documents), F.floor(limits.share * F.col("size"))).cast("int").alias("least")
    often = per_line.join(sizes, "host").select("host", "line", "sketches", least).filter("sketches > least")
    # A line of very many documents is searched in parts, then once more in what these leave.
    part = F.pmod("sketch", F.ceil(F.col("sketches") / (32 * (F.col("least") + 1)))).alias("part")
    marks = measured.select("sketch", "marks").dropDuplicates(["sketch"])
    marked = by_sketch.join(often, ["host", "line"]).select("host", "line", part, "least", "sketch").join(marks, "sketch").drop("sketch")
    unlike = _unlike(_unlike(marked, limits.alike).withColumn("part", F.lit(0).cast("long")), limits.alike)
    return unlike.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"), F.first("least").alias("least")).filter("n > least").select("host", "line")


def judge_documents(docs: DataFrame, key: str, text: str, host: str, limits: LineLimits = LineLimits()) -> DataFrame:
    """Measure every document and judge it by its host's repeated lines.

    Columns: ``key``; ``row_key``, which names the row; the measures
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``; ``base_failed``;
    ``boilerplate`` (numbers of the lines to remove, from 0); ``kept``.

    NULL texts count as empty and fail the per-document rules; documents without a host share one.
    Repeated rows are judged alike, each with a row of its own, and count as copies.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "line_measures")
    _measured(docs, key, text, host).write.parquet(path)
    measured = spark.read.parquet(path)

    lines = measured.select("row_key", "host", "sketch", F.explode("lines").alias("l")).select("row_key", "host", "sketch", "l.*")
    path = scratch_path(spark, "boilerplate")
    _boilerplate(measured, lines, limits).write.parquet(path)
    frequent = spark.read.parquet(path)
    # A set, since rows that repeat a document bring its lines again.
    removed = lines.join(frequent, ["host", "line"], "left_semi").groupBy("row_key").agg(F.collect_set(F.struct("number", "words")).alias("gone"))
    judged = measured.join(removed, "row_key", "left")
    failed = (F.col("n_words") < limits.words) | (F.col("n_repeat_words") > limits.repeated * F.col("n_words"))
    gone = F.coalesce("gone", F.array().cast("array<struct<number: int, words: int>>"))
    lost = F.aggregate(gone, F.lit(0), lambda n, x: n + x["words"])
    depleted = F.col("n_words") - lost < limits.remaining * F.col("n_words")
    return judged.select(
        F.col("key").alias(key),
        "row_key",
        *(m.split()[0] for m in MEASURES.split(", ")),
        failed.alias("base_failed"),
        F.sort_array(F.transform(gone, lambda x: x["number"])).alias("boilerplate"),
        (~failed & ~depleted).alias("kept"),
    )


def without_lines(text, numbers):
    """A text column without the lines of these numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(numbers, i)), "\n")
