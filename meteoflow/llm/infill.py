"""Fill-in-the-middle examples: a text is cut in three, and its middle moved to the end.

Cuts fall between words, at ranks drawn from a hash of the document's key. A skip list over
a text's units finds them: express lanes pass several units at once, and each of their nodes
carries the units and the code points that it passes. Going along a lane as far as the rank
allows, then down a lane, ends at the code point of the cut without reading the units between.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.textscan import Texts, is_space, text_slices


@dataclass(frozen=True)
class Infilling:
    """Percentage of texts to cut, and of these the percentage with the suffix in front.

    The marks stand before the prefix, the suffix and the middle. Each is a sign in angle
    brackets, so that a mark can't arise where two parts meet.
    """

    seed: int = 42
    cut_percent: int = 50
    suffix_first_percent: int = 80
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def units(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Code points of every unit, and each text's first unit.

    A unit is a word with the white space before it; white space at the end of a text is one more.
    """
    words = texts.words()
    begin, end = texts.offsets[:-1], texts.offsets[1:]
    open_end = np.flatnonzero(end > begin)
    open_end = open_end[is_space(texts.data[end[open_end] - 1])]
    ends = np.insert(words.end, words.first[1:][open_end], end[open_end])
    first = words.first.copy()
    first[1:] += np.searchsorted(open_end, np.arange(len(texts)), "right")
    points = np.concatenate([[0], np.cumsum(texts.data & 0xC0 != 0x80)])
    # Units follow each other without gaps, so one ends where the next begins, over all texts.
    return np.diff(points[ends], prepend=0), first


class SkipLists:
    """One indexable skip list per text. Each lane has every ``stride``-th node of the lane below it."""

    def __init__(self, points: np.ndarray, first: np.ndarray, stride: int = 8) -> None:
        self.stride = stride
        self.lanes = [(first, np.ones(len(points), np.int64), points)]
        while np.diff(first).max(initial=0) > stride:
            nodes = -(-np.diff(first) // stride)
            above = np.concatenate([[0], np.cumsum(nodes)])
            place = np.arange(above[-1]) - np.repeat(above[:-1], nodes)
            start = np.repeat(first[:-1], nodes) + stride * place
            _, passed, points = self.lanes[-1]
            first = above
            self.lanes.append((first, np.add.reduceat(passed, start), np.add.reduceat(points, start)))

    def locate(self, text: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Code points before the unit of the given rank in each of the texts; all searches go side by side."""
        left, found, place = rank.copy(), np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
        for first, passed, points in reversed(self.lanes):
            at, end = first[text] + place * self.stride, first[text + 1]
            moving = np.flatnonzero(at < end)
            while len(moving):
                moving = moving[passed[at[moving]] <= left[moving]]
                left[moving] -= passed[at[moving]]
                found[moving] += points[at[moving]]
                at[moving] += 1
                moving = moving[at[moving] < end[moving]]
            place = at - first[text]
        return found


def fill_in_middle(docs: DataFrame, key: str, text: str, how: Infilling = Infilling()) -> DataFrame:
    """Cut texts into a prefix, a middle and a suffix, and put the middle last.

    Columns: ``key``; ``n_units``; ``form``, which is ``psm`` or ``spm`` by the part in front, or
    ``plain`` for a text left as it is; ``prefix_chars`` and ``middle_chars`` in code points, NULL
    if plain; ``output``. Empty texts and texts that hold a mark stay plain. NULL texts count as
    empty, a NULL key as the empty text. Parts can be empty. Rows that repeat a key are cut at
    the ranks that its hash gives for their own lengths.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in text_slices(batch.column(1)):
                own, whole, form, draws = (c.slice(t.row, len(t)) for c in batch.columns)
                points, first = units(t)
                count = np.diff(first)
                cut = np.flatnonzero(np.array(form.to_pylist(), object) != "plain")
                drawn = draws.flatten().to_numpy().reshape(-1, 2)[cut]
                ranks = np.sort(drawn % (count[cut, None] + 1), axis=1)
                places = SkipLists(points, first).locate(np.repeat(cut, 2), ranks.ravel()).reshape(-1, 2)
                output = whole.to_pylist()
                prefix, middle = [None] * len(t), [None] * len(t)
                for i, (a, b) in zip(cut.tolist(), places.tolist(), strict=True):
                    body = output[i]
                    head, tail = how.prefix + body[:a], how.suffix + body[b:]
                    both = tail + head if form[i].as_py() == "spm" else head + tail
                    output[i] = both + how.middle + body[a:b]
                    prefix[i], middle[i] = a, b - a
                columns = [own, pa.array(count), form, pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.string())]
                yield pa.record_batch(columns, ["key", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    whole = F.coalesce(docs[text], F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{how.seed}:"), F.coalesce(docs[key].cast("string"), F.lit(""))), 256)
    rows = docs.select(docs[key].alias("key"), whole.alias("text"), digest.alias("digest"))
    h1, h2, h3, h4 = (F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    marked = F.lit(False)
    for mark in (how.prefix, how.suffix, how.middle):
        marked |= F.col("text").contains(mark)
    form = (
        F.when((F.col("text") == "") | marked | (h3 % 100 >= how.cut_percent), "plain")
        .when(h4 % 100 < how.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    kind = docs.schema[key].dataType.simpleString()
    drawn = rows.select("key", "text", form.alias("form"), F.array(h1, h2).alias("draws"))
    schema = f"key {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string"
    return drawn.mapInArrow(run, schema).withColumnRenamed("key", key)


def restore_text(form: Column, output: Column, how: Infilling = Infilling()) -> Column:
    """The text that an output was made from: its parts lie between the marks."""
    parts = F.split(output, "|".join(f"\\Q{mark}\\E" for mark in (how.prefix, how.suffix, how.middle)), -1)
    first, second, middle = (F.get(parts, i) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
