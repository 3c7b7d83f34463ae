"""Pack documents into training windows by minimum bin slack.

Whole windows are cut from long documents first. Each further window takes the
longest remainder and the multiset of other remainders that comes closest to
filling it: a bitset holds every sum that they can reach, length by length, and
going back through the bitsets tells how many of each length were taken. If
they can't fill the window exactly, a piece of one more remainder does.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from meteoflow.llm.pieces import library_encoder
from meteoflow.llm.textscan import text_slices

Piece = tuple[int, int, int]


def closest_fill(lengths: list[int], counts: list[int], room: int) -> tuple[int, dict[int, int]]:
    """The largest sum up to ``room`` that the lengths can reach, and how many of each it takes."""
    reached, within = 1, (1 << (room + 1)) - 1
    steps = []
    for length, count in zip(lengths, counts, strict=True):
        times = 1
        while count > 0 and times * length <= room:
            times = min(times, count)
            steps.append((reached, length, times))
            reached |= (reached << (times * length)) & within
            count, times = count - times, 2 * times
        if reached >> room & 1:
            break
    best = rest = reached.bit_length() - 1
    taken: dict[int, int] = defaultdict(int)
    for before, length, times in reversed(steps):
        if not before >> rest & 1:
            rest -= length * times
            taken[length] += times
    return best, taken


class Remainders:
    """Pieces shorter than a window, by length."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[Piece]] = defaultdict(list)
        self.total = 0

    def add(self, doc: int, start: int, length: int) -> None:
        if length:
            self.by_length[length].append((doc, start, length))
            self.total += length

    def take(self, length: int) -> Piece:
        pieces = self.by_length[length]
        piece = pieces.pop()
        if not pieces:
            del self.by_length[length]
        self.total -= length
        return piece

    def window(self, size: int) -> list[Piece]:
        """The pieces of the next window; it is full unless nothing is left."""
        window = [self.take(max(self.by_length))]
        room = size - window[0][2]
        if room and self.by_length:
            lengths = sorted((x for x in self.by_length if x <= room), reverse=True)
            best, taken = closest_fill(lengths, [len(self.by_length[x]) for x in lengths], room)
            window += [self.take(x) for x, n in taken.items() for _ in range(n)]
            room -= best
            if room and self.by_length:
                doc, start, length = self.take(max(self.by_length))
                window.append((doc, start, room))
                self.add(doc, start + room, length - room)
        return window


def pack_documents(docs: DataFrame, key: str, text: str, vocabulary: str, end_id: int, size: int = 1024) -> DataFrame:
    """Pack all texts into sequences of ``size`` ids; one row per piece of a document.

    Columns: ``key``, ``start`` (the document's ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (ids of the whole document with its
    ``end_id``), ``sequence_id``, and ``offset`` of the piece in its sequence. Each id is in
    exactly one piece. Every task packs its own rows and leaves one sequence at most that
    isn't full. NULL texts count as empty and have only the end id; repeated rows are packed
    each. Sequence ids are unique, not consecutive.
    """
    name = os.fspath(vocabulary)
    kind = docs.schema[key].dataType.simpleString()
    columns = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(name)
        left = Remainders()
        known: dict[int, tuple[object, bytes, int]] = {}
        sequence = TaskContext.get().partitionId() << 33
        doc = 0
        key_type = None

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out: list[list] = [[] for _ in columns]
            for window in windows:
                offset = 0
                for number, start, length in window:
                    own, raw, held_from = known[number]
                    whole = totals[number]
                    at = 4 * (start - held_from)
                    for column, value in zip(out, (own, start, length, raw[at : at + 4 * length], whole, sequence, offset), strict=True):
                        column.append(value)
                    offset += length
                sequence += 1
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(out, types, strict=True)], columns)

        totals: dict[int, int] = {}
        for batch in batches:
            key_type = batch.column(0).type
            for texts in text_slices(batch.column(1)):
                ids, first = encoder.encode(texts)
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                first = first + np.arange(len(first))
                keys = batch.column(0).slice(texts.row, len(texts)).to_pylist()
                windows = []
                for i, own in enumerate(keys):
                    raw = ids[first[i] : first[i + 1]].tobytes()
                    total = len(raw) // 4
                    known[doc], totals[doc] = (own, raw, 0), total
                    whole = total - total % size
                    windows += [[(doc, start, size)] for start in range(0, whole, size)]
                    left.add(doc, whole, total - whole)
                    doc += 1
                while left.total >= size:
                    windows.append(left.window(size))
                yield rows(windows)
                # Between slices only the ids of remainders stay: less than one window.
                kept = {n: s for pieces in left.by_length.values() for n, s, _ in pieces}
                known = {n: (known[n][0], known[n][1][4 * (s - known[n][2]) :], s) for n, s in kept.items()}
                totals = {n: totals[n] for n in kept}
        if left.total:
            yield rows([left.window(size)])

    rows_in = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows_in.mapInArrow(run, schema).withColumnRenamed("key", key)
