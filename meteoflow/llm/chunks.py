"""Counts over a whole corpus, gathered from and given back to chunks of documents.

A chunk is some MB of text that one task holds. Its distinct 64-bit keys go to
buckets of the key space, which add the counts of all chunks and return each
key's total. Chunks don't write to every bucket, as that would make as many
rows as the square of their number. They form teams, about as many as a team has
chunks, and a relay of each team handles one part of the key space: it adds up
its team's counts, sends them on to the buckets of its part, and hands the
totals back to the chunks. So a row holds many keys at every size of a corpus,
and a key that fills a third of it is one entry per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.rows import other_columns

CHUNK_BYTES = 8 << 20
COUNTS = "chunk long, keys binary, counts binary, first long"

KeysOf = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def number_of_chunks(docs: DataFrame, text: str, size: int = CHUNK_BYTES) -> int:
    total = docs.agg(F.sum(F.octet_length(docs[text]))).first()[0] or 0
    return max(1, math.ceil(total / size))


def in_chunks(docs: DataFrame, text: str, chunks: int) -> DataFrame:
    """Columns ``chunk``, ``text``, and ``row``, a struct of all other columns, whatever their names.

    The chunk follows from the row's content, so a task that is run again gets the same rows.
    """
    content = F.xxhash64(*(docs[c] for c in docs.columns))
    return docs.select(F.pmod(content, F.lit(chunks)).alias("chunk"), docs[text].alias("text"), other_columns(docs, text))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    if not len(keys):
        return keys, counts
    heads = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1])
    return keys[heads], np.add.reduceat(counts, heads)


def _planes(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes, and so on: leading zeros lie together and compress away."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes()


def _numbers(planes: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes.as_buffer(), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _packed(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Ascending keys as their differences, and their counts."""
    return _planes(np.diff(keys, prepend=np.uint64(0))), _planes(counts.astype(np.int64))


def _unpacked(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for keys, counts in zip(table["keys"], table["counts"], strict=True):
        yield np.cumsum(_numbers(keys), dtype=np.uint64), _numbers(counts).view(np.int64)


def _together(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all rows, one row after the other, and their counts."""
    pairs = [(np.zeros(0, np.uint64), np.zeros(0, np.int64)), *_unpacked(table)]
    return np.concatenate([k for k, _ in pairs]), np.concatenate([n for _, n in pairs])


def _by_range(keys: np.ndarray, counts: np.ndarray, ranges: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Ascending keys cut at the borders of equal ranges of the key space; ranges without keys are left out."""
    place = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    heads = np.flatnonzero(np.diff(place, prepend=-1))
    for a, b in zip(heads.tolist(), np.append(heads[1:], len(keys)).tolist(), strict=True):
        yield int(place[a]), *_packed(keys[a:b], counts[a:b])


def _table(rows: list[tuple], columns: str) -> pa.Table:
    """Rows as a table of the columns that a Spark schema names."""
    types = {"long": pa.int64(), "binary": pa.binary()}
    fields = [(name, types[kind]) for name, kind in (c.split() for c in columns.split(", "))]
    return pa.table([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(fields)], schema=pa.schema(fields))


def total_counts(chunks: DataFrame, keys_of: KeysOf, count: int, least: int = 1, also: DataFrame | None = None) -> DataFrame:
    """For every chunk, its keys whose total over all ``count`` chunks is ``least`` or more, and these totals.

    ``first`` sums up to the number of distinct keys.

    ``keys_of`` gives a chunk's keys, which may repeat, and their counts. With ``also``, an
    earlier result for the same chunks, it takes that result's keys and counts as well.
    """
    width = math.isqrt(count - 1) + 1 if count > 1 else 1
    to_relays = "team long, part long, chunk long, keys binary, counts binary"
    to_buckets = "bucket long, team long, part long, keys binary, counts binary"
    to_teams = "team long, part long, keys binary, counts binary, first long"

    def from_chunk(table: pa.Table, *found: np.ndarray) -> pa.Table:
        chunk = table["chunk"][0].as_py()
        parts = _by_range(*summed(*keys_of(table, *found)), width)
        return _table([(chunk % width, part, chunk, *packed) for part, *packed in parts], to_relays)

    def beside(table: pa.Table, found: pa.Table) -> pa.Table:
        return from_chunk(table, *received(found)) if len(table) and len(found) else _table([], to_relays)

    def gather(table: pa.Table) -> pa.Table:
        team, part = table["team"][0].as_py(), table["part"][0].as_py()
        buckets = _by_range(*summed(*_together(table)), width * width)
        return _table([(bucket, team, part, *packed) for bucket, *packed in buckets], to_buckets)

    def bucket_totals(table: pa.Table) -> pa.Table:
        known, totals = summed(*_together(table))
        known, totals = known[totals >= least], totals[totals >= least]
        fresh, rows = np.ones(len(known), bool), []
        for team, part, (keys, _) in zip(table["team"].to_pylist(), table["part"].to_pylist(), _unpacked(table), strict=True):
            at = _places(keys, known)
            if len(at):
                rows.append((team, part, *_packed(known[at], totals[at]), int(fresh[at].sum())))
                fresh[at] = False
        return _table(rows, to_teams)

    def hand_back(sent: pa.Table, found: pa.Table) -> pa.Table:
        known, totals = received(found)
        first, rows = sum(found["first"].to_pylist()), []
        for chunk, (keys, _) in zip(sent["chunk"].to_pylist(), _unpacked(sent), strict=True):
            at = _places(keys, known)
            if len(at):
                rows.append((chunk, *_packed(known[at], totals[at]), first))
                first = 0
        return _table(rows, COUNTS)

    if also is None:
        sent = chunks.groupBy("chunk").applyInArrow(from_chunk, to_relays)
    else:
        sent = chunks.groupBy("chunk").cogroup(also.groupBy("chunk")).applyInArrow(beside, to_relays)
    relays = sent.groupBy("team", "part")
    totals = relays.applyInArrow(gather, to_buckets).groupBy("bucket").applyInArrow(bucket_totals, to_teams)
    return relays.cogroup(totals.groupBy("team", "part")).applyInArrow(hand_back, COUNTS)


def received(found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys that came back, in ascending order, and their totals."""
    keys, counts = _together(found)
    order = np.argsort(keys, kind="stable")  # merges the rows, each of which ascends already
    return keys[order], counts[order]


def _places(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where those keys stand that are among the known ones, which ascend."""
    at = np.searchsorted(known, keys)
    return at[among(keys, known)]


def among(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Which values are among the keys."""
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)] == values
