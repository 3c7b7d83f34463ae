"""Exact top-k search by integer inner product over a bit-sliced index.

The index holds, for a block of rows, one bitmap per bit of every quantised
attribute. A query adds up its weighted attributes for all rows of a block at
once, with and, or and xor on bitmaps: three bitmaps of one weight become a sum
and a carry. The sums are bitmaps again. Going from the most significant one
down, rows that lead stay ahead and the others drop out, until k are left;
rows that tie at the boundary are told apart by their id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# A task holds one block and one group of queries. An index is built once for each pair of them, so groups are large.
BLOCK_ROWS = 16_384
QUERIES_TOGETHER = 8_192


class SlicedBlock:
    """Bitmaps of a matrix of integers, rows in ascending id order."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, values = ids[order], values[order]
        self.least = values.min(axis=0)
        above = (values - self.least).T
        self.width = max(1, int(above.max()).bit_length())
        words = -(-len(ids) // 64)
        self.slices = np.zeros((values.shape[1], self.width, words * 8), np.uint8)
        for bit in range(self.width):
            packed = np.packbits((above >> bit & 1).astype(bool), axis=1, bitorder="little")
            self.slices[:, bit, : packed.shape[1]] = packed
        self.slices = self.slices.view(np.uint64)
        self.valid = np.zeros(words * 64, bool)
        self.valid[: len(ids)] = True

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of every row's score, least significant first, and what to add to each score.

        A negative weight counts the complement of its attribute, so all sums are positive.
        """
        weight, minus = np.abs(query), query < 0
        flip = np.where(minus, np.uint64(2**64 - 1), np.uint64(0))[:, None]
        columns: dict[int, list[np.ndarray]] = {}
        for place in range(int(weight.max()).bit_length()):
            used = np.flatnonzero(weight >> place & 1)
            for bit in range(self.width):
                columns.setdefault(place + bit, []).append(self.slices[used, bit] ^ flip[used])
        added = int(query @ self.least) - int(weight[minus].sum()) * ((1 << self.width) - 1)
        out, place = [], 0
        while place in columns:
            rows = np.concatenate(columns.pop(place))
            carried = []
            while len(rows) > 1:
                third = max(1, len(rows) // 3)
                a, b = rows[:third], rows[third : 2 * third]
                if len(rows) == 2:
                    carried.append(a & b)
                    rows = a ^ b
                    break
                c = rows[2 * third : 3 * third]
                either = a ^ b
                carried.append((a & b) | (either & c))
                rows = np.concatenate([either ^ c, rows[3 * third :]])
            out.append(rows[0] if len(rows) else np.zeros(self.slices.shape[2], np.uint64))
            if carried:
                columns.setdefault(place + 1, []).extend(carried)
            place += 1
        return out, added

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but those with the query's own id."""
        bits, added = self.scores(query)
        valid = self.valid.copy()
        valid[np.searchsorted(self.ids, own) : np.searchsorted(self.ids, own, "right")] = False
        tied = np.packbits(valid, bitorder="little").view(np.uint64)
        ahead = np.zeros_like(tied)
        for bitmap in reversed(bits):
            more = ahead | (tied & bitmap)
            count = int(np.bitwise_count(more).sum())
            if count > k:
                tied = tied & bitmap
            else:
                ahead, tied = more, tied & ~bitmap
                if count == k:
                    break
        rows = _rows(ahead)
        rows = np.concatenate([rows, _rows(tied)[: k - len(rows)]])
        score = np.full(len(rows), added)
        for place, bitmap in enumerate(bits):
            score += (bitmap[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << place
        return self.ids[rows], score


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def quantised(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Columns ``id``, ``size`` and ``values``, floor(scale * x) of each component, of usable vectors."""
    x = vectors.select(vectors[key].cast("long").alias("id"), vectors[vector].cast("array<double>").alias("v"))
    usable = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return x.filter(F.col("id").isNotNull() & (F.size("v") > 0) & usable).select(
        "id", F.size("v").alias("size"), F.transform("v", lambda c: F.floor(c * scale)).alias("values")
    )


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and values of rows of one length."""
    values = table["values"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), values.reshape(len(table), -1)


def _copied(rows: DataFrame, own: str, groups: int, other: str, copies: int) -> DataFrame:
    """Deal rows over groups by their id, and copy each row for every group of the other side."""
    dealt = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(groups)))
    return dealt.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))


def top_k(vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int, scale: int = 256) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product with each query, exactly.

    Components are quantised to floor(scale * x). Columns: ``query_id``, ``rank`` from 1,
    ``vec_id``, ``score``; equal scores go to the smaller id, and a query with fewer partners
    has fewer rows.

    Rows without an id and vectors that are NULL, empty, or hold a NULL or non-finite component
    take no part. Only vectors of one length are compared. A row that repeats the query's id is
    no partner; rows that repeat another id are partners each. Queries that repeat an id share
    one ranking. Every query meets every block of rows, so the work is their product.
    """
    index, asked = quantised(vectors, key, vector, scale), quantised(queries, key, vector, scale)
    blocks = max(1, math.ceil(index.count() / BLOCK_ROWS))
    parts = max(1, math.ceil(asked.count() / QUERIES_TOGETHER))

    def search(table: pa.Table, questions: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(table) and len(questions):
            block = SlicedBlock(*_matrix(table))
            own, weights = _matrix(questions)
            for query, weight in zip(own.tolist(), weights, strict=True):
                best, score = block.best(query, weight, k)
                for column, part in zip(found, (np.full(len(best), query), best, score), strict=True):
                    column.append(part)
        return pa.table([pa.array(np.concatenate(c)) for c in found], ["query_id", "vec_id", "score"])

    pair = ["size", "block", "part"]
    left = _copied(index, "block", blocks, "part", parts).repartition(blocks * parts, *pair)
    right = _copied(asked, "part", parts, "block", blocks).repartition(blocks * parts, *pair)
    found = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
