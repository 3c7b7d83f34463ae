"""Token id files in Simple-8b coding, written and read as Spark jobs.

A 64-bit word holds a 4-bit selector and as many ids as fit its other 60 bits
at one width: 60 ids of 1 bit up to 1 id of 60 bits. An id that needs more is
an escape: its word gives the place in the list of escaped ids. Every block of
1024 ids starts a new word, and the offsets of the blocks allow a reader to
decode any part alone. Both directions work on whole arrays.

A file set is a Parquet dataset, so it is written atomically, survives lost
executors and can be read from any store. Each row is a frame: the ids of some
successive documents, in ascending key order over the whole set.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteoflow.llm.pieces import library_encoder
from meteoflow.llm.textscan import text_slices

BLOCK = 1024
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = len(BITS)
_LIMITS = np.uint64(1) << BITS.astype(np.uint64)
_PAYLOAD = np.uint64((1 << 60) - 1)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code unsigned 64-bit values: the words, the first word of each block, the escaped values."""
    values = values.astype(np.uint64)
    n = len(values)
    width = np.searchsorted(_LIMITS, values, "right").astype(np.uint8)
    left = np.minimum(n, (np.arange(n) // BLOCK + 1) * BLOCK) - np.arange(n)
    choice = np.where(width == ESCAPE, ESCAPE, ESCAPE - 1).astype(np.uint8)
    widest = {1: width}
    for size in (2, 4, 8, 16, 32):
        half = widest[size // 2]
        widest[size] = np.maximum(half[: len(half) - size // 2], half[size // 2 :])
    for selector in range(ESCAPE - 2, -1, -1):
        count = int(COUNTS[selector])
        if count > n:
            break
        size = 1 << (count.bit_length() - 1)
        over = widest[size]
        most = np.maximum(over[: n - count + 1], over[count - size : count - size + n - count + 1])
        fits = np.flatnonzero((most <= selector) & (left[: n - count + 1] >= count))
        choice[fits] = selector
    steps, at = [], np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    while len(at):
        steps.append(at)
        at = at + COUNTS[choice[at]]
        at, ends = at[at < ends], ends[at < ends]
    places = np.sort(np.concatenate(steps)) if steps else np.zeros(0, np.int64)
    selectors = choice[places]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in range(ESCAPE):
        own = np.flatnonzero(selectors == selector)
        lane = np.arange(COUNTS[selector])
        part = values[places[own][:, None] + lane] << (lane * BITS[selector]).astype(np.uint64)
        words[own] |= np.bitwise_or.reduce(part, axis=1)
    escapes = np.flatnonzero(selectors == ESCAPE)
    words[escapes] |= np.arange(len(escapes), dtype=np.uint64)
    return words, np.searchsorted(places, np.arange(0, n, BLOCK)), values[places[escapes]]


def unpack(words: np.ndarray, escaped: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` values that the words hold. Also decodes the words of one block, or of some."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    count = COUNTS[selectors]
    places = np.cumsum(count) - count
    out = np.zeros(total, np.uint64)
    for selector in range(ESCAPE):
        own = np.flatnonzero(selectors == selector)
        lane = np.arange(COUNTS[selector])
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        out[places[own][:, None] + lane] = (words[own][:, None] >> (lane * BITS[selector]).astype(np.uint64)) & mask
    own = np.flatnonzero(selectors == ESCAPE)
    out[places[own]] = escaped[(words[own] & _PAYLOAD).astype(np.int64)]
    return out


def write_token_files(docs: DataFrame, key: str, text: str, vocabulary: str, end_id: int, path: str) -> None:
    """Encode every text, end each document with ``end_id``, and write a file set to the new folder ``path``.

    Documents are in ascending ``key`` order, NULL keys first, rows that repeat a key by
    their text. NULL texts count as empty and leave only the end id.
    """
    name = os.fspath(vocabulary)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(name)
        shard, frame, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids, first = encoder.encode(texts)
                ids = np.insert(ids, first[1:], end_id)
                words, blocks, escaped = pack(ids)
                row = [shard, frame, before, batch.column(0).slice(texts.row, len(texts)).to_pylist(), np.diff(first) + 1]
                row += [words.astype("<u8").tobytes(), blocks, escaped.astype("<u8").tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, schema.types, strict=True)], schema=schema)
                frame, before = frame + 1, before + len(ids)

    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema(
        [("shard", pa.int32()), ("frame", pa.int32()), ("before", pa.int64()), ("keys", pa.list_(to_arrow_type(docs.schema[key].dataType)))]
        + [("n_tokens", pa.list_(pa.int64())), ("words", pa.binary()), ("blocks", pa.list_(pa.int32())), ("escaped", pa.binary())]
    )
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(
        run,
        f"shard int, frame int, before long, keys array<{kind}>, n_tokens array<long>, words binary, blocks array<int>, escaped binary",
    ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str) -> DataFrame:
    """One row per document of a file set: ``key``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    frames = spark.read.parquet(path)
    shards = frames.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("ids"))
    # One row per shard: the running total needs no more than the number of write tasks.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("shard_start"))
    placed = frames.join(starts, "shard").select((F.col("shard_start") + F.col("before")).alias("start"), "keys", "n_tokens", "words", "escaped")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                start, keys, n_tokens, words, escaped = (c[i] for c in batch.columns)
                length = np.array(n_tokens.as_py(), np.int64)
                ends = np.cumsum(length)
                ids = unpack(np.frombuffer(words.as_buffer(), "<u8"), np.frombuffer(escaped.as_buffer(), "<u8"), int(ends[-1]))
                raw = ids.astype("<u4").tobytes()
                cut = [raw[4 * a : 4 * b] for a, b in zip((ends - length).tolist(), ends.tolist(), strict=True)]
                yield pa.record_batch(
                    [keys.values, pa.array(start.as_py() + ends - length), pa.array(length), pa.array(cut, pa.binary())],
                    ["key", "start", "n_tokens", "ids"],
                )

    kind = frames.schema["keys"].dataType.elementType.simpleString()
    return placed.mapInArrow(run, f"key {kind}, start long, n_tokens long, ids binary").withColumnRenamed("key", key)
