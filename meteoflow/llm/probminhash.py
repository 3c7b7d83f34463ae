"""Near-duplicate classes of documents by ProbMinHash over weighted word shingles.

Every distinct shingle of a document sends arrivals of a Poisson process whose
rate is its weight. Each arrival falls on a random register, which keeps the
shingle that came first; a shingle stops once all registers were reached before
its next arrival. Two documents agree in a register with their probability
Jaccard similarity. Bands of registers are buckets of candidates, and exact
Jaccard similarity of the shingle sets decides.

A bucket may hold a third of all documents, so its documents are first compared with one
leader, the text with the most copies, and not with each other. Links join documents to classes.

A leader can't show every link, so the texts of buckets that are left with several classes are
then searched in full. Two sets of the least similarity must share one of their rarest
shingles, and its places in both bound what else they can share.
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
from meteoflow.operators.components import connected_components
from meteoflow.session import scratch_path


@dataclass(frozen=True)
class NearCopies:
    """Words per shingle, least similarity of a link, bands of a sketch and registers per band.

    With 12 bands of 4, two documents of similarity 0.8 meet in a bucket with a chance of 0.998.
    """

    words: int = 5
    similarity: float = 0.8
    bands: int = 12
    rows: int = 4


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle. A shorter text is one shingle; one without words has none."""
    words = texts.words()
    text, count = words.texts(), np.diff(words.first)
    windows = window_hashes(words.hashes, size)
    inside = np.flatnonzero(text[: len(windows)] == text[size - 1 :]) if len(windows) else np.zeros(0, np.int64)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = span_hashes(prefix_sums(words.hashes), words.first[short], words.first[short + 1])
    return np.concatenate([text[inside], short]), np.concatenate([windows[inside], whole])


def sketch(text: np.ndarray, hashes: np.ndarray, texts: int, registers: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle in each register of each text, and the number of distinct shingles.

    A shingle that occurs n times weighs 1 + ln n.
    """
    own = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, at, count = np.unique(own, return_index=True, return_counts=True)
    text, hashes, rate = text[at], hashes[at], 1 + np.log(count)
    distinct = np.bincount(text, minlength=texts)
    first = np.full(texts * registers, np.inf)
    holder = np.zeros(texts * registers, np.uint64)
    time, turn = np.zeros(len(text)), 0
    while len(text):
        draw = mix(hashes + np.uint64((2 * turn + 1) * 0xD1B54A32D192ED03 % 2**64))
        chance = ((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53
        time = time - np.log(chance) / rate
        cell = text * registers + (mix(draw + np.uint64(1)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, cell, time)
        won = first[cell] == time
        holder[cell[won]] = hashes[won]
        limit = first.reshape(texts, registers).max(axis=1)
        active = time < limit[text]
        text, hashes, rate, time, turn = text[active], hashes[active], rate[active], time[active], turn + 1
    return holder.reshape(texts, registers), distinct


def band_keys(holder: np.ndarray, bands: int) -> np.ndarray:
    """One bucket key per text and band."""
    texts, registers = holder.shape
    keys = np.zeros((texts, bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
    for i in range(registers // bands):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + holder.reshape(texts, bands, -1)[:, :, i])
    return keys.view(np.int64)


def _sketched(docs: DataFrame, key: str, text: str, how: NearCopies) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in text_slices(batch.column(3)):
                n = len(t)
                holder, distinct = sketch(*shingles(t, how.words), n, how.bands * how.rows)
                full = distinct > 0
                keys = pa.array(band_keys(holder[full], how.bands).reshape(-1))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(full * how.bands)]), pa.int32()), keys)
                kept = [batch.column(i).slice(t.row, n) for i in range(3)]
                yield pa.record_batch([*kept, pa.array(distinct), lists], ["key", "row_key", "node", "size", "buckets"])

    rows = docs.select(docs[key].alias("key"), row_key(docs, key, text), _node(docs, text), docs[text].alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, row_key long, node long, size long, buckets array<long>")


def _node(docs: DataFrame, text: str):
    """Names a text; all its copies share it."""
    return F.xxhash64(F.coalesce(docs[text], F.lit(""))).alias("node")


def _with_leaders(buckets: DataFrame, how: NearCopies) -> DataFrame:
    """Pairs of a text and the leader of one of its buckets, if their sizes allow a link.

    The text with the most copies leads, so the near copies of one text mostly share a leader
    over all their buckets.
    """
    first = F.struct("copies", F.xxhash64("node", "bucket").alias("chance"), "node", "size")
    leaders = buckets.groupBy("bucket").agg(F.max(first).alias("l")).select("bucket", F.col("l.node").alias("leader"), F.col("l.size").alias("leader_size"))
    fits = F.least("size", "leader_size") >= how.similarity * F.greatest("size", "leader_size")
    pairs = buckets.join(leaders, "bucket").where((F.col("node") != F.col("leader")) & fits)
    # Two leaders of one another make one pair.
    return pairs.select(F.least("node", "leader").alias("node"), F.greatest("node", "leader").alias("leader")).distinct()


def _slot_map(keys: DataFrame, slots: int = 1 << 26) -> np.ndarray:
    """A bitmap of fixed size (8 MB) of the slots that the hashes of ``row_key`` fall on."""
    slot = F.pmod(F.xxhash64("row_key"), F.lit(slots)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros((slots >> 15, 1 << 12), np.uint8)
    for part, bits in parts.collect():
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def _shingle_sets(docs: DataFrame, key: str, text: str, wanted: DataFrame, how: NearCopies) -> DataFrame:
    """The distinct shingles of the wanted texts as sorted 32-bit values.

    Most other texts are told by the bitmap where they are read, so they neither move nor are
    hashed. The few that share a slot with a wanted one do no harm.
    """
    slots = _slot_map(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            batch = batch.filter(pa.array((slots[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)))
            for t in text_slices(batch.column(2)):
                text, hashes = shingles(t, how.words)
                both = np.unique(text.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32))
                cuts = np.searchsorted(both, np.arange(len(t) + 1, dtype=np.uint64) << np.uint64(32))
                raw = both.astype(np.uint32).tobytes()
                sets = [raw[4 * a : 4 * b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
                yield pa.record_batch([batch.column(1).slice(t.row, len(t)), pa.array(sets, pa.binary())], ["node", "shingles"])

    slot = F.pmod(F.xxhash64(row_key(docs, key, text)), F.lit(len(slots) * 8)).alias("slot")
    return docs.select(slot, _node(docs, text), docs[text].alias("text")).mapInArrow(run, "node long, shingles binary").dropDuplicates(["node"])


def _links(pairs: DataFrame, sets: DataFrame, how: NearCopies) -> DataFrame:
    """The classes of the pairs whose shingle sets have the similarity of a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in zip(*batch.columns[2:], strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
                union = len(np.union1d(a, b))
                good.append(len(a) + len(b) - union >= how.similarity * union)
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    both = pairs.join(sets.withColumnRenamed("shingles", "one"), "node").join(sets.toDF("leader", "other"), "leader")
    return both.select("class", "leader_class", "one", "other").mapInArrow(run, "class long, leader_class long")


def _shingle_counts(sets: DataFrame, bits: int = 22) -> np.ndarray:
    """How many shingles fall on each of a fixed number of slots (8 MB), at least 1 and at most 65535."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32)
            slots, n = np.unique(values >> np.uint32(32 - bits), return_counts=True)
            yield pa.record_batch([pa.array(slots.astype(np.int32)), pa.array(n)], ["slot", "n"])

    found = sets.select("shingles").mapInArrow(run, "slot int, n long").groupBy("slot").agg(F.least(F.sum("n"), F.lit(65535)).cast("int").alias("n"))
    counts = np.ones(1 << bits, np.uint16)
    table = found.filter("n > 1").toArrow()
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    return counts


def _rarest(sets: DataFrame, how: NearCopies) -> DataFrame:
    """The shingles of each text of which a near copy has at least one, with their places in the order of rarity.

    Any order would do that is the same for all texts; rare ones first make few pairs.
    """
    counts = _shingle_counts(sets)
    shift = np.uint32(32 - (len(counts).bit_length() - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, places, sizes = [], [], []
            for raw in batch.column(2):
                values = np.frombuffer(raw.as_buffer(), np.uint32)
                n = counts[values >> shift]
                order = np.lexsort((values, n))[: int((1 - how.similarity) * len(values) + 1e-6) + 1]
                place = np.flatnonzero(n[order] > 1)
                found.append(values[order[place]])
                places.append(place)
                sizes.append(len(values))
            own = np.repeat(np.arange(len(found)), [len(f) for f in found])
            columns = [np.concatenate(found).astype(np.int64), np.concatenate(places), np.array(sizes)[own]] if found else [np.zeros(0, np.int64)] * 3
            texts = [batch.column(i).take(pa.array(own)) for i in range(2)]
            yield pa.record_batch([*texts, *map(pa.array, columns)], ["node", "class", "shingle", "place", "size"])

    return sets.select("node", "class", "shingles").mapInArrow(run, "node long, class long, shingle long, place long, size long")


def _remaining(placed: DataFrame, sets: DataFrame, how: NearCopies, block: int = 2000) -> DataFrame:
    """All pairs of different classes that can have the similarity of a link, among the texts of buckets with several classes.

    The texts of a common shingle meet in blocks, so that no task has all pairs of them.
    """
    # The leader of a bucket of two texts was compared with the other one.
    several = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("a"), F.max("class").alias("b"))
    texts = placed.join(several.filter("n > 2 and a < b").select("bucket"), "bucket").select("node", "class").distinct()
    path = scratch_path(placed.sparkSession, "rarest")
    _rarest(sets.join(texts, "node"), how).write.parquet(path)
    rarest = placed.sparkSession.read.parquet(path)

    blocks = rarest.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("shingle", F.ceil(F.col("n") / block).alias("blocks"))
    own, every = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    entries = rarest.join(blocks, "shingle")
    text = ["shingle", "node", "class", "place", "size"]
    a, b = entries.select(*text, own.alias("i"), every.alias("j")).alias("a"), entries.select(*text, every.alias("i"), own.alias("j")).alias("b")
    shared = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    enough = shared * (1 + how.similarity) >= how.similarity * (F.col("a.size") + F.col("b.size")) - 1e-6
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("shingle", "i", "j")]
    pairs = a.join(b, same[0] & same[1] & same[2] & (F.col("a.node") < F.col("b.node")) & (F.col("a.class") != F.col("b.class")) & enough)
    return pairs.select("a.node", F.col("b.node").alias("leader"), "a.class", F.col("b.class").alias("leader_class")).distinct()


def near_duplicates(docs: DataFrame, key: str, text: str, how: NearCopies = NearCopies()) -> DataFrame:
    """The class of near-duplicates that every document is in.

    Columns: ``key``; ``row_key``, which names the row; ``class_id``, the smallest key of the
    class; ``keep``, true for one document of each class, and for rows equal to it.

    Equal texts are one class, and NULL counts as the empty text. Other texts without words
    have no near copies. Texts shorter than a shingle are near copies if their words are equal.
    A class without any key has a NULL ``class_id``.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "sketches")
    _sketched(docs, key, text, how).write.parquet(path)
    rows = spark.read.parquet(path)

    nodes = rows.groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("row_key").alias("row_key"),
        F.first("size").alias("size"),
        F.first("buckets").alias("buckets"),
    )
    spread = nodes.select(F.explode("buckets").alias("bucket"), "node", "copies", "size", "row_key")
    shared = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    path = scratch_path(spark, "buckets")
    spread.join(shared, "bucket").write.parquet(path)
    buckets = spark.read.parquet(path)

    path = scratch_path(spark, "shingle_sets")
    _shingle_sets(docs, key, text, buckets.select("row_key"), how).write.parquet(path)
    sets = spark.read.parquet(path)

    def linked(pairs: DataFrame) -> DataFrame:
        path = scratch_path(spark, "links")
        _links(pairs, sets, how).write.parquet(path)
        return connected_components(spark.read.parquet(path))

    path = scratch_path(spark, "pairs")
    _with_leaders(buckets, how).write.parquet(path)
    compared = spark.read.parquet(path)
    led = linked(compared.select("*", F.col("node").alias("class"), F.col("leader").alias("leader_class")))

    placed = buckets.join(led, "node", "left").withColumn("class", F.coalesce("component", "node"))
    path = scratch_path(spark, "pairs")
    _remaining(placed, sets, how).join(compared, ["node", "leader"], "left_anti").write.parquet(path)
    joined = linked(spark.read.parquet(path))
    # A class that joins another takes its texts along; joined classes are themselves named by a text.
    new = joined.toDF("component", "whole")
    classes = led.join(new, "component", "left").select("node", F.coalesce("whole", "component").alias("component")).union(joined)

    placed = rows.join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    heads = placed.groupBy("class").agg(F.min("key").alias("class_id"), F.min_by("row_key", F.struct(F.col("key").isNull(), "key", "row_key")).alias("head"))
    return placed.join(heads, "class").select(F.col("key").alias(key), "row_key", "class_id", (F.col("row_key") == F.col("head")).alias("keep"))
