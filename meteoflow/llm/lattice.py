"""Score documents by the marginal likelihood of their words under a unigram piece model.

Every way to cut a word into pieces of an existing vocabulary counts, weighted
by the product of its pieces' probabilities. A forward recursion in log space
over the bytes of a word adds them all up. The vocabulary's own scores give the
first weights; passes of expectation over the words of all training documents
turn them into the pieces' expected shares of the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.chunks import in_chunks, number_of_chunks, received, summed, total_counts
from meteoflow.llm.pieces import spread
from meteoflow.llm.textscan import Words, fold_case, powers, prefix_sums, text_slices, value_of
from meteoflow.session import scratch_path

_FILTER_BITS = 19
_BLOCK_BYTES = 1 << 16
_WORDS_AT_ONCE = 500_000
_BATCH_WORDS, _BATCH_BYTES = 10_000, 1 << 20
_LEAST_SHARE = 1e-3
LOG10 = float(np.log(10))


def vocabulary_weights(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces in lower case and their first log weights, from a ``sentencepiece`` model file.

    A merge vocabulary scores a piece with minus its rank, which becomes a weight of
    1 / (rank + 2). The word mark is a blank; single bytes are pieces, so any text has a path.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.fspath(path))
    weights: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            continue
        text = model.id_to_piece(i)
        piece = bytes([int(text[1:-1], 16)]) if model.is_byte(i) else text.replace("▁", " ").encode()
        if b" " not in piece[1:] and piece == piece.lower():
            weights[piece] = weights.get(piece, 0.0) + 1 / (2 - model.get_score(i))
    for byte in range(256):
        weights.setdefault(bytes([byte]), 1 / (2 + len(weights)))
    pieces = sorted(weights)
    share = np.array([weights[p] for p in pieces])
    return pieces, np.log(share / share.sum())


class PieceLattice:
    """All segmentations of words into pieces with log weights."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray) -> None:
        lengths = np.array([len(p) for p in pieces])
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum(lengths)
        _, down = powers(len(data) + 1)
        sums = prefix_sums(value_of(data))
        keys = (sums[ends] - sums[ends - lengths]) * down[ends - lengths]
        order = np.argsort(keys)
        self.keys, self.ids, self.weights = keys[order], order, weights
        self.lengths = np.unique(lengths).tolist()
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self._slot(keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _FILTER_BITS)

    def _edges(self, data: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start byte, end byte and piece of every piece inside a word; ``until`` is the end of each byte's word."""
        sums = prefix_sums(value_of(data))
        _, down = powers(len(data))
        starts, ends, ids = [], [], []
        for length in self.lengths:
            if length > len(data):
                break
            keys = (sums[length:] - sums[:-length]) * down[: len(data) - length + 1]
            at = np.flatnonzero(self.maybe[self._slot(keys)])
            at = at[at + length <= until[at]]
            found = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
            same = self.keys[found] == keys[at]
            starts.append(at[same])
            ends.append(at[same] + length)
            ids.append(self.ids[found[same]])
        return np.concatenate(starts), np.concatenate(ends), np.concatenate(ids)

    @staticmethod
    def _recursion(source: np.ndarray, target: np.ndarray, step: np.ndarray, weight: np.ndarray, log: np.ndarray) -> None:
        """Fill ``log`` at every target with the log sum over its edges; ``step`` orders the targets."""
        order = np.argsort(step * (len(log) + 1) + target)
        source, target, step, weight = source[order], target[order], step[order], weight[order]
        bounds = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            heads = np.flatnonzero(np.diff(target[a:b], prepend=-1))
            log[target[a:b][heads]] = np.logaddexp.reduceat(log[source[a:b]] + weight[a:b], heads)

    def _run(self, data: np.ndarray, length: np.ndarray, counts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        # A node stands before each byte, and one after each word: word w has its nodes from first[w] + w on.
        ends = np.cumsum(length)
        word = np.repeat(np.arange(len(length)), length)
        start, end, ids = self._edges(data, ends[word])
        owner = word[start]
        begin, finish = ends - length + np.arange(len(length)), ends + np.arange(len(length))
        source, target, weight = start + owner, end + owner, self.weights[ids]
        forward = np.full(len(data) + len(length), -np.inf)
        forward[begin] = 0
        self._recursion(source, target, target - begin[owner], weight, forward)
        total = forward[finish]
        if counts is None:
            return total, np.zeros(0)
        backward = np.full(len(forward), -np.inf)
        backward[finish] = 0
        self._recursion(target, source, finish[owner] - source, weight, backward)
        share = np.exp(forward[source] + weight + backward[target] - total[owner]) * counts[owner]
        return total, np.bincount(ids, weights=share, minlength=len(self.weights))

    def _blocks(self, length: np.ndarray) -> Iterator[slice]:
        ends = np.cumsum(length)
        at = 0
        while at < len(length):
            before = int(ends[at] - length[at])
            stop = max(at + 1, int(np.searchsorted(ends, before + _BLOCK_BYTES, "right")))
            yield slice(at, stop)
            at = stop

    def likelihood(self, data: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Natural log of each word's marginal probability; words are given joined."""
        return self._each(data, length, None)[0]

    def expected(self, data: np.ndarray, length: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur so often."""
        return self._each(data, length, counts)[1]

    def _each(self, data, length, counts) -> tuple[np.ndarray, np.ndarray]:
        ends, totals, expected = np.cumsum(length), [np.zeros(0)], np.zeros(len(self.weights))
        for s in self._blocks(length):
            part = data[ends[s.start] - length[s.start] : ends[s.stop - 1]]
            total, share = self._run(part, length[s], None if counts is None else counts[s])
            totals.append(total)
            if counts is not None:
                expected += share
        return np.concatenate(totals), expected


def marked_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words joined, each with a blank before it, and their lengths with it."""
    length = end - start + 1
    out = np.full(int(length.sum()), 0x20, np.uint8)
    heads = np.cumsum(length) - length
    out[spread(heads + 1, length - 1)] = data[spread(start, length - 1)]
    return out, length


class WordCounts:
    """Distinct words with their counts and spelling, gathered from many texts."""

    def __init__(self) -> None:
        self.keys, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.spelled: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.uint8), np.zeros(0, np.int64))]

    def add(self, lower: np.ndarray, words: Words) -> None:
        keys, at, counts = np.unique(words.hashes, return_index=True, return_counts=True)
        place = np.searchsorted(self.keys, keys)
        old = np.append(self.keys, np.uint64(0))[place] == keys if len(self.keys) else np.zeros(len(keys), bool)
        self.counts[self.number[place[old]]] += counts[old]
        new = ~old
        self.spelled.append(marked_words(lower, words.start[at[new]], words.end[at[new]]))
        self.number = np.insert(self.number, place[new], len(self.counts) + np.arange(new.sum()))
        self.keys = np.insert(self.keys, place[new], keys[new])
        self.counts = np.append(self.counts, counts[new])

    def batches(self) -> Iterator[pa.RecordBatch]:
        """The words with the blank before them, and their counts."""
        data, length = (np.concatenate(x) for x in zip(*self.spelled, strict=True))
        ends, raw = np.cumsum(length), data.tobytes()
        cuts = np.flatnonzero(np.diff(np.arange(len(ends)) // _BATCH_WORDS + ends // _BATCH_BYTES, prepend=-1)).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(ends)], strict=False):
            words = [raw[e - n : e] for e, n in zip(ends[a:b].tolist(), length[a:b].tolist(), strict=True)]
            yield pa.record_batch([pa.array(words, pa.binary()), pa.array(self.counts[a:b])], ["word", "n"])


def distinct_words(docs: DataFrame, text: str) -> DataFrame:
    """All distinct words in lower case, each after a blank, with their counts; NULL counts the documents.

    Tasks first count their own words, so a frequent word is one row per task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, ends = WordCounts(), 0
        for batch in batches:
            for t in text_slices(batch.column(0)):
                lower = fold_case(t.data)
                ends += len(t)
                found.add(lower, t.words(lower))
                if len(found.keys) > _WORDS_AT_ONCE:
                    yield from found.batches()
                    found = WordCounts()
        yield from found.batches()
        yield pa.record_batch([pa.array([None], pa.binary()), pa.array([ends])], ["word", "n"])

    return docs.select(docs[text]).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def expected_pieces(words: DataFrame, pieces: list[bytes], weights: np.ndarray) -> np.ndarray:
    """How often each piece is expected in all words; one number per piece reaches Spark's driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, share = PieceLattice(pieces, weights), np.zeros(len(pieces))
        for batch in batches:
            length = pa.compute.binary_length(batch.column(0)).to_numpy(zero_copy_only=False).astype(np.int64)
            data = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8)
            share += lattice.expected(data, length, batch.column(1).to_numpy(zero_copy_only=False))
        used = np.flatnonzero(share)
        yield pa.record_batch([pa.array(used), pa.array(share[used])], ["piece", "share"])

    share = np.zeros(len(pieces))
    for piece, value in words.mapInArrow(run, "piece long, share double").groupBy("piece").agg(F.sum("share")).collect():
        share[piece] = value
    return share


def train_pieces(docs: DataFrame, text: str, vocabulary: str, passes: int = 6) -> tuple[list[bytes], np.ndarray]:
    """Pieces with their log probabilities, from passes of expectation over the words of all documents.

    The last probability is that of a document's end. Pieces that are hardly expected
    anywhere are left out, but for single bytes.
    """
    pieces, weights = vocabulary_weights(vocabulary)
    path = scratch_path(docs.sparkSession, "distinct_words")
    distinct_words(docs, text).write.parquet(path)
    counted = docs.sparkSession.read.schema("word binary, n long").parquet(path)
    ends = counted.where("word IS NULL").agg(F.sum("n")).first()[0] or 0
    words = counted.where("word IS NOT NULL")
    for _ in range(passes):
        share = expected_pieces(words, pieces, weights)
        seen = np.array([n > _LEAST_SHARE or len(p) == 1 for n, p in zip(share, pieces, strict=True)])
        pieces = [p for p, s in zip(pieces, seen, strict=True) if s]
        parts = np.append(share[seen], ends) + 0.01
        weights = np.log(parts / parts.sum())
        end, weights = weights[-1], weights[:-1]
    return pieces, np.append(weights, end)


def score_documents(docs: DataFrame, text: str, learn: str, vocabulary: str, passes: int = 6) -> DataFrame:
    """Score every text under the piece model, beside a smoothed word unigram model.

    A text's score is the likelihood of all segmentations of its words, and of its end.
    ``learn`` names a boolean column: both models learn from the rows where it is true. Tokens
    are the words in lower case (A-Z) and one end. Columns: ``row``, a struct of the other
    columns of ``docs`` (c0, c1, ...); ``n_tokens``; ``n_known``, tokens seen in training;
    ``train_tokens``; ``base_score`` and ``score``, log10 probabilities of the text.

    NULL texts count as empty: they have only the end. Repeated rows are learnt from and scored
    each. Without any row to learn from, pieces are equally likely and no token is known.
    """
    spark = docs.sparkSession
    pieces, weights = train_pieces(docs.filter(docs[learn]), text, vocabulary, passes)
    count = number_of_chunks(docs, text)
    names = [c for c in docs.columns if c != text]
    chunks = in_chunks(docs, text, count)
    learning = f"c{names.index(learn)}"

    def learns(table: pa.Table) -> np.ndarray:
        flags = pa.compute.struct_field(table["row"].combine_chunks(), learning)
        return pa.compute.fill_null(flags, False).to_numpy(zero_copy_only=False)

    def words_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flags, keys, counts = learns(table), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for t in text_slices(table["text"]):
            words = t.words(fold_case(t.data))
            own, number = summed(words.hashes, flags[t.row + words.texts()].astype(np.int64))
            keys.append(own)
            counts.append(number)
        return np.concatenate(keys), np.concatenate(counts)

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        lattice = PieceLattice(pieces, weights[:-1])
        known, totals = received(found)
        scored, likelihoods = np.zeros(0, np.uint64), np.zeros(0)
        columns: list[list[np.ndarray]] = [[np.zeros(0)] for _ in range(4)]
        for t in text_slices(table["text"]):
            lower = fold_case(t.data)
            words = t.words(lower)
            keys, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            place = np.searchsorted(scored, keys)
            old = np.append(scored, np.uint64(0))[place] == keys if len(scored) else np.zeros(len(keys), bool)
            value = np.append(likelihoods, 0.0)[place]
            new = at[~old]
            value[~old] = lattice.likelihood(*marked_words(lower, words.start[new], words.end[new]))
            scored, likelihoods = np.insert(scored, place[~old], keys[~old]), np.insert(likelihoods, place[~old], value[~old])
            seen = np.zeros(len(keys))
            if len(known):
                spot = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                seen = np.where(known[spot] == keys, totals[spot], 0)
            text_of, n = words.texts(), len(t)
            columns[0].append(np.diff(words.first))
            columns[1].append(np.bincount(text_of, weights=(seen > 0)[which], minlength=n))
            columns[2].append(np.bincount(text_of, weights=np.log10(seen + 0.1)[which], minlength=n))
            columns[3].append(np.bincount(text_of, weights=value[which], minlength=n) / LOG10)
        n_words, n_known, logs, scores = (np.concatenate(c) for c in columns)
        types = np.zeros(len(table), np.int64)
        types[:1] = sum(found["first"].to_pylist())
        out = [learns(table), n_words.astype(np.int64), n_known.astype(np.int64), logs, scores, types]
        return pa.table([table["row"], *map(pa.array, out)], ["row", "learn", "n_words", "n_known", "logs", "score", "types"])

    counted = total_counts(chunks, words_of, count)
    row = chunks.schema["row"].dataType.simpleString()
    path = scratch_path(spark, "word_scores")
    chunks.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(
        score, f"row {row}, learn boolean, n_words long, n_known long, logs double, score double, types long"
    ).write.parquet(path)
    scored = spark.read.parquet(path)

    ends = F.coalesce(F.sum(F.col("learn").cast("long")), F.lit(0))
    whole = scored.agg(
        ends.alias("ends"),
        (F.coalesce(F.sum(F.when(F.col("learn"), F.col("n_words"))), F.lit(0)) + ends).alias("train_tokens"),
        (F.coalesce(F.sum("types"), F.lit(0)) + (ends > 0).cast("long")).alias("types"),
    )
    tokens = F.col("n_words") + 1
    base = F.col("logs") + F.log10(F.col("ends") + 0.1) - tokens * F.log10(F.col("train_tokens") + 0.1 * (F.col("types") + 1))
    # The other side is a single row.
    return scored.drop("types").crossJoin(F.broadcast(whole)).select(
        "row",
        tokens.alias("n_tokens"),
        (F.col("n_known") + (F.col("ends") > 0).cast("long")).alias("n_known"),
        "train_tokens",
        base.alias("base_score"),
        (F.col("score") + float(weights[-1]) / LOG10).alias("score"),
    )
