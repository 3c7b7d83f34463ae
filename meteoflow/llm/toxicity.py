"""Score texts for toxicity, reading obfuscated words through a noisy channel.

A writer may hide a word by other characters, by blanks or points between its
letters, or by repeated letters. Each such fragment is a lattice of letters
that may have been meant, and a Viterbi search finds the likeliest reading
under a character trigram model of the corpus. Every word that can be read in more
than one way is decoded, each spelling once. Neighbouring words are decoded together if
their letters make one of the words that count.

The words read, and their beginnings, are looked up in weights learnt from
labelled documents; the strongest ones of a text give its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.linefreq import measure
from meteoflow.llm.pieces import spread
from meteoflow.llm.rows import other_columns
from meteoflow.llm.textscan import Texts, Words, fold_case, mix, powers, span_hashes, text_slices

# Letters that a character may stand for.
MEANT = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t"}
BETWEEN = " .-_*/~"
_CLASSES = 28  # word boundary, a-z, any other letter
_PREFIXES = (4, 5, 6)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LEET = np.zeros(256, bool)
_LEET[[ord(c) for c in MEANT]] = True
_GAP = np.zeros(256, bool)
_GAP[[ord(c) for c in BETWEEN if c != " "]] = True
_CLASS = np.zeros(256, np.int64)
_CLASS[0x61:0x7B] = np.arange(1, 27)
_CLASS[0x80:] = 27


@dataclass(frozen=True)
class Learning:
    """``sample`` bounds the labelled documents learnt from, for each label; ``features`` the weights
    kept. A feature is in at least ``support`` toxic documents that aren't copies of each other."""

    sample: int = 6000
    features: int = 20_000
    support: int = 5


class Channel:
    """Reads fragments of text under a character trigram model."""

    def __init__(self, trigrams: np.ndarray) -> None:
        self.trigrams = trigrams
        counts = trigrams.reshape(_CLASSES, _CLASSES, _CLASSES) + 0.1
        counts[0, 0] = counts[:, 0].sum(axis=0)
        self.log = np.log(counts / counts.sum(axis=2, keepdims=True)).tolist()
        self.read = lru_cache(maxsize=50_000)(self._read)

    def __reduce__(self) -> tuple:
        return Channel, (self.trigrams,)

    @staticmethod
    def _options(char: str, run: int) -> list[tuple[str, float]]:
        """What a run of one character may have been, with its log weight."""
        if char in MEANT:
            # Two look-alikes in a row are two letters; more of them may be one, drawn out.
            return [(m * n, -9.0 if n < run == 2 else -2.0) for m in MEANT[char] for n in range(1, min(run, 2) + 1)] + [(" ", -12.0)]
        if char in BETWEEN or not char.isalpha():
            return [("", -0.5), (" ", 0.0)]
        return [(char, -3.0 if run == 2 else 0.0)] + ([(char * 2, 0.0)] if run > 1 else [])

    def _read(self, fragment: str) -> str:
        paths = {(0, 0): (0.0, "")}
        at = 0
        while at < len(fragment):
            end = at + 1
            while end < len(fragment) and fragment[end] == fragment[at]:
                end += 1
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (weight, text) in paths.items():
                for letters, cost in self._options(fragment[at], end - at):
                    x, y, total = a, b, weight + cost
                    for letter in letters:
                        z = 0 if letter == " " else ord(letter) - 96 if "a" <= letter <= "z" else 27
                        if z or y:
                            total += self.log[x][y][z]
                            x, y = y, z
                    if (x, y) not in after or after[x, y][0] < total:
                        after[x, y] = total, text + letters
            paths, at = after, end
        return max((w + (self.log[a][b][0] if b else 0.0), t) for (a, b), (w, t) in paths.items())[1]


def spelled_out(texts: Texts, lower: np.ndarray, words: Words) -> Iterator[tuple[int, str]]:
    """Text number and content of each run of three or more words of one letter."""
    text = words.texts()
    if not len(text):
        return
    single = (words.end - words.start == 1) & (_LETTER | _LEET)[lower[words.start]]
    heads = np.flatnonzero((np.diff(single.astype(np.int8), prepend=0) != 0) | (np.diff(text, prepend=-1) != 0))
    runs = np.append(heads[1:], len(text)) - heads
    for at, run in zip(heads.tolist(), runs.tolist(), strict=True):
        if single[at] and run > 2:
            yield int(text[at]), " ".join(chr(b) for b in lower[words.start[at : at + run]])


def ambiguous(lower: np.ndarray, words: Words) -> np.ndarray:
    """Indexes of the words that can be read in more than one way.

    These have a letter, and also a character that can stand for one, a letter that is written
    twice, or a sign between two letters. Signs that close a sentence stand for nothing.
    """
    padded = np.concatenate([lower, np.zeros(3, np.uint8)])
    n = len(lower)
    now, one, two = (padded[i : i + n] for i in range(3))
    before = np.concatenate([[0], lower[:-1]]).astype(np.uint8) if n else lower
    letter = _LETTER[now]
    closes = ((now == ord("!")) | (now == ord("|"))) & ((one <= 0x20) | (one == now))
    twice = (now == one) & letter & (now < 0x80)
    parted = _GAP[now] & _GAP[two] & _LETTER[one] & _LETTER[before]
    seen = np.concatenate([[0], np.cumsum((_LEET[now] & ~closes) | twice | parted)])
    letters = np.concatenate([[0], np.cumsum(letter)])
    return np.flatnonzero((seen[words.end] > seen[words.start]) & (letters[words.end] > letters[words.start]))


def split_words(words: Words, wanted: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of two or three neighbouring words whose letters together are a wanted word, by its hash."""
    text, up, down = words.texts(), *powers(len(words.sums))
    length = words.end - words.start
    own = (words.sums[words.end] - words.sums[words.start]) * down[words.start]
    joined, size = own, length
    for more in (1, 2):
        n = len(text) - more
        if n <= 0:
            return
        joined = joined[:n] + up[size[:n]] * own[more:]
        size = size[:n] + length[more:]
        found = np.isin(mix(joined + size.astype(np.uint64)), wanted) & (text[:n] == text[more:])
        yield from ((at, at + more) for at in np.flatnonzero(found).tolist())


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of letters, and of each the hashes of the whole word and of its beginnings."""
    plain = np.where(_LETTER[data], data, 0x20).astype(np.uint8)
    words = Texts(0, plain, offsets).words()
    columns = [words.hashes ^ np.uint64(1)]
    for size in _PREFIXES:
        columns.append(span_hashes(words.sums, words.start, np.minimum(words.end, words.start + size)))
    return words, np.stack(columns, axis=1)


def read_words(texts: Texts, channel: Channel, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and features of the words as written, and of those that are read as something else.

    ``wanted`` are features of words that may be split into several.
    """
    lower = fold_case(texts.data)
    written, features = _features(lower, texts.offsets)
    words = texts.words(lower)
    odd = ambiguous(lower, words)
    _, first, reading = np.unique(words.hashes[odd], return_index=True, return_inverse=True)
    spelled = [lower[words.start[i] : words.end[i]].tobytes().decode("utf-8", "replace") for i in odd[first].tolist()]
    if wanted is not None and len(wanted):
        text = written.texts()
        split = [(int(text[a]), lower[written.start[a] : written.end[b]]) for a, b in split_words(written, wanted ^ np.uint64(1))]
    else:
        split = []
    runs = [*spelled_out(texts, lower, words), *((i, raw.tobytes().decode("utf-8", "replace")) for i, raw in split)]
    owner = np.concatenate([words.texts()[odd], np.array([i for i, _ in runs], np.int64)])
    reading = np.concatenate([reading, len(spelled) + np.arange(len(runs))])
    spelled += [fragment for _, fragment in runs]
    if not spelled:
        return written.texts(), features

    read = [channel.read(fragment) for fragment in spelled]
    # What reads as it is written has its features already.
    raw = [(text if text != fragment else "").encode() + b" " for text, fragment in zip(read, spelled, strict=True)]
    new, more = _features(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    count = np.diff(new.first)[reading]
    return np.concatenate([written.texts(), np.repeat(owner, count)]), np.concatenate([features, more[spread(new.first[reading], count)]])


def character_trigrams(docs: DataFrame, text: str) -> np.ndarray:
    """Counts of character triples over all documents: at most 28 cubed numbers reach Spark's driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CLASSES**3, np.int64)
        for batch in batches:
            for t in text_slices(batch.column(0)):
                c = _CLASS[fold_case(t.data)]
                c = c[np.flatnonzero((c > 0) | (np.diff(c, prepend=-1) != 0))]
                counts += np.bincount((c[:-2] * _CLASSES + c[1:-1]) * _CLASSES + c[2:], minlength=_CLASSES**3)
        some = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(some), pa.array(counts[some])], ["triple", "n"])

    out = np.zeros(_CLASSES**3)
    for triple, n in docs.select(docs[text]).mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n")).collect():
        out[triple] = n
    return out


class ToxicWords:
    """Weights of features, and how a text's strongest words make its score."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray, curve: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.weights, self.curve = keys[order], weights[order], curve

    def evidence(self, owner: np.ndarray, features: np.ndarray, texts: int) -> np.ndarray:
        """Of each text: 1, its strongest word's weight, and the log of the sum of all weights."""
        out = np.zeros((texts, 3))
        out[:, 0] = 1
        if len(self.keys) and len(features):
            at = np.minimum(np.searchsorted(self.keys, features), len(self.keys) - 1)
            best = np.where(self.keys[at] == features, self.weights[at], 0).max(axis=1)
            some = np.flatnonzero(best)
            np.maximum.at(out[:, 1], owner[some], best[some])
            out[:, 2] = np.log1p(np.bincount(owner[some], weights=best[some], minlength=texts))
        return out

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.curve, -30, 30)))


def _curve(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty."""
    curve = np.zeros(evidence.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(evidence @ curve, -30, 30)))
        slope = evidence.T @ (toxic - p) - 0.1 * curve
        bend = (evidence * (p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(len(curve))
        curve = curve + np.linalg.solve(bend, slope)
    return curve


def learn_toxic_words(
    docs: DataFrame, labels: DataFrame, key: str, text: str, toxic: str, channel: Channel, how: Learning = Learning()
) -> ToxicWords:
    """Learn from documents and ``labels``, rows (key, 0 or 1).

    The labelled documents are a bounded sample by the hash of their key. One half gives the
    weights, the other the curve from evidence to score. Copies of a document count once.
    """
    known = labels.select(labels[key].alias("k"), labels[toxic].alias("toxic")).filter("k is not null and toxic is not null")
    order = F.xxhash64("k")
    # At most two samples of ids: small enough to send to every task, so that no text moves.
    chosen = known.filter("toxic = 1").orderBy(order).limit(how.sample).union(known.filter("toxic = 0").orderBy(order).limit(how.sample))
    fit = F.pmod(F.xxhash64("k", F.lit(1)), F.lit(2)) == 0
    texts = docs.select(docs[key].alias("k"), docs[text].alias("text"))
    sample = texts.join(F.broadcast(chosen), "k").select(fit.alias("fit"), "toxic", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False)
            for t in text_slices(batch.column(2)):
                _, least, _ = measure(t)
                sketch = least.min(axis=1).view(np.int64)
                owner, features = read_words(t, channel)
                own, flat = np.repeat(owner, features.shape[1]), features.reshape(-1).view(np.int64)
                columns = [flat, label[t.row + own].astype(np.int64), sketch[own]]
                yield pa.record_batch([pa.array(c) for c in columns], ["feature", "toxic", "sketch"])

    counted = sample.filter("fit").select("fit", "toxic", "text").mapInArrow(count, "feature long, toxic long, sketch long")
    size = dict(sample.filter("fit").groupBy("toxic").count().collect())
    by_feature = (
        counted.distinct()
        .groupBy("feature")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .filter(F.col("bad") >= how.support)
        .withColumn("weight", F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5) * (size.get(0, 0) + 1) / (size.get(1, 0) + 1)))
        .filter("weight > 2")
        .orderBy(F.desc(F.col("bad") * F.col("weight")), "feature")
        .limit(how.features)
    )
    kept = by_feature.select("feature", "weight").collect()
    words = ToxicWords(np.array([r[0] for r in kept], np.int64).view(np.uint64), np.array([r[1] for r in kept], float), np.zeros(3))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in text_slices(batch.column(2)):
                evidence = words.evidence(*read_words(t, channel, words.keys), len(t))
                yield pa.record_batch([batch.column(1).slice(t.row, len(t)).cast(pa.int64()), *map(pa.array, evidence.T.copy())], ["toxic", "a", "b", "c"])

    rows = np.array(sample.filter("not fit").mapInArrow(weigh, "toxic long, a double, b double, c double").collect(), float).reshape(-1, 4)
    words.curve = _curve(rows[:, 1:], rows[:, 0]) if len(rows) else np.array([-1.0, 0, 0])
    return words


def score_toxicity(docs: DataFrame, text: str, words: ToxicWords, channel: Channel) -> DataFrame:
    """Score every whole text from 0 to 1.

    Columns: ``row``, a struct of the other columns of ``docs`` in their order (c0, c1, ...);
    ``text``; and ``toxicity``. NULL and empty texts have no evidence and get the lowest score. Repeated
    rows are scored each.
    """
    rows = docs.select(other_columns(docs, text), docs[text].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in text_slices(batch.column(1)):
                scores = words.score(words.evidence(*read_words(t, channel, words.keys), len(t)))
                yield pa.record_batch([*batch.slice(t.row, len(t)).columns, pa.array(scores)], ["row", "text", "toxicity"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string, toxicity double")
