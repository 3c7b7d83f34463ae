"""Remove passages that repeat anywhere in a corpus, found by difference-cover anchors.

A window is a run of consecutive words. To find windows whose words also start
elsewhere, hashing every window would move one entry per word. Instead, short
anchors are hashed only where a word's number, modulo a period, is in a
difference cover. Such a cover has every difference between two of its members,
so two equal windows always have an anchor at the same place in both. Only
anchors that occur twice are extended to the whole windows around them, whose
own hashes then decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meteoflow.llm.chunks import among, in_chunks, number_of_chunks, received, total_counts
from meteoflow.llm.textscan import Texts, Words, text_slices, window_hashes

# Perfect difference covers by period: every difference modulo the period occurs once.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def cover_for(window: int) -> tuple[int, int]:
    """The longest period that leaves anchors of two fifths of a window, and the anchors' length."""
    period = max(p for p in COVERS if window - p + 1 >= max(1, 2 * window // 5))
    return period, window - period + 1


def _starts(words: Words, size: int, period: int = 1) -> np.ndarray:
    """First words of the runs of ``size`` that lie in one text, at the places of the period's cover."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    text = words.texts()
    inside = text[:n] == text[size - 1 :]
    if period > 1:
        inside &= np.isin((np.arange(n) - words.first[text[:n]]) % period, COVERS[period])
    return np.flatnonzero(inside)


def anchor_keys(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchors start, and their hashes."""
    period, size = cover_for(window)
    at = _starts(words, size, period)
    return at, window_hashes(words.hashes, size)[at]


def windows_near(words: Words, window: int, repeated: np.ndarray) -> np.ndarray:
    """First words of the windows that hold one of the repeated anchors."""
    period, _ = cover_for(window)
    at, keys = anchor_keys(words, window)
    marks = np.zeros(len(words.hashes) + 1, np.int64)
    marks[at[among(keys, repeated)] + 1] = 1
    marks = np.cumsum(marks)
    starts = _starts(words, window)
    return starts[marks[starts + period] > marks[starts]]


def _cut(texts: Texts, words: Words, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that stay, and where each text then begins. White space goes with the word before it."""
    step = np.zeros(len(texts.data) + 1, np.int8)
    text = words.texts()
    until = np.append(words.start[1:], len(texts.data))
    until = np.minimum(until, texts.offsets[text + 1])
    step[words.start[gone]] += 1
    np.subtract.at(step, until[gone], 1)
    keep = np.cumsum(step[:-1], dtype=np.int8) == 0
    return texts.data[keep], np.concatenate([[0], np.cumsum(keep)])[texts.offsets]


def remove_repeats(docs: DataFrame, text: str, window: int = 35) -> DataFrame:
    """Remove every word covered by a ``window`` of words that also starts anywhere else.

    "Anywhere" is any other place of any document, the same one included; all copies of a
    passage go, and windows are judged on the input. Columns: ``row``, a struct of the other
    columns of ``docs`` in their order (c0, c1, ...); ``text``, what is left, with its white
    space; ``n_words`` and ``n_removed``.

    NULL texts stay NULL and have no words. Texts shorter than a window lose nothing. Repeated
    rows are documents of their own, so they lose all that is in a window.
    """
    count = number_of_chunks(docs, text)
    chunks = in_chunks(docs, text, count)
    least = 2

    def anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = [anchor_keys(t.words(), window)[1] for t in text_slices(table["text"])]
        keys = np.concatenate(found)
        return keys, np.ones(len(keys), np.int64)

    def windows(table: pa.Table, repeated: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for t in text_slices(table["text"]):
            words = t.words()
            found.append(window_hashes(words.hashes, window)[windows_near(words, window, repeated)])
        keys = np.concatenate(found)
        return keys, np.ones(len(keys), np.int64)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        repeated, _ = received(found)
        texts, n_words, n_removed = [], [], []
        for t in text_slices(table["text"]):
            words = t.words()
            starts = _starts(words, window)
            starts = starts[among(window_hashes(words.hashes, window)[starts], repeated)]
            step = np.zeros(len(words.hashes) + 1, np.int64)
            step[starts] += 1
            step[starts + window] -= 1
            gone = np.cumsum(step[:-1]) > 0
            data, offsets = _cut(t, words, gone)
            raw = data.tobytes()
            texts += [raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            n_words.append(np.diff(words.first))
            n_removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first]))
        kept = pa.array(texts, pa.binary()).cast(pa.string())
        kept = pa.compute.if_else(table["text"].combine_chunks().is_null(), None, kept)
        counts = [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (n_words, n_removed)]
        return pa.table([table["row"], kept, *counts], ["row", "text", "n_words", "n_removed"])

    shared = total_counts(chunks, anchors, count, least)
    repeats = total_counts(chunks, windows, count, least, also=shared)
    row = chunks.schema["row"].dataType.simpleString()
    return chunks.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(cut, f"row {row}, text string, n_words long, n_removed long")
