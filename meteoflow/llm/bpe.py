"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The symbols of many pieces lie in one flat array. Each round looks up the rank
of every adjacent pair by binary search over the sorted pair keys, finds the
lowest rank in each piece, and merges all its occurrences there, left to right.
A piece that has no known pair left is done. Equal to merging one pair at a
time: a merged symbol only takes part in merges of higher rank.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.pieces import PieceEncoder, in_order, join_pieces, lone_pieces, spread
from meteoflow.llm.textscan import Texts, text_slices

_NONE = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    moved = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(moved)) for b in range(256)]


class MergeTable:
    """Vocabulary and merge rules of a byte-level ``tokenizers`` file, as sorted arrays."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            whole = json.load(file)
        vocab = whole["model"]["vocab"]
        letters = byte_characters()
        self.byte_ids = np.array([vocab[c] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in whole["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.specials = {t["content"]: t["id"] for t in whole["added_tokens"]}
        spelled = {i: t for t, i in vocab.items()} | {i: t for t, i in self.specials.items()}
        to_byte = {c: b for b, c in enumerate(letters)}
        self.spelled = [bytes(to_byte[c] for c in spelled[i]) if i in spelled else b"" for i in range(max(spelled) + 1)]
        self.spelled_length = np.array([len(x) for x in self.spelled], np.int64)
        self.spelled_start = np.cumsum(self.spelled_length) - self.spelled_length
        self.spelled_bytes = np.frombuffer(b"".join(self.spelled), np.uint8)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def merge(self, symbols: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all pieces; ``length`` gives the symbols of each, before and after."""
        piece = np.repeat(np.arange(len(length)), length)
        rank = np.full(len(symbols), _NONE)
        inner = np.flatnonzero(piece[:-1] == piece[1:])
        rank[inner] = self._pair_ranks(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            heads = np.flatnonzero(np.diff(piece, prepend=-1))
            size = np.diff(heads, append=len(piece))
            lowest = np.repeat(np.minimum.reduceat(rank, heads), size)
            open_ = lowest != _NONE
            if not open_.all():
                done.append((piece[~open_], symbols[~open_]))
                piece, symbols, rank, lowest = piece[open_], symbols[open_], rank[open_], lowest[open_]
                if not len(symbols):
                    break
            at = self._apart(np.flatnonzero(rank == lowest))
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            piece, symbols, rank = piece[keep], symbols[keep], rank[keep]
            at = place[at]
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = _NONE
            changed = changed[changed + 1 < len(piece)]
            changed = changed[piece[changed] == piece[changed + 1]]
            rank[changed] = self._pair_ranks(symbols[changed], symbols[changed + 1])
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(length), np.int64)
        pieces, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(pieces, kind="stable")
        return ids[order], np.bincount(pieces, minlength=len(length))

    @staticmethod
    def _apart(at: np.ndarray) -> np.ndarray:
        """Of places that follow each other directly, as in ``aaaa``, every second one."""
        fresh = np.diff(at, prepend=-2) != 1
        run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
        return at[(np.arange(len(at)) - run) % 2 == 0]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids spell, special tokens included."""
        return self.spelled_bytes[spread(self.spelled_start[ids], self.spelled_length[ids])].tobytes()


class BytePairCodec:
    """Encode texts to ids and back, as the ``tokenizers`` library does with the same file."""

    def __init__(self, path: str) -> None:
        import regex

        self.table = MergeTable(path)
        self._split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
        self._special = regex.compile("|".join(map(regex.escape, self.table.specials)) or r"(?!)")
        self._encoder = PieceEncoder(self._encode_pieces, True, tuple(self.table.specials))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        return self._encoder.encode(texts)

    def _split_pieces(self, text: str) -> Iterator[bytes | int]:
        place = 0
        for found in self._special.finditer(text):
            yield from (x.encode() for x in self._split.findall(text[place : found.start()]))
            yield self.table.specials[found[0]]
            place = found.end()
        yield from (x.encode() for x in self._split.findall(text[place:] if place else text))

    def _encode_pieces(self, data: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split all pieces in one pass over their joined text; pieces with white space or specials, alone."""
        alone = lone_pieces(data, length, tuple(self.table.specials))
        start = np.cumsum(length) - length
        rest = np.flatnonzero(~alone)
        joined, marks = join_pieces(data[spread(start[rest], length[rest])], length[rest], b"\n")
        parts = self._split.findall(joined.tobytes().decode("utf-8", "replace"))
        letters = np.flatnonzero((joined & 0xC0) != 0x80)
        begin = letters[np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))) - np.fromiter(map(len, parts), np.int64, len(parts))]
        size = np.diff(begin, append=len(joined))
        word = joined[begin] != 0x0A
        owner = np.searchsorted(marks, begin[word])
        ids, count = self.table.merge(self.table.byte_ids[joined[spread(begin[word], size[word])]], size[word])
        total = np.zeros(len(length), np.int64)
        total[rest] = np.bincount(owner, weights=count, minlength=len(rest))
        lone = [self._encode_alone(data[start[i] : start[i] + length[i]].tobytes()) for i in np.flatnonzero(alone)]
        total[alone] = [len(x) for x in lone]
        return in_order(alone, np.concatenate([np.zeros(0, np.uint32), *lone]), ids, total), total

    def _encode_alone(self, piece: bytes) -> np.ndarray:
        parts = list(self._split_pieces(piece.decode("utf-8", "replace")))
        raw = [b" " if isinstance(x, int) else x for x in parts]
        ids, count = self.table.merge(self.table.byte_ids[np.frombuffer(b"".join(raw), np.uint8)], np.array([len(x) for x in raw], np.int64))
        first = np.cumsum(count) - count
        for i, part in enumerate(parts):
            if isinstance(part, int):
                ids[first[i]] = part
        return ids.astype(np.uint32)


_codecs: dict[str, BytePairCodec] = {}


def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file; each worker process reads the file once."""
    if path not in _codecs:
        _codecs[path] = BytePairCodec(path)
    return _codecs[path]


def encode_texts(docs: DataFrame, key: str, text: str, vocabulary: str) -> DataFrame:
    """Columns ``key``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every row.

    NULL texts count as empty and have no ids. Repeated rows are encoded each;
    other columns of the input are left out. ``vocabulary`` is the path of a
    byte-level ``tokenizers`` file on every executor.
    """
    name = os.fspath(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(name)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids, first = own.encode(texts)
                raw = ids.astype("<u4").tobytes()
                cut = [raw[4 * a : 4 * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
                yield pa.record_batch(
                    [batch.column(0).slice(texts.row, len(texts)), pa.array(np.diff(first)), pa.array(cut, pa.binary())],
                    ["key", "n_tokens", "ids"],
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(run, f"key {kind}, n_tokens long, ids binary").withColumnRenamed("key", key)


def decode_ids(tokens: DataFrame, ids: str, vocabulary: str, into: str = "decoded") -> DataFrame:
    """Add the text that each row's ids spell; bytes that aren't valid UTF-8 become U+FFFD."""
    name = os.fspath(vocabulary)

    @F.pandas_udf("string")
    def spell(column):
        own = codec(name).table
        return column.map(lambda raw: own.decode(np.frombuffer(raw, "<u4")).decode("utf-8", "replace"), na_action="ignore")

    return tokens.withColumn(into, spell(tokens[ids]))
