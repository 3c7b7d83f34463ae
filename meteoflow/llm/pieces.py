"""Token ids of whole texts, encoding each distinct piece of text once per worker.

Byte-pair encoders never merge across the pieces their split pattern makes, so
the ids of a text are the ids of its pieces in order. ``PieceEncoder`` finds
the pieces with numpy, looks their fingerprints up in a table that the worker
process keeps between tasks, and encodes only pieces that it hasn't met.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np

from meteoflow.llm.textscan import Texts, is_space, span_hashes

_SLOTS = 1 << 22
_POOL_IDS = 12_000_000

# Takes the bytes of all pieces, one after the other, and the length of each.
# Returns the ids of all pieces, and the number of ids of each.
EncodePieces = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(length)
    return np.repeat(start - (ends - length), length) + np.arange(int(ends[-1]) if len(ends) else 0)


def wide_spaces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each white space character beyond ASCII in UTF-8 bytes."""
    start = np.flatnonzero((data == 0xC2) | (data == 0xE1) | (data == 0xE2) | (data == 0xE3))
    lead = data[start].astype(np.int64)
    code = lead << 16 | data[np.minimum(start + 1, len(data) - 1)].astype(np.int64) << 8
    code |= np.where(lead == 0xC2, 0, data[np.minimum(start + 2, len(data) - 1)])
    known = [0xC28500, 0xC2A000, 0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]
    found = np.isin(code, known)
    return start[found], start[found] + np.where(lead[found] == 0xC2, 2, 3)


def join_pieces(data: np.ndarray, length: np.ndarray, mark: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The pieces with ``mark`` after each of them, and where the marks are."""
    ends = np.cumsum(length + len(mark)) - len(mark)
    out = np.empty(len(data) + len(mark) * len(length), np.uint8)
    out[spread(ends - length, length)] = data
    for i, byte in enumerate(mark):
        out[ends + i] = byte
    return out, ends


class PieceEncoder:
    """Encode texts piece by piece.

    ``keep_space`` says what the split pattern does with white space: keep it,
    the last blank of a run joining the next word (byte-level vocabularies), or
    drop it. ``specials`` are strings with an id of their own. ``encode`` turns
    pieces into ids and their number per piece.

    A text in which a special string or wide white space touches other white
    space is encoded as one piece, since its pieces depend on their neighbours.
    """

    def __init__(self, encode: EncodePieces, keep_space: bool, specials: tuple[str, ...] = ()) -> None:
        self._encode = encode
        self._keep_space = keep_space
        self._specials = [s.encode() for s in specials]
        self._key = np.zeros(_SLOTS, np.uint64)
        self._entry = np.zeros(_SLOTS, np.int32)
        self._clear()

    def _clear(self) -> None:
        self._key[:] = 0
        self._ids = np.zeros(0, np.uint32)
        self._start = np.zeros(0, np.int64)
        self._length = np.zeros(0, np.int64)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids begin (one entry more than texts)."""
        words = texts.words()
        start, end, first = words.start, words.end, words.first
        if self._keep_space:
            start, end = self._with_space(texts, start, end, first)
            first = np.searchsorted(start, texts.offsets)
            whole = self._odd_texts(texts)
            if len(whole):
                start, end = self._join_whole(texts, whole, start, end, first)
                first = np.searchsorted(start, texts.offsets)
        entry = self._look_up(texts.data, start, end, span_hashes(words.sums, start, end))
        length = self._length[entry]
        ids = self._ids[spread(self._start[entry], length)]
        ends = np.concatenate([[0], np.cumsum(length)])
        if len(self._ids) > _POOL_IDS:
            self._clear()
        return ids, ends[first]

    @staticmethod
    def _with_space(texts: Texts, start, end, first) -> tuple[np.ndarray, np.ndarray]:
        """Word spans with their leading blank, and the white space that remains, in text order."""
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        before = np.concatenate([[0], end[:-1]])
        leads = np.zeros(len(start), bool)
        leads[first[:-1][np.diff(first) > 0]] = True
        before = np.where(leads, texts.offsets[text], before)
        last = texts.data[np.maximum(start - 1, 0)]
        gap = start - before
        joined = (gap > 0) & (last == 0x20)
        alone = (gap > 0) & ~joined
        rest_from, rest_to = before, start - 1
        tail_from = texts.offsets[:-1].copy()
        full = np.diff(first) > 0
        tail_from[full] = end[first[1:][full] - 1]
        tail_to = texts.offsets[1:]
        starts = np.concatenate([start - joined, rest_from[gap > 1], rest_to[alone], tail_from[tail_to > tail_from]])
        ends = np.concatenate([end, rest_to[gap > 1], start[alone], tail_to[tail_to > tail_from]])
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order]

    def _odd_texts(self, texts: Texts) -> np.ndarray:
        """Texts with a special string, or with wide white space beside other white space."""
        start, end = wide_spaces(texts.data)
        space = np.append(is_space(texts.data), True)
        last = np.isin(end, texts.offsets)
        places = [start[space[end] | last | (space[start - 1] & (start > 0))]]
        whole = texts.data.tobytes() if self._specials else b""
        for special in self._specials:
            at = whole.find(special)
            while at >= 0:
                places.append(np.array([at]))
                at = whole.find(special, at + 1)
        return np.unique(np.searchsorted(texts.offsets, np.concatenate(places), "right") - 1)

    @staticmethod
    def _join_whole(texts: Texts, whole, start, end, first) -> tuple[np.ndarray, np.ndarray]:
        """Make each of these texts one piece."""
        keep = np.ones(len(start), bool)
        keep[spread(first[whole], first[whole + 1] - first[whole])] = False
        start = np.concatenate([start[keep], texts.offsets[whole]])
        end = np.concatenate([end[keep], texts.offsets[whole + 1]])
        order = np.argsort(start, kind="stable")
        return start[order], end[order]

    def _look_up(self, data, start, end, hashes) -> np.ndarray:
        """The table entry of each piece, after adding those that are new."""
        slot = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        entry = self._entry[slot]
        new = np.flatnonzero(self._key[slot] != hashes)
        if len(new):
            found, at, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            at = new[at]
            size = end[at] - start[at]
            ids, length = self._encode(data[spread(start[at], size)], size)
            number = len(self._start) + np.arange(len(found))
            self._start = np.concatenate([self._start, len(self._ids) + np.cumsum(length) - length])
            self._length = np.concatenate([self._length, length])
            self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
            entry[new] = number[which]
            self._key[slot[at]] = found
            self._entry[slot[at]] = number
            # Two new pieces may want one slot: the key and the entry of the last one stay.
        return entry


_encoders: dict[str, PieceEncoder] = {}


def library_encoder(path: str) -> PieceEncoder:
    """Encoder for a ``tokenizers`` file, without special tokens added; one per process and file."""
    if path not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        specials = tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())
        keep_space = len(tokenizer.encode(" ", add_special_tokens=False).ids) > 0
        _encoders[path] = PieceEncoder(_by_library(tokenizer, specials, keep_space), keep_space, specials)
    return _encoders[path]


# How a word vocabulary splits ASCII and Latin-1: runs of letters, runs of symbols, single digits.
_LETTER, _SYMBOL, _DIGIT, _OTHER = range(4)
_KIND = np.full(256, _OTHER)
_KIND[0x21:0x7F] = _SYMBOL
_KIND[0x30:0x3A] = _DIGIT
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), 0xC3, *range(0x80, 0x97), *range(0x98, 0xB7), *range(0xB8, 0xC0)]] = _LETTER
_KIND[0x27] = _OTHER


def _by_library(tokenizer, specials: tuple[str, ...], keep_space: bool, together: int = 1000) -> EncodePieces:
    """Encode plain pieces many to a call, and the others alone.

    In a byte-level vocabulary only a piece's first id begins with a blank,
    which parts the ids of a joined text. In a word vocabulary the last id of
    each word ends it, and the number of words of a plain piece is known.
    """
    vocab = tokenizer.get_vocab()
    bound = np.zeros(max(vocab.values()) + 1, bool)
    bound[[i for t, i in vocab.items() if (t.startswith("\u0120") if keep_space else t.endswith("</w>"))]] = True

    def one_by_one(data, start, length) -> list[np.ndarray]:
        texts = [data[a : a + n].tobytes().decode("utf-8", "replace") for a, n in zip(start.tolist(), length.tolist(), strict=True)]
        return [np.array(x.ids, np.uint32) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(data: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = np.cumsum(length) - length
        alone = lone_pieces(data, length, specials)
        if keep_space:
            alone |= (data[start] != 0x20) | (length < 2)
            words = np.ones(len(length), np.int64)
        else:
            kind = _KIND[data]
            alone |= pieces_with(kind == _OTHER, length)
            fresh = (kind == _DIGIT) | (np.diff(kind, prepend=-1) != 0)
            fresh[start] = True
            words = np.add.reduceat(fresh, start, dtype=np.int64)
        size = np.zeros(len(length), np.int64)
        rest = np.flatnonzero(~alone)
        found = []
        for i in range(0, len(rest), together):
            some = rest[i : i + together]
            joined, _ = join_pieces(data[spread(start[some], length[some])], length[some], b"" if keep_space else b" ")
            ids = np.array(tokenizer.encode_batch_fast([joined.tobytes().decode("utf-8", "replace")], add_special_tokens=False)[0].ids, np.uint32)
            places = np.flatnonzero(bound[ids])
            if len(places) != words[some].sum():
                each = one_by_one(data, start[some], length[some])
                ids, size[some] = np.concatenate(each), [len(x) for x in each]
            elif keep_space:
                size[some] = np.diff(places, append=len(ids))
            else:
                size[some] = np.diff(places[np.cumsum(words[some]) - 1], prepend=-1)
            found.append(ids)
        lone = one_by_one(data, start[alone], length[alone])
        size[alone] = [len(x) for x in lone]
        none = np.zeros(0, np.uint32)
        return in_order(alone, np.concatenate([none, *lone]), np.concatenate([none, *found]), size), size

    return encode


def pieces_with(flags: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Which pieces hold a flagged byte."""
    seen = np.concatenate([[0], np.cumsum(flags)])
    end = np.cumsum(length)
    return seen[end] > seen[end - length]


def lone_pieces(data: np.ndarray, length: np.ndarray, specials: tuple[str, ...]) -> np.ndarray:
    """Pieces that can't stand between marks: with white space beyond a leading blank, or a special string."""
    start = np.cumsum(length) - length
    space = is_space(data)
    space[start[(length > 1) & (data[start] == 0x20)]] = False
    space[wide_spaces(data)[0]] = True
    alone = pieces_with(space, length)
    for i in np.flatnonzero(pieces_with(data == ord("<"), length) & ~alone) if specials else ():
        piece = data[start[i] : start[i] + length[i]].tobytes()
        alone[i] = any(s.encode() in piece for s in specials)
    return alone


def in_order(alone: np.ndarray, lone: np.ndarray, rest: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Ids of all pieces in order, from those of the lone ones and those of the others."""
    out = np.empty(len(lone) + len(rest), np.uint32)
    own = np.repeat(alone, size)
    out[own], out[~own] = lone, rest
    return out
