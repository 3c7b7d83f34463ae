"""Token ids, their files and packed windows, against the tokenizers library and round trips."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meteoflow.llm import bpe, pieces, simple8b, slackpack
from meteoflow.llm.textscan import text_slices
from meteoflow.session import scratch_path
from tests.llm.made_up import SCHEMA, documents

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, " ", "a  b \n\n c ", "x   y", "<|endoftext|>", "a  <|endoftext|> b", "don't 12a 4.5", "aaaa aaa", "é　  テ", "\x1c a\x1c", "'s", "ab" * 3000]


def texts() -> list[str]:
    return ODD + [row[1] for row in documents()]


@pytest.mark.parametrize(("path", "encoder"), [(WORDS, pieces.library_encoder), (BYTES, pieces.library_encoder), (BYTES, bpe.codec)])
def test_pieces_encode_as_whole_texts(path, encoder):
    library, own = Tokenizer.from_file(path), encoder(path)
    for part in text_slices(pa.array(texts(), pa.string()), limit=500):
        ids, first = own.encode(part)
        for i in range(len(part)):
            expected = library.encode(texts()[part.row + i] or "", add_special_tokens=False).ids
            assert ids[first[i] : first[i + 1]].tolist() == expected


def test_encode_and_decode_columns(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).withColumnRenamed("lang", "ids")
    library = Tokenizer.from_file(BYTES)
    rows = bpe.decode_ids(bpe.encode_texts(docs, "doc_id", "text", BYTES), "ids", BYTES).collect()
    assert sorted(r.decoded for r in rows) == sorted(t or "" for _, t, *_ in documents())
    assert all(library.decode(np.frombuffer(r.ids, "<u4").tolist(), skip_special_tokens=False) == r.decoded for r in rows)
    assert bpe.encode_texts(docs.limit(0), "doc_id", "text", BYTES).count() == 0


@pytest.mark.parametrize("top", [1, 2, 200, 2**20, 2**40, 2**64])
def test_simple8b_round_trip(top):
    rng = np.random.default_rng(top % 97)
    for n in (0, 1, 59, 1024, 5000):
        values = (rng.random(n) ** 4 * (top - 1)).astype(np.uint64)
        if n and top == 2**64:
            values[::7] = 2**64 - 1
        coded, blocks, escaped = simple8b.pack(values)
        assert (simple8b.unpack(coded, escaped, n) == values).all()
        if len(blocks) > 2:
            block = simple8b.unpack(coded[blocks[1] : blocks[2]], escaped, simple8b.BLOCK)
            assert (block == values[simple8b.BLOCK : 2 * simple8b.BLOCK]).all()


def test_token_files_read_back_in_key_order(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    library = Tokenizer.from_file(WORDS)
    path = scratch_path(spark, "token_files_test")
    simple8b.write_token_files(docs, "doc_id", "text", WORDS, 1, path)
    rows = sorted(simple8b.read_token_files(spark, path, "doc_id").collect(), key=lambda r: r.start)
    ordered = sorted(documents(), key=lambda d: (d[0] is not None, d[0] or 0, d[1] is not None, d[1] or ""))
    start = 0
    for row, (key, text, *_) in zip(rows, ordered, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (key, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_token_files_of_no_documents(spark):
    path = scratch_path(spark, "no_token_files_test")
    simple8b.write_token_files(spark.createDataFrame([], SCHEMA), "doc_id", "text", WORDS, 1, path)
    assert simple8b.read_token_files(spark, path, "doc_id").count() == 0


def test_closest_fill_is_the_best_subset():
    rng = np.random.default_rng(3)
    for _ in range(200):
        lengths = sorted(rng.choice(np.arange(1, 40), 5, replace=False).tolist(), reverse=True)
        counts, room = rng.integers(1, 4, 5).tolist(), int(rng.integers(1, 90))
        sums = {0}
        for length, count in zip(lengths, counts, strict=True):
            sums = {s + n * length for s in sums for n in range(count + 1)}
        best, taken = slackpack.closest_fill(lengths, counts, room)
        assert best == max(s for s in sums if s <= room) == sum(x * n for x, n in taken.items())
        assert all(n <= counts[lengths.index(x)] for x, n in taken.items())


def test_packed_pieces_hold_every_id_once(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).repartition(2)
    library = Tokenizer.from_file(BYTES)
    rows = slackpack.pack_documents(docs, "doc_id", "text", BYTES, end_id=0, size=256).collect()
    windows: dict[int, list] = {}
    for row in rows:
        windows.setdefault(row.sequence_id, []).append(row)
    filled = []
    for window in windows.values():
        window.sort(key=lambda r: r.offset)
        assert [r.offset for r in window] == np.cumsum([0, *(r.length for r in window)])[:-1].tolist()
        filled.append(sum(r.length for r in window))
    assert max(filled) == 256 and sum(n < 256 for n in filled) <= 2
    for key, text, *_ in documents()[1:-3]:
        ids = b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == key), key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    assert slackpack.pack_documents(docs.limit(0), "doc_id", "text", BYTES, end_id=0).count() == 0
