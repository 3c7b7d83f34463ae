"""The operators of this package applied to the tables of a data folder.

Each function takes the session and the folder, and returns one row per
document, vector, conversation or piece, with digests where whole texts and id
lists would be too large to compare.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import anchors, bitslice, bpe, chat, filteraudit, infill, lattice, linefreq, probminhash, simple8b, slackpack, toxicity, warc
from meteoflow.session import scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(key: str, parts: int):
    """One of so many parts of the rows, by the CRC-32 of the key as text: not to learn from."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts == 0


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, and describe each one as read back from its examples."""
    examples = chat.format_conversations(turns)
    parsed = F.when(F.col("is_last"), chat.parse_turns(F.col("formatted")))
    lines = F.array_join(F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select(
        "conv_id",
        F.struct("example", chat.loss_text(examples).alias("text")).alias("loss"),
        parsed.alias("parsed"),
        F.char_length("formatted").cast("long").alias("chars"),
    ).select("conv_id", "loss", F.size("parsed").cast("long").alias("n"), F.sha2(lines, 256).alias("digest"), "chars", F.col("parsed").isNotNull().alias("whole"))
    loss = F.array_join(F.transform(F.sort_array(F.collect_list("loss")), lambda x: x["text"]), "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max(F.when(F.col("whole"), F.col("n"))).alias("n_turns"),
            F.max("digest").alias("turns_sha256"),
            loss.alias("loss"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.char_length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def word_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Simple-8b token files, and describe each document as read back."""
    path = scratch_path(spark, "token_files")
    simple8b.write_token_files(read_table(spark, data_dir, "documents"), "doc_id", "text", vocabulary(WORD_VOCABULARY), 1, path)
    back = simple8b.read_token_files(spark, path, "doc_id")
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to byte-pair ids and decode them again; digests of both."""
    path = vocabulary(BYTE_VOCABULARY)
    tokens = bpe.encode_texts(read_table(spark, data_dir, "documents"), "doc_id", "text", path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = bpe.codec(path).table
        names = np.array([str(i) for i in range(len(table.spelled))], object)
        for batch in batches:
            listed, spelled = [], []
            for raw in batch.column(2):
                ids = np.frombuffer(raw.as_buffer(), "<u4")
                listed.append(hashlib.sha256(",".join(names[ids].tolist()).encode()).hexdigest())
                text = table.decode(ids).decode("utf-8", "replace")
                spelled.append(hashlib.sha256(text.encode()).hexdigest())
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(listed, pa.string()), pa.array(spelled, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return tokens.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into windows of 1024 ids; one row per piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = slackpack.pack_documents(docs, "doc_id", "text", vocabulary(BYTE_VOCABULARY), end_id=0, size=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure all documents, and judge them by the lines that many documents of their source repeat."""
    judged = linefreq.judge_documents(read_table(spark, data_dir, "documents"), "doc_id", "text", "source")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", F.size("boilerplate").alias("n_boilerplate_lines"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated windows of 35 words from all documents; counts, and a digest of the words kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    left = anchors.remove_repeats(docs, "text", window=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select(F.col("row.c0").alias("doc_id"), "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by the piece lattice, learning from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out("doc_id", 10)).alias("learn"))
    scored = lattice.score_documents(docs, "text", "learn", vocabulary(PIECE_VOCABULARY))
    scores = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select(F.col("row.c0").alias("doc_id"), (~F.col("row.c1")).alias("held_out"), *scores)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document: five-word shingles, similarity 0.8 or more."""
    classes = probminhash.near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return classes.select("doc_id", "class_id", "keep")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return bitslice.top_k(vectors, vectors.filter("vec_id % 50 = 0"), "vec_id", "embedding", k=5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, learning from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out("doc_id", 5))
    channel = toxicity.Channel(toxicity.character_trigrams(docs, "text"))
    words = toxicity.learn_toxic_words(docs, labels, "doc_id", "text", "toxic", channel)
    scored = toxicity.score_toxicity(docs, "text", words, channel)
    return scored.select(F.col("row.c0").alias("doc_id"), F.col("toxicity").alias("score")).select(
        "doc_id", held_out("doc_id", 5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, under every order of the filters."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return filteraudit.audit_filters(docs, labels, "doc_id", "text", "lang")


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make fill-in-the-middle examples of all documents; digests of the outputs and of the texts restored from them."""
    examples = infill.fill_in_middle(read_table(spark, data_dir, "documents"), "doc_id", "text")
    restored = infill.restore_text(F.col("form"), F.col("output"))
    return examples.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, and describe each page as read back."""
    path = scratch_path(spark, "archives")
    pages = read_table(spark, data_dir, "pages")
    warc.write_archives(pages, "page_id", "url", "html", path, date="2026-01-01T00:00:00Z")
    own, source = (warc.page_key(F.col(c)).cast("long") for c in ("record_id", "refers_to"))
    back = warc.read_archives(spark, path)
    return back.select(own.alias("page_id"), "payload_bytes", "payload_digest", "record_type", source.alias("refers_to"), "intact")
