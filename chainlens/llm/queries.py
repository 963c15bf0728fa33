"""The operators as jobs over a folder of ``<table>.parquet`` files. The
vocabulary file is ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import (
    alignment,
    contamination,
    conversations,
    credentials,
    licences,
    near_duplicates,
    packing,
    pair_merges,
    repetition,
    substrings,
    token_files,
    warc,
)
from chainlens.llm.tokens import default_vocabulary
from chainlens.operators.sizing import materialize
from chainlens.session import checkpoint_dir

END_OF_DOCUMENT = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _new_folder(spark: SparkSession, kind: str) -> str:
    return f"{checkpoint_dir(spark)}/{kind}-{uuid.uuid4().hex}"


def repeated_runs_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without long runs of earlier ones."""
    return substrings.remove_repeated_runs(_table(spark, root, "documents"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share most of their four-word shingles."""
    similarity = near_duplicates.Similarity(words=4)
    return near_duplicates.near_duplicate_classes(_table(spark, root, "documents"), similarity=similarity)


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document."""
    return credentials.credential_spans(_table(spark, root, "documents"))


def repetition_measures(spark: SparkSession, root: str) -> DataFrame:
    """Repetition in each document and whether it passes the rules."""
    return repetition.repetition_measures(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), default_vocabulary())


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in each document."""
    return contamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and list what these hold."""
    path = _new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), path, default_vocabulary(), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path)


def web_archive_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives and list what these hold."""
    path = _new_folder(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), path)
    return warc.read_archives(spark, path)


def licence_marks(spark: SparkSession, root: str) -> DataFrame:
    """Licence names and notices in each document."""
    return licences.licence_marks(_table(spark, root, "documents"))


def repaired_conversations(turns: DataFrame, conversations_: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text of each
    conversation in ``conversations_`` (column ``conv_id``)."""
    messages = conversations.numbered_messages(turns)
    audits = materialize(conversations.conversation_audits(messages))
    lines = conversations.repaired_messages(messages, audits).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", F.concat_ws(":", "role", "text").alias("line")))).alias("lines"))
    text = F.array_join(F.transform("lines", lambda line: line["line"]), "\n")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return conversations_.join(audits, "conv_id", "left").join(lines, "conv_id", "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce(text, F.lit("")), 256).alias("repaired_sha256"))


def word_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's ids in a vocabulary of lower-case words and
    of what these ids stand for."""
    path = pair_merges.word_vocabulary()
    rows = pair_merges.decode_ids(pair_merges.encode_texts(_table(spark, root, "documents"), path), path)
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary line up in
    each document, and how usual their links are in all of them."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = alignment.align_tokens(_table(spark, root, "documents"), default_vocabulary(), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"), alignment.piece_count(pieces))
