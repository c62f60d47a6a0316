"""The text operators applied to a dataset folder's ``documents``, ``pages``, ``labels`` and ``benchmark``.

Every job takes ``(spark, tables_dir)`` and works on the whole table and whole
texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (bpe, decontamination, divergence, importance, language_id, line_dedup, near_duplicates,
                         sharding, toxicity, warc)
from blotter.llm.sampling import crc_remainder

WORD_BPE_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level BPE file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_BPE_FILE)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(crc_remainder("doc_id", 4) == 2, F.lit(False))
    model = language_id.fit(documents, ~held_out)
    return (language_id.identify(documents, model, carry=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def judge_text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes the base and divergence rules."""
    documents = read_table(spark, tables_dir, "documents")
    return (divergence.judge(documents, divergence.gather_references(documents), carry=["doc_id"])
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "class_distance", "word_distance"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to compressed web archives and list the records read back."""
    manifest = warc.write_archives(read_table(spark, tables_dir, "pages"))
    return (warc.read_archives(manifest, with_payload=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document and digests of its ids and decoded text."""
    encoded = bpe.with_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir), carry=["doc_id"])
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def remove_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that a large part of their source repeats."""
    return line_dedup.drop_boilerplate_lines(read_table(spark, tables_dir, "documents"), host="source",
                                             dropped="dropped_lines")


def find_benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with a benchmark item that it contains, copied or edited, and where."""
    documents, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return (decontamination.with_benchmark_matches(documents, benchmark, carry=["doc_id"])
            .select("doc_id", F.inline("matches")))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on pairs of words at similarity 0.8."""
    return near_duplicates.group_near_duplicates(read_table(spark, tables_dir, "documents"), shingle_size=2, similarity=0.8)


def sample_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document and whether it belongs to the resampled collection."""
    documents = read_table(spark, tables_dir, "documents")
    model = importance.fit(documents, read_table(spark, tables_dir, "labels"))
    return importance.resample(documents, model, carry=["doc_id"])


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a third of the documents are held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(crc_remainder("doc_id", 3) == 1, F.lit(False))
    model = toxicity.fit(documents, read_table(spark, tables_dir, "labels"), ~held_out)
    return (toxicity.score(documents, model, carry=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
                    "passages"))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, and its shard once one more region with a single shard is added."""
    now = sharding.grid(shards)
    grown = [*now, sharding.Shard("region-new", "rack-new", shards)]
    text = F.coalesce("text", F.lit(""))
    placed = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.shard_of("doc_id", now).alias("shard"),
        sharding.shard_of("doc_id", grown).alias("grown_shard"))
    return sharding.number_slots(placed)
