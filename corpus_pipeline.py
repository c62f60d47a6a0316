"""From raw documents to token ids: select, clean, deduplicate, decontaminate, encode.

Each stage takes what its predecessor kept.  Its result is written before the
next stage reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import bpe, decontamination, importance, line_dedup, near_duplicates
from blotter.llm.jobs import read_table, tokenizer_file
from blotter.session import materialize


def set_aside(docs: DataFrame) -> DataFrame:
    """Documents with all columns but the id and the text under names that no result can have."""
    return docs.withColumnsRenamed({c: f" {c}" for c in docs.columns if c not in ("doc_id", "text")})


def take_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again, without what a stage added."""
    return rows.select(*[F.col(c if c in ("doc_id", "text") else f"` {c}`").alias(c) for c in docs.columns])


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that importance resampling towards good labelled text draws."""
    model = importance.fit(docs, read_table(spark, sf_dir, "labels"))
    return take_back(importance.resample(set_aside(docs), model).filter("sampled"), docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that a large part of a source repeats, and count characters anew."""
    lean = line_dedup.drop_boilerplate_lines(docs, host="source")
    return lean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, shingle_size=5, similarity=0.8)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a copied or edited benchmark item."""
    matched = decontamination.with_benchmark_matches(set_aside(docs), read_table(spark, sf_dir, "benchmark"))
    return take_back(matched.filter(F.size("matches") == 0), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining text, packed, with their number and the text they decode to.

    A column of one of these three names is replaced.
    """
    encoded = bpe.with_tokens(docs, tokenizer_file(), carry=[c for c in docs.columns if c != "text"])
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality selection", select_quality),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
