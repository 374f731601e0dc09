"""The corpus pipeline: from raw documents to tokens for training.

Toxic documents go, lines that many documents share are taken out, one document
of each group of near copies stays, documents that contain benchmark items go,
and what remains is encoded. Each stage takes (spark, docs, folder) and its
result is written before the next one starts, so a lost executor costs at most
one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm import benchmark_matches, bpe, line_dedup, simhash, toxicity
from shipshape.llm.tables import read
from shipshape.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored below the toxicity threshold."""
    return toxicity.drop_toxic(docs, toxicity.fit_network(docs, read(spark, folder, "labels")))


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that at least five of them share."""
    return line_dedup.drop_common_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most three bits."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item."""
    return benchmark_matches.drop_contaminated(docs, read(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokens of every document: doc_id, tokens, and whether they decode to the text they came from."""
    return bpe.encode_documents(docs).select(F.col("key").alias("doc_id"), "tokens", "restored")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is kept in a new folder below spark.checkpoint.dir."""
    docs, out = read(spark, folder, "documents"), new_run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
