"""Removing lines that many documents share, such as menus, notices and signatures.

Lines are normalised and hashed in place, the number of documents is counted
per hash, and each document drops its common lines by position, except in the
one document that keeps them. Only hashes and positions are shuffled for
counting; texts move once, when the positions to drop are joined to them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.tables import read
from shipshape.operators.joins import join_skewed_key_stats
from shipshape.session import cut_lineage

MIN_CHARS = 40
MIN_DOCUMENTS = 5
_SPACE = " \t\n\v\f\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; texts without other letters take the faster built-in function."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """Per line: 96 bits that identify it when normalised; null for a line too short to count.

    Each step is a pass of its own over the lines, because an expression that is
    named twice inside one pass is also computed twice.
    """
    trimmed = F.transform(_lines(text), lambda line: F.btrim(line, F.lit(_SPACE)))
    keys = F.transform(trimmed, lambda line: F.when(F.char_length(line) >= min_chars, ascii_lower(line)))
    return F.transform(keys, lambda key: F.when(key.isNotNull(), F.struct(F.xxhash64(key).alias("h"), F.hash(key).alias("g"))))


def common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, body, gone): positions of the lines that a document loses, from 0.

    A line counts by its text without ASCII white space at both ends, A-Z
    lower-cased. Lines of at least ``min_chars`` characters found in at least
    ``min_documents`` rows go from all but the largest doc_id that has them.
    ``body`` is a hash of the text, so that rows which repeat a doc_id with
    another text are told apart. Rows without a doc_id count too, and keep a
    line only if no row with a doc_id has it.
    """
    keyed = cut_lineage(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("body"),
            line_keys(F.col("text"), min_chars).alias("keys"),
        ).where(F.exists("keys", lambda k: k.isNotNull()))
    )
    counts = (
        keyed.select("doc_id", F.explode(F.array_distinct(F.array_compact("keys"))).alias("k"))
        .groupBy("k.h", "k.g")
        .agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents)
    )
    places = keyed.select("doc_id", "body", F.posexplode("keys").alias("pos", "k")).where("k is not null")
    places = places.select("doc_id", "body", "pos", "k.h", "k.g")
    return (
        join_skewed_key_stats(places, cut_lineage(counts), ["h", "g"], "n", "inner")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "body")
        .agg(F.collect_set("pos").alias("gone"))
    )


def _joined(docs: DataFrame, gone: DataFrame) -> tuple[DataFrame, Column, Column, Column]:
    """Documents beside what they lose, and expressions for all lines, those kept, and the number lost."""
    lost = gone.select(F.col("doc_id").alias("__id"), F.col("body").alias("__body"), F.col("gone").alias("__gone"))
    beside = docs.join(lost, docs["doc_id"].eqNullSafe(lost["__id"]) & (F.xxhash64(docs["text"]) == lost["__body"]), "left")
    lines = _lines(docs["text"])
    positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone"))
    kept = F.when(F.col("__gone").isNull(), F.coalesce(docs["text"], F.lit(""))).otherwise(
        F.array_join(F.transform(positions, lambda at: F.get(lines, at)), "\n")
    )
    return beside, lines, kept, F.coalesce(F.size(F.col("__gone")), F.lit(0))


def drop_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents with their common lines taken out of ``text``; all other columns stay.

    Texts that lose nothing are returned as they were, nulls included. Where
    there is a column n_chars, it follows the new text.
    """
    beside, _, kept, lost = _joined(docs, common_lines(docs, min_chars, min_documents))
    new = {"text": F.when(lost > 0, kept).otherwise(docs["text"])}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(lost > 0, F.char_length(kept).cast(docs.schema["n_chars"].dataType)).otherwise(docs["n_chars"])
    return beside.select(*[new[c].alias(c) if c in new else docs[c] for c in docs.columns])


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines dropped as common to at least five documents, and a digest of the rest."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    beside, lines, kept, lost = _joined(docs, common_lines(docs))
    return beside.select(
        docs["doc_id"],
        F.size(lines).cast("long").alias("n_lines"),
        lost.cast("long").alias("n_dropped"),
        F.sha2(kept.cast("binary"), 256).alias("kept_sha256"),
    )
