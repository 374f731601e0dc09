"""Mixing sources to target weights in blocks of equal numbers of words.

Every source gets a target number of words. Its documents are laid end to end
in shards, each cut into blocks, and the blocks of the whole mix are dealt to
the shards one by one to the highest quotient of target over blocks held
(Sainte-Lague). A shard that is owed more words than it has repeats all its
documents; what is left is filled with blocks picked by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipshape.llm.tables import read
from shipshape.operators.joins import checked_broadcast
from shipshape.operators.running import running_totals
from shipshape.session import cut_lineage

WEIGHTS = (5, 2, 1)
#: No source or document is taken more often than this.
MAX_REPEATS = 3
#: Words in a block, and words that a shard of a source holds on average at most.
BLOCK_WORDS, SHARD_WORDS = 32, 2_000_000
SEED = 42


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size) with ``target``: the words each source should give to a mix as large as all sources.

    Sources in the order of their names, null last, take the weights in turn. A
    target stops at ``max_repeats`` times its source's size; what that leaves over
    is shared by weight among the others, until none is above.
    """
    order = [F.asc_nulls_last("source")]
    placed = running_totals(sources, order, {"place": F.lit(1).cast("long")})
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights)).cast("int"))
    weighed = cut_lineage(placed.select("source", "source_size", weight.alias("weight")))
    most = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:  # the level only rises, and each turn but the last stops at least one more source
        full = most < F.col("weight") * level
        total, stopped, free = weighed.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        risen = ((total or 0) - (stopped or 0.0)) / free if free else level
        if risen <= level * (1 + 1e-12):
            return weighed.select("source", "source_size", F.least(most, F.col("weight") * level).alias("target"))
        level = risen


def apportion(parties: DataFrame, blocks: int) -> DataFrame:
    """The rows of ``parties`` (party, votes) with ``quota``: whole blocks by the highest quotients votes / (k - 1/2), k = 1, 2, ...

    A divisor slightly too large and one slightly too small bracket the result:
    the blocks that both grant are settled, and only those between them, about two
    for each party, are ranked by quotient.
    """
    total, n = parties.agg(F.sum("votes"), F.count_if(F.col("votes") > 0)).first()
    if not total or blocks <= 0:
        return parties.withColumn("quota", F.lit(0).cast("long"))
    votes = F.col("votes")
    # rounding moves the sum by half a block for each party at most; one more guards against rounding errors
    sure = F.floor(votes / total * max(blocks - n / 2 - 1, 0.0) + 0.5) if blocks > n / 2 + 1 else F.lit(0)
    most = F.floor(votes / total * (blocks + n / 2 + 1) + 0.5)
    bracket = cut_lineage(parties.withColumn("sure", sure.cast("long")).withColumn("most", most.cast("long")))
    left = blocks - bracket.agg(F.sum("sure")).first()[0]
    open_blocks = bracket.where("most > sure").select("party", "votes", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))).alias("k"))
    ranked = running_totals(open_blocks, [F.desc(votes / (F.col("k") - 0.5)), F.col("party"), F.col("k")], {"place": F.lit(1).cast("long")})
    more = ranked.where(F.col("place") <= left).groupBy("party").agg(F.count(F.lit(1)).alias("more"))
    return bracket.join(more, "party", "left").select(
        *parties.columns, (F.col("sure") + F.coalesce("more", F.lit(0))).alias("quota")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs`` (doc_id, source, text).

    ``taken`` counts the words that the mix takes from the document, repeats
    included, and is at most ``max_repeats`` times its size. A source's taken words
    miss its target by about two blocks for each of its shards at most. Documents
    without a source form a source of their own; texts may be null or empty, and
    rows that repeat an id are separate documents. The result depends on the rows
    and the seed only, not on how they are partitioned.
    """
    sizes = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("body")))
    totals = cut_lineage(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows")))
    targets = source_targets(totals.drop("source_rows"), weights, max_repeats).drop("source_size")
    sources = totals.join(targets.withColumnRenamed("source", "__of"), F.col("source").eqNullSafe(F.col("__of"))).drop("__of")
    # a shard is known by a hash of its source and its number there; empty documents fill shards too
    sources = checked_broadcast(cut_lineage(sources.select(F.col("source").alias("__source"), "source_size", "source_rows", "target")))
    beside = sizes.join(sources, F.col("source").eqNullSafe(F.col("__source")))
    draw = F.xxhash64(F.lit(seed), "doc_id", "body")
    number = F.pmod(draw, F.ceil((F.col("source_size") + F.col("source_rows")) / shard_words))
    party = F.struct(F.xxhash64("source", F.lit(seed)).alias("source"), number.alias("number"))
    rows = beside.select("doc_id", "size", "source_size", "target", "body", draw.alias("draw"), party.alias("party"))

    shards = rows.groupBy("party").agg(F.sum("size").alias("shard_size"), F.first("source_size").alias("all"), F.first("target").alias("target"))
    shards = cut_lineage(shards.withColumn("votes", F.coalesce(F.try_divide(F.col("target") * F.col("shard_size"), F.col("all")), F.lit(0.0))))
    blocks = round((shards.agg(F.sum("shard_size")).first()[0] or 0) / block_words)
    owed = F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats)
    whole = F.coalesce(F.floor(F.try_divide(owed, F.col("shard_size"))), F.lit(0))
    quotas = apportion(shards.select("party", "votes", "shard_size"), blocks).select(
        "party", whole.alias("whole"), F.round((owed - whole * F.col("shard_size")) / block_words).alias("picked")
    )

    # documents end to end in each shard, in the order of their draw; a document takes part in every block it touches
    line = Window.partitionBy("party").orderBy("draw", "doc_id", "body", "size")
    laid = rows.withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))).withColumn("row", F.row_number().over(line))
    start = F.col("end") - F.col("size")
    touched = F.when(F.col("size") > 0, F.sequence(F.floor(start / block_words), F.floor((F.col("end") - 1) / block_words)))
    pieces = laid.select("*", F.explode_outer(touched).alias("block"))
    shared = F.least("end", (F.col("block") + 1) * block_words) - F.greatest(start, F.col("block") * block_words)
    lot = Window.partitionBy("party").orderBy(F.col("block").isNull(), F.xxhash64(F.lit(seed), "party", "block"), "block")
    drawn = pieces.withColumn("lot", F.dense_rank().over(lot)).join(quotas, "party")
    words = F.coalesce(shared, F.lit(0)) * (F.col("whole") + (F.col("lot") <= F.col("picked")).cast("long"))
    same = [F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")]
    return drawn.groupBy("party", "row").agg(*same, F.sum(words).cast("long").alias("taken")).drop("party", "row")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    return mix(read(spark, folder, "documents"))
