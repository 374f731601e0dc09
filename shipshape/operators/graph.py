"""Connected components of rows linked through shared keys (travel parties).

Rows are linked when they share any key value (a ticket, a cabin). Rather
than linking rows pairwise, which would emit all pairs inside a large group,
the graph is built over *keys*: every row with two or more keys contributes
edges between its keys, de-duplicated, so a ticket shared by a third of all
rows is one vertex. Components of the key graph are found by alternating
stars, and lineage is cut by a reliable checkpoint in every round. Rows then
take the component of their keys, and parties are aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.operators.joins import join_skewed_key_stats
from shipshape.session import cut_lineage

def _key_exprs(keys: Sequence[tuple[str, Column]]) -> Column:
    """Array of the row's present keys, each tagged with its kind so tickets and cabins never collide."""
    return F.array_compact(
        F.array(*[F.when(expr.isNotNull(), F.concat(F.lit(kind + ":"), expr)) for kind, expr in keys])
    )


def _pairs(links: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """A row (v, w) for each of the given pairs of columns."""
    return links.select(F.inline(F.array(*[F.struct(F.col(a).alias("v"), F.col(b).alias("w")) for a, b in ends])))


def _hang(links: DataFrame, most: int) -> DataFrame:
    """Links (v, w) with m, the smallest of v and its neighbours; ``most`` bounds the number of links."""
    least = links.groupBy("v").agg(F.min("w").alias("m"), F.count(F.lit(1)).alias("n"))
    least = least.select("v", F.least("v", "m").alias("m"), "n")
    return join_skewed_key_stats(links, least, "v", "n", "inner", row_bound=most).select("v", "w", "m")


def connected_components(links: DataFrame) -> DataFrame:
    """(vertex, root) for every vertex of an undirected link table with columns a and b.

    The root is the smallest vertex of the component. Each round hangs every
    vertex's larger neighbours on its smallest one, then every vertex and its
    smaller neighbours on the smallest, until the links form one star for each
    component. Links with a null end or from a vertex to itself are ignored.
    """
    links = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("w")).distinct()
    )
    size, mark = links.count(), None
    while True:
        large = _hang(_pairs(links, ("v", "w"), ("w", "v")), 2 * size).where("w > v and w <> m")
        small = _hang(large.select(F.col("w").alias("v"), F.col("m").alias("w")), 2 * size)
        # cut in every round: a plan that refers to itself twice a round would double each time
        links = cut_lineage(_pairs(small, ("v", "m"), ("w", "m")).where("v <> w").distinct())
        # the same links twice in a row are stars that nothing changes any more
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "w").cast("decimal(38,0)"))).first()
        if now == mark:
            roots = links.select(F.col("w").alias("vertex"), F.col("w").alias("root")).distinct()
            return links.select(F.col("v").alias("vertex"), F.col("w").alias("root")).unionByName(roots)
        size, mark = now[0], now


def row_components(rows: DataFrame, node: str, keys: Sequence[tuple[str, Column]], hot_rows: int | None = None) -> DataFrame:
    """Each row's party: (node, party_id, party_size).

    party_id is the smallest ``node`` value in the party, party_size its row count.
    Rows with no key form a party alone.
    """
    with_keys = rows.select(F.col(node), _key_exprs(keys).alias("keys")).persist(StorageLevel.MEMORY_AND_DISK)
    # edges from a row's first key to each of its other keys connect all of that row's keys
    first = F.try_element_at(F.col("keys"), F.lit(1))
    edges = (
        with_keys.where(F.size("keys") >= 2)
        .select(F.explode(F.transform(F.slice("keys", 2, F.size("keys") - 1), lambda k: F.struct(first.alias("a"), k.alias("b")))).alias("e"))
        .select("e.a", "e.b")
        .distinct()
    )
    comp = connected_components(edges).select(F.col("vertex").alias("v"), F.col("root").alias("label"))
    # a row's component is its first key's component (every key of the row is in the same one)
    first_key = with_keys.select(node, first.alias("key"))
    key_sizes = first_key.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("__n"))
    key_label = key_sizes.join(comp.withColumnRenamed("v", "key"), "key", "left").select(
        "key", "__n", F.coalesce(F.col("label"), F.col("key")).alias("component")
    )
    kwargs = {} if hot_rows is None else {"hot_rows": hot_rows}
    labelled = join_skewed_key_stats(first_key, key_label, "key", "__n", "left", **kwargs)
    component = F.coalesce(F.col("component"), F.concat(F.lit("row:"), F.col(node).cast("string")))
    tagged = labelled.select(node, component.alias("component"))
    parties = tagged.groupBy("component").agg(
        F.min(node).alias("party_id"), F.count(F.lit(1)).alias("party_size")
    )
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = join_skewed_key_stats(tagged, parties, "component", "party_size", "left", **kwargs).select(
            node, "party_id", "party_size"
        )
        return cut_lineage(result)
    finally:
        tagged.unpersist()
        with_keys.unpersist()
