"""Fares of whole travel parties, which can share cabins across tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.operators.joins import join_skewed_key_stats
from shipshape.session import cut_lineage


def party_fares(rows: DataFrame, parties: DataFrame) -> DataFrame:
    """Each passenger's party with its tickets, their fares and the fare per person.

    ``rows`` are manifest rows with NaN as NULL, whose copies change nothing; ``parties`` has
    PassengerId, party_id and party_size. A fare is paid once for a ticket: the
    largest one its rows name. A row without a ticket counts as a ticket of its
    own. party_fare is NULL if no ticket of the party has a fare.
    """
    ticket = F.coalesce(F.concat(F.lit("ticket:"), "Ticket"), F.concat(F.lit("passenger:"), F.col("PassengerId").cast("string")))
    tickets = (
        rows.select("PassengerId", ticket.alias("ticket"), "Fare")
        .join(parties, "PassengerId")
        .groupBy("party_id", "ticket")
        .agg(F.max("Fare").alias("fare"), F.max("party_size").alias("party_size"))
    )
    fares = tickets.groupBy("party_id").agg(
        F.count(F.lit(1)).alias("party_tickets"), F.sum("fare").alias("party_fare"), F.max("party_size").alias("size")
    )
    return join_skewed_key_stats(parties, cut_lineage(fares), "party_id", "size", "left").select(
        "PassengerId", "party_id", "party_size", "party_tickets", "party_fare", (F.col("party_fare") / F.col("party_size")).alias("party_fare_per_person")
    )
