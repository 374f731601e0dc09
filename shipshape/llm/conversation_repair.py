"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user's
and an assistant's turn. Rows are kept, given another role or deleted, and empty
turns inserted, so that the roles fit at the least total cost.

The cheapest edits follow from the cost of repairing the rest of the
conversation, computed from its end for every state the repaired roles can be
in. Long conversations are cut into chunks that are computed at the same time:
each starts from a guess at the costs after it and is run again with those its
neighbour found. After a few rows, costs from different starts differ only by a
constant, which changes no decision, and the rerun stops there. The settled
costs then lead the choice of edits from the first row on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipshape.llm.tables import map_rows, read, slices
from shipshape.operators.joins import join_skewed_key_stats
from shipshape.session import cut_lineage, new_run_folder

#: A chunk holds up to 2 to this power rows.
CHUNK_BITS = 12
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

# States of the repaired roles so far: none yet, a system turn, ending with a user's, ending with an assistant's turn.
# The role that must follow each, and the state it leads to:
_FOLLOWING, _THEN = "uuau", (2, 2, 3, 2)
#: What is inserted after the last row, by state, and its cost: the costs after a conversation's end.
_ENDINGS = ("", "ua", "a", "")
END = tuple(INSERT * len(e) for e in _ENDINGS)
ROLES = {"u": "user", "a": "assistant"}

# A row is known by one letter: its fault and its role's initial.
FAULTS, INITIALS = ("sound", "truncated", "duplicate", "blank"), "sua"
_LEGAL = {"su", "ua", "au"}


def _fault_and_initial(letter: str) -> tuple[str, str]:
    fault, initial = divmod(ord(letter) - ord("a"), 4)
    return FAULTS[fault], (INITIALS + "-")[initial]


@lru_cache(None)
def _options(letter: str, after: tuple[int, ...], state: int) -> tuple[tuple[int, str, int], ...]:
    """What can be done with a row, as (cost of this and all later rows, edit, next state), in ASCII order of the edits."""
    fault, initial = _fault_and_initial(letter)
    found = [(DELETE + after[state], "D", state)]
    if fault in ("sound", "truncated"):
        extra, following = TRUNCATED * (fault == "truncated"), _THEN[state]
        if initial == _FOLLOWING[state]:
            found.append((extra + after[following], "K", following))
        elif initial == "s" and state == 0:
            found.append((extra + after[1], "K", 1))
        found.append((REROLE + extra + after[following], "R", following))
    return tuple(found)


@lru_cache(None)
def _inserted(letter: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost of this and all later rows by state before the row, with turns inserted before it where that is cheaper."""
    own = [min(_options(letter, after, q))[0] for q in range(4)]
    return tuple(min(own[q], INSERT + own[_THEN[q]], 2 * INSERT + own[_THEN[_THEN[q]]]) for q in range(4))


@lru_cache(None)
def costs_before(letter: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """As ``_inserted``, less the smallest: costs that differ by a constant lead to the same edits."""
    costs = _inserted(letter, after)
    return tuple(c - min(costs) for c in costs)


@lru_cache(None)
def cheapest_edits(letter: str, after: tuple[int, ...], state: int) -> tuple[str, str, int, int]:
    """ASCII-least among the cheapest edits of a row: edits, the roles they give, their cost and the next state."""
    costs, edits, roles = _inserted(letter, after), "", ""
    while True:
        edit, following = next(((e, q) for c, e, q in _options(letter, after, state) if c == costs[state]), ("", 0))
        if edit == "D" or (edit and costs[state] < INSERT + costs[_THEN[state]]):
            spent = INSERT * len(edits) + costs[state] - after[following]
            return edits + edit, roles + (_FOLLOWING[state] if edit == "R" else "-"), spent, following
        edits, roles, state = edits + "I", roles + _FOLLOWING[state], _THEN[state]


def rerun(letters: str, guess: tuple[int, ...] | None, before: tuple[int, ...] | None, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a chunk, given those after it; ``before`` are those found from an earlier guess, if any.

    Both are carried along until they agree, as from there on nothing changes.
    """
    for letter in reversed(letters):
        if guess == after:
            return before
        guess, after = guess and costs_before(letter, guess), costs_before(letter, after)
    return after


def trace(letters: str, after: tuple[int, ...], state: int) -> tuple[list[tuple[str, str]], int, int]:
    """Edits and roles for each row of a chunk entered in a state, their cost, and the state after it."""
    costs = [after]
    for letter in reversed(letters):
        costs.append(costs_before(letter, costs[-1]))
    found, total = [], 0
    for k, letter in enumerate(letters):
        edits, roles, cost, state = cheapest_edits(letter, costs[len(letters) - 1 - k], state)
        found.append((edits, roles))
        total += cost
    return found, total, state


# ----------------------------------------------------------------------------- on Spark


def ordered_turns(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """The rows written as a table in order, with ``at`` (place among all rows), ``chunk``, the text's ``fault`` and what makes two rows the ``same``.

    All rows are sorted by ranges, so a long conversation spreads over many tasks.
    Rows of one turn come in the order of role and text.
    """
    text = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    own = [F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length("role").cast("string"), F.col("role"), F.col("text")]
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    fault = F.when(last == "", "blank").when(last.isin(".", "!", "?"), "sound").otherwise("truncated")
    keyed = text.select("*", fault.alias("fault"), F.md5(F.concat_ws(":", *own).cast("binary")).alias("same"), F.monotonically_increasing_id().alias("copy"))
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.col("role"), F.substring("text", 1, 64), F.col("same"), F.col("copy")]
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    folder = f"{new_run_folder(turns.sparkSession, 'conversation_repair')}/turns"
    placed.drop("copy").write.parquet(folder)
    return turns.sparkSession.read.parquet(folder).withColumn("chunk", F.shiftright("at", chunk_bits))


def lettered(rows: DataFrame) -> DataFrame:
    """conv_id, turn, at and chunk of each ordered row, with the letter for its first fault and role."""
    repeated = rows.groupBy("same").agg(F.count(F.lit(1)).alias("copies"), F.min("at").alias("first")).where("copies > 1")
    few = rows.select("conv_id", "turn", "at", "chunk", "fault", "same", F.substring("role", 1, 1).alias("initial"))
    marked = join_skewed_key_stats(few, cut_lineage(repeated), "same", "copies")
    fault = F.when((F.col("at") > F.col("first")) & (F.col("fault") != "blank"), "duplicate").otherwise(F.col("fault"))
    code = 4 * (F.array_position(F.array(*map(F.lit, FAULTS)), fault) - 1)
    initial = F.coalesce(*[F.when(F.col("initial") == i, k) for k, i in enumerate(INITIALS)], F.lit(len(INITIALS)))
    return marked.select("conv_id", "turn", "at", "chunk", F.char(F.lit(ord("a")) + code + initial).alias("letter"))


def _keys(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}, chunk long"


def settled_costs(rows: DataFrame) -> DataFrame:
    """Each conversation's chunks (conv_id, chunk, start, letters) with ``after``: the costs of what follows, up to a constant."""
    own = F.sort_array(F.collect_list(F.struct("at", "letter")))
    letters = F.array_join(F.transform(own, lambda r: r["letter"]), "").alias("letters")
    chunks = rows.groupBy("conv_id", "chunk").agg(F.min("at").alias("start"), letters)
    schema = f"{_keys(rows)}, start long, letters string, after array<int>, before array<int>"
    names = ("conv_id", "chunk", "start", "letters", "after", "before")

    def guess(columns: list[list]) -> dict[str, list]:
        before = [rerun(letters, None, None, END) for letters in columns[3]]
        return dict(zip(names, (*columns, [END] * len(before), before), strict=True))

    def fix(columns: list[list]) -> dict[str, list]:
        *keys, letters, after, before, found = columns
        before = [rerun(own, *map(tuple, costs)) for own, *costs in zip(letters, after, before, found, strict=True)]
        return dict(zip(names, (*keys, letters, found, before), strict=True))

    found = cut_lineage(map_rows(chunks, guess, schema))
    while True:
        following = F.lead("before").over(Window.partitionBy("conv_id").orderBy("chunk"))
        linked = cut_lineage(found.withColumn("found", F.coalesce(following, F.array(*map(F.lit, END)))))
        if linked.where("after != found").isEmpty():
            return linked.drop("before", "found")
        found = cut_lineage(map_rows(linked, fix, schema))


def _entered(chunks: DataFrame) -> DataFrame:
    """The state in which each chunk of a conversation of several is entered, from a few bytes a chunk."""

    def exits(columns: list[list]) -> dict[str, list]:
        ways = [[trace(letters, tuple(after), q)[2] for q in range(4)] for letters, after in zip(*columns[2:], strict=True)]
        return {"conv_id": columns[0], "chunk": columns[1], "exits": ways}

    def entries(columns: list[list]) -> dict[str, list]:
        found: dict[str, list] = {"conv_id": [], "chunk": [], "state": []}
        for conv_id, parts in zip(*columns, strict=True):
            state = 0
            for part in parts:
                for name, value in zip(found, (conv_id, part["chunk"], state), strict=True):
                    found[name].append(value)
                state = part["exits"][state]
        return found

    ways = map_rows(chunks.select("conv_id", "chunk", "letters", "after"), exits, f"{_keys(chunks)}, exits array<int>")
    ways = ways.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("chunk", "exits"))).alias("parts"))
    return map_rows(ways, entries, f"{_keys(chunks)}, state int")


def _beside(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on conversation and chunk, where the conversation may be null."""
    other = right.withColumnsRenamed({"conv_id": "__conv_id", "chunk": "__chunk"})
    same = (F.col("chunk") == F.col("__chunk")) & F.col("conv_id").eqNullSafe(F.col("__conv_id"))
    return left.join(other, same, how).drop("__conv_id", "__chunk")


def chunk_edits(chunks: DataFrame) -> DataFrame:
    """conv_id, chunk and start of each chunk with its edits and the roles they give (one text a row), their cost and its letters with the next one's first."""
    order = Window.partitionBy("conv_id").orderBy("chunk")
    following = F.coalesce(F.lead(F.substring("letters", 1, 1)).over(order), F.lit("")).alias("following")
    chunks = cut_lineage(chunks.select("*", following, F.lag("chunk").over(order).isNull().alias("first")))
    entered = _entered(chunks.where("following != '' or not first"))

    def edits(columns: list[list]) -> dict[str, list]:
        found = dict(zip(("conv_id", "chunk", "start", "edits", "roles", "cost", "letters"), (*columns[:3], [], [], [], []), strict=True))
        for letters, after, following, state in zip(*columns[3:], strict=True):
            rows, cost, state = trace(letters, tuple(after), state or 0)
            if not following:
                ending = _ENDINGS[state]
                rows[-1] = rows[-1][0] + "I" * len(ending), rows[-1][1] + ending
                cost += END[state]
            for name, value in (("edits", [r[0] for r in rows]), ("roles", [r[1] for r in rows]), ("cost", cost), ("letters", letters + following)):
                found[name].append(value)
        return found

    return map_rows(
        _beside(chunks, entered, "left").select("conv_id", "chunk", "start", "letters", "after", "following", "state"),
        edits,
        f"{_keys(chunks)}, start long, edits array<string>, roles array<string>, cost long, letters string",
    )


def apply_edits(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn, role and text, in the order of ``at`` and ``step``; inserted rows have no turn."""
    place = (F.col("at") - F.col("start")).cast("int")
    beside = _beside(rows, edits.select("conv_id", "chunk", "start", "edits", "roles"), "inner")
    own = beside.select("conv_id", "turn", "role", "text", "at", F.get("edits", place).alias("edits"), F.get("roles", place).alias("roles"))
    steps = own.select("*", F.explode(F.sequence(F.lit(1), F.length("edits"))).alias("step"))
    edit, given = (F.substring(c, F.col("step"), F.lit(1)) for c in ("edits", "roles"))
    named = F.coalesce(*[F.when(given == i, F.lit(name)) for i, name in ROLES.items()], F.col("role"))
    return steps.where(edit != "D").select(
        "conv_id",
        F.when(edit != "I", F.col("turn")).alias("turn"),
        named.alias("role"),
        F.when(edit == "I", F.lit("")).otherwise(F.col("text")).alias("text"),
        "at",
        "step",
    )


def repair(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(repaired rows, edits by chunk, places and letters of the rows) of conversations given as rows of conv_id, turn, role and text.

    Keeping a row is free, a new role costs 1, deleting a row 2 and inserting an
    empty one 5. Blank rows, and rows whose role and text came before in their
    conversation, must go; a row that stays without a closing . ! or ? costs 5
    more. Of equally cheap repairs, the one whose edits (D, I, K, R) come first in
    ASCII order is taken. Null roles and texts count as one space, null turns come
    first, and rows with a null conv_id form one conversation.
    """
    rows = ordered_turns(turns, chunk_bits)
    letters = cut_lineage(lettered(rows))
    edits = cut_lineage(chunk_edits(settled_costs(letters)))
    return apply_edits(rows, edits), edits, letters


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` rows joined by line breaks; rows pass one by one, in order."""
    key = repaired.schema["conv_id"].dataType.simpleString()
    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step").select("conv_id", "role", "text")

    def digests(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, current, state = None, None, None
        for batch in stream:
            schema = pa.schema({"conv_id": batch.schema.field(0).type, "repaired_sha256": pa.string()})
            done = []
            for part in slices(batch):
                for conv_id, role, text in zip(*[c.to_pylist() for c in part.columns], strict=True):
                    if state is None or conv_id != current:
                        if state is not None:
                            done.append((current, state.hexdigest()))
                        current, state = conv_id, hashlib.sha256()
                    else:
                        state.update(b"\n")
                    state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pydict({"conv_id": [d[0] for d in done], "repaired_sha256": [d[1] for d in done]}, schema=schema)
        if state is not None:
            yield pa.RecordBatch.from_pydict({"conv_id": [current], "repaired_sha256": [state.hexdigest()]}, schema=schema)

    return rows.mapInArrow(digests, f"conv_id {key}, repaired_sha256 string")


def _illegal(letters: str) -> int:
    initials = [_fault_and_initial(c)[1] for c in letters]
    return sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:], strict=False))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """One row for each conversation: missing turns, faults, the cost and edits of its repair, and a digest of the result.

    ``conversations`` (conv_id) may name further ones that have no rows: their
    numbers are 0, their edits empty and their digest that of an empty text.
    """
    repaired, edits, rows = repair(turns, chunk_bits)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = rows.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).alias("gaps"))

    def count(columns: list[list]) -> dict[str, list]:
        faults = [[_fault_and_initial(c)[0] for c in letters[: len(own)]] for own, letters in zip(columns[2], columns[4], strict=True)]
        return {
            "conv_id": columns[0],
            "chunk": columns[1],
            "audit": ["".join(e) for e in columns[2]],
            "cost": columns[3],
            **{name: [f.count(name) for f in faults] for name in ("blank", "duplicate", "truncated")},
            "illegal": [_illegal(letters) for letters in columns[4]],
        }

    numbers = ("blank", "duplicate", "truncated", "illegal", "cost")
    counted = map_rows(
        edits.select("conv_id", "chunk", "edits", "cost", "letters"), count,
        f"{_keys(edits)}, audit string, cost long, blank long, duplicate long, truncated long, illegal long",
    )
    parts = F.sort_array(F.collect_list(F.struct("chunk", "audit")))
    summed = counted.groupBy("conv_id").agg(
        F.array_join(F.transform(parts, lambda p: p["audit"]), "").alias("audit"), *[F.sum(c).alias(c) for c in numbers]
    )
    named = rows.select("conv_id") if conversations is None else conversations.select("conv_id")
    found = named.distinct()
    for part in (gaps, summed, conversation_digests(repaired)):
        found = found.unionByName(part, allowMissingColumns=True)
    nothing = hashlib.sha256().hexdigest()
    return found.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in ("gaps", *numbers)],
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(nothing)).alias("repaired_sha256"),
    )


def conversation_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """What it takes to repair every conversation of the folder."""
    return repair_report(read(spark, folder, "conversations"))
