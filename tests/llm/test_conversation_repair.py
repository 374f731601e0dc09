"""Conversation repair against a search over all edit sequences, on small made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from shipshape.llm import conversation_repair as repair

SPACE = " \t\n\v\f\r"
SOUND = re.compile(r"(s?(ua)+)?")


def _faults(rows: list[tuple[str, str]]) -> list[str]:
    seen, found = set(), []
    for role, text in rows:
        last = text.rstrip(SPACE)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "sound" if last in ".!?" else "truncated")
        seen.add((role, text))
    return found


def _cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, edits and result by trying edits in the order of their cost, then of their letters."""
    faults = _faults(rows)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, k, shape, result = heapq.heappop(queue)
        if k == len(rows) and SOUND.fullmatch(shape):
            return cost, edits, "\n".join(result)
        if (k, shape[:1], shape[-1:], len(shape) % 2) in done:
            continue
        done.add((k, shape[:1], shape[-1:], len(shape) % 2))
        ways = [(5, "I", k, name, "") for name in ("user", "assistant")]
        if k < len(rows):
            role, text = rows[k]
            ways.append((2, "D", k + 1, None, ""))
            if faults[k] in ("sound", "truncated"):
                extra = 5 * (faults[k] == "truncated")
                ways.append((extra, "K", k + 1, role, text))
                ways += [(1 + extra, "R", k + 1, name, text) for name in ("user", "assistant")]
        for price, edit, at, name, text in ways:
            longer = shape if name is None else shape + (name[:1] or "-")
            if re.fullmatch(r"s?(ua)*u?", longer):
                heapq.heappush(queue, (cost + price, edits + edit, at, longer, result if name is None else (*result, f"{name}:{text}")))


def made_up_turns(seed: int, conversations: int, most: int) -> list[tuple]:
    """Rows (conv_id, turn, role, text) of invented chats with every kind of damage."""
    rng, rows = random.Random(seed), []
    for conv in range(conversations):
        for turn in range(rng.randint(1, most)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, "", "u2"])
            text = rng.choice(["Hello.", "Why?", f"No {turn}!", f"Yes {turn}.\n", f"cut {turn}", f"cut {turn} ", "", " \n", None, "same."])
            rows.append((conv, rng.choice([turn] * 9 + [turn + 3, None]), role, text))
    return rows


@pytest.mark.parametrize("bits", [1, 12])
def test_repairs_equal_a_search_over_all_edits(spark, bits):
    turns = made_up_turns(4, 150, 9) + [(None, 0, "user", "No id."), (None, 1, "assistant", "None.")]
    named = spark.createDataFrame([(k,) for k in range(152)] + [(None,)], "conv_id long")
    found = repair.repair_report(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), named, bits)
    by_id = {r["conv_id"]: r for r in found.collect()}
    assert len(by_id) == 153
    for conv in by_id:
        own = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in turns if c == conv]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        rows, numbers = [r[1:] for r in own], {r[0] for r in own} - {None}
        cost, edits, result = _cheapest(rows)
        faults = _faults(rows)
        initials = [(r[0][:1] or "-") for r in rows]
        expected = {
            "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
            "cost": cost,
            "audit": edits,
            "repaired_sha256": hashlib.sha256(result.encode()).hexdigest(),
        }
        assert by_id[conv].asDict() == {"conv_id": conv, **expected}, rows


def test_a_conversation_of_many_chunks_is_repaired_as_a_whole(spark):
    rng = random.Random(8)
    roles = [rng.choice(["user", "assistant", "system"]) for _ in range(3_000)]
    turns = [(1, k, role, f"Turn {k}" + rng.choice([".", ".", ""])) for k, role in enumerate(roles)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(6)
    one, many = (repair.repair_report(df, chunk_bits=bits).collect() for bits in (12, 4))
    assert one == many and len(one[0]["audit"]) >= 3_000


def test_repairing_nothing(spark):
    assert repair.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
