"""Finding benchmark items inside documents, also where a few characters were changed.

A passage with at most ``k`` edits contains at least one of any ``k + 1``
pieces of the item unchanged. All pieces of all items are looked for in one
pass over each text, and around each exact hit the whole item is verified with
Myers' bit-parallel edit distance. Items and texts are compared by their
letters and digits only, lower-cased, with single spaces between words.

An item of a few common words stands in clean documents too. Whether documents
must go for an item is therefore judged by how often its words would follow each
other by chance, going by how frequent they are in the documents.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.tables import map_rows, read
from shipshape.session import cut_lineage

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 14
#: Items that are searched for in one pass; a larger benchmark takes several.
ITEMS_PER_PASS = 20_000
#: Items of so many words don't occur by chance: were each word one in fifty, as the ten most frequent ones of English
#: are on average, the documents would need 10^17 words.
TELLING_WORDS = 12
#: Places where an item's words may be expected by chance for it to count still.
CHANCE_PLACES = 0.001
_WORD = re.compile(r"[^\W_]+")
#: Letters of scripts without spaces between words: Thai to Myanmar, Khmer, kana, and Chinese characters.
_UNSPACED_LETTERS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_UNSPACED = re.compile(f"[{_UNSPACED_LETTERS}]")
#: Words as they are counted: in unspaced scripts every letter is one.
_COUNTED = rf"[{_UNSPACED_LETTERS}]|[\p{{L}}\p{{N}}&&[^{_UNSPACED_LETTERS}]]+"


def normalised(text: str | None) -> str:
    """Words of letters and digits in lower case, separated by one space."""
    return " ".join(_WORD.findall((text or "").lower()))


def _is_border(text: str, at: int) -> bool:
    """Whether a word can end or begin before this character; in unspaced scripts one can anywhere."""
    around = text[max(0, at - 1) : at + 1]
    return len(around) < 2 or " " in around or bool(_UNSPACED.search(around))


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of the pattern to any part of the text, and where the first such part ends.

    Columns of the distance table are kept as two bit vectors, one for steps
    up and one for steps down, and advanced by a few integer operations.
    """
    where: dict[str, int] = defaultdict(int)
    for k, char in enumerate(pattern):
        where[char] |= 1 << k
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) >> 1
    up, down, score = full, 0, len(pattern)
    best, end = score, 0
    for k, char in enumerate(text, 1):
        match = where.get(char, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(right_up & top) - bool(right_down & top)
        if score < best:
            best, end = score, k
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | (full & ~(diagonal | right_up)), right_up & diagonal
    return best, end


class Searcher:
    """Finds a set of items (id, normalised text) in normalised texts."""

    def __init__(self, items: list[tuple[object, str]], chars_per_edit: int = CHARS_PER_EDIT) -> None:
        self.items = [(key, text, len(text) // chars_per_edit) for key, text in items]
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                places[text[a:b]].append((number, a))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[object, int, int]]:
        """(item, edits, end) for each item in the text: its best match and the character after it."""
        if not self.items:
            return
        starts: dict[int, set[int]] = defaultdict(set)
        for end, (length, places) in self.pieces.iter(text):
            for number, offset in places:
                starts[number].add(end + 1 - length - offset)
        for number, found in starts.items():
            key, item, budget = self.items[number]
            if not budget:
                ends = [at + len(item) for at in found if _is_border(text, at) and _is_border(text, at + len(item))]
                if ends:
                    yield key, 0, min(ends)
                continue
            exact = text.find(item, max(0, min(found)))
            if exact >= 0:
                yield key, 0, exact + len(item)
                continue
            best, done = (budget + 1, 0), 0
            for start in sorted(found):
                low, high = max(0, start - budget), start + len(item) + budget
                if high <= done:
                    continue
                edits, end = best_match(item, text[low:high])
                best, done = min(best, (edits, low + end)), high
            if best[0] <= budget:
                yield key, *best


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """(doc_id, item_id, edits, end_char): every benchmark item found in every document.

    Items too short for one edit are found only as whole words. Items without
    letters and digits, nulls among them, are not looked for; null texts contain
    nothing. ``end_char`` counts characters of the normalised text. Repeated items
    are each reported; repeated documents too. The items are the query set: they go to all executors in
    passes of a fixed size.
    """
    spark = docs.sparkSession
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, edits int, end_char long"
    found = spark.createDataFrame([], schema)
    items = ((r[0], normalised(r[1])) for r in benchmark.select("item_id", "text").toLocalIterator())
    items = (x for x in items if x[1])
    while some := list(islice(items, ITEMS_PER_PASS)):
        sent, built = spark.sparkContext.broadcast(some), []

        def rows(columns: list[list], sent=sent, built=built) -> dict[str, list]:
            if not built:  # once for each task
                built.append(Searcher(sent.value, chars_per_edit))
            hits = [(doc, *hit) for doc, text in zip(*columns, strict=True) for hit in built[0].find(normalised(text))]
            return {name: [h[k] for h in hits] for k, name in enumerate(("doc_id", "item_id", "edits", "end_char"))}

        found = found.unionByName(map_rows(docs.select("doc_id", "text"), rows, schema))
    return found


def telling_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark rows whose words would hardly follow each other by chance in these documents.

    Expected places are the number of all words times the share of each word of
    the item. Only words of items with fewer than ``TELLING_WORDS`` words need counting.
    """
    items = benchmark.select("text", F.regexp_extract_all(F.lower("text"), F.lit(_COUNTED), 0).alias("words"))
    short = items.where(F.size("words").between(1, TELLING_WORDS - 1)).distinct()
    if short.isEmpty():
        return benchmark
    wanted = short.select(F.explode("words").alias("word")).distinct().withColumn("wanted", F.col("word"))
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_COUNTED), 0)).alias("word"))
    every = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = every.join(wanted, "word", "left").groupBy("wanted").agg(F.sum("n").alias("n")).persist()
    try:
        total = counts.agg(F.sum("n")).first()[0] or 1
        share = F.coalesce(F.log(F.col("n") / total), F.lit(float("-inf")))
        places = short.select("text", F.explode("words").alias("wanted")).join(counts, "wanted", "left").groupBy("text").agg(F.sum(share).alias("share"))
        common = cut_lineage(places.where(F.col("share") + math.log(total) >= math.log(CHANCE_PLACES)).select("text"))
    finally:
        counts.unpersist()
    return benchmark.join(common, "text", "left_anti")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item; rows without a doc_id are judged by their own text.

    All rows that share a doc_id go if one of them contains an item. Items of
    which clean documents hold the words by chance don't count (``telling_items``).
    """
    keyed = docs.withColumn("__key", F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text:"), F.sha2("text", 256))))
    hits = benchmark_hits(keyed.select(F.col("__key").alias("doc_id"), "text"), telling_items(docs, benchmark))
    return keyed.join(hits.select(F.col("doc_id").alias("__key")).distinct(), "__key", "left_anti").select(*docs.columns)


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items, with the number of edits."""
    return benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
