"""Language of documents by unigram models over a fixed public vocabulary of word pieces.

A word can be cut into pieces in many ways. Each language has a probability
for every piece, and a word's probability is the sum over all its
segmentations, which the forward algorithm gives without listing them. The
same sums, forward and backward, say how often each piece is expected in a
language's words, and so fit the probabilities. The language that makes a
text's words most likely wins.
"""

from __future__ import annotations

import os
import re
from collections import deque
from functools import cached_property, lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.tables import map_rows, read
from shipshape.operators.joins import checked_broadcast

VOCABULARY = "piece_bpe_32k.model"
#: Labelled documents of each language that the models are fitted on, give or take what a hash draws.
DOCS_PER_LANGUAGE = 600
#: Words of up to so many letters are scored side by side and remembered; longer ones are scored letter by letter.
#: Only for fitting, a longer run of letters counts as several words.
LONGEST = 40
#: Different words whose scores a worker remembers before it starts afresh.
REMEMBERED = 250_000
UNKNOWN = "und"
_WORD, _LETTERS = re.compile(r"[^\W\d_]+"), regex.compile(r"\p{L}+")
_START = "▁"


def public_pieces(path: str | None = None) -> list[str]:
    """The pieces of a sentencepiece model (``piece_bpe_32k.model`` in TOKENIZER_DIR by default), lower-cased, without control pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return sorted({model.id_to_piece(i).lower() for i in plain})


class Models:
    """Piece probabilities of several languages, with the sums over segmentations."""

    def __init__(self, pieces: list[str], languages: list[str]) -> None:
        self.languages, self.place = languages, {p: k for k, p in enumerate(pieces)}
        self.longest = max(map(len, pieces), default=1)
        # after the pieces: any other single letter, and no piece at all
        self.p = np.zeros((len(pieces) + 2, len(languages)))
        self.p[:-1] = 1 / (len(pieces) + 1)

    @cached_property
    def _finder(self) -> ahocorasick.Automaton:
        """Finds all pieces in a text in one pass; each is known by its number and length."""
        finder = ahocorasick.Automaton()
        for piece, k in self.place.items():
            finder.add_word(piece, (k, len(piece)))
        finder.make_automaton()
        return finder

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_finder"}

    def _pieces(self, words: list[str]) -> np.ndarray:
        """By word, end and length: which piece it is."""
        other, none = len(self.place), len(self.place) + 1
        sizes = np.array([len(w) + 1 for w in words])
        most = min(self.longest, int(sizes.max()))
        found = np.full((len(words), int(sizes.max()), most), none, np.int32)
        found[:, :, 0] = other
        if self.place:
            # words end to end, parted by a character that no piece has
            text = "".join(f"{_START}{w}\0" for w in words)
            hits = np.array([(end, *piece) for end, piece in self._finder.iter(text)], np.int64).reshape(-1, 3)
            first = np.cumsum(sizes + 1) - sizes - 1
            word = np.searchsorted(first, hits[:, 0], side="right") - 1
            found[word, hits[:, 0] - first[word], hits[:, 2] - 1] = hits[:, 1]
        return found

    def _forward(self, ids: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(ids), ids.shape[1] + 1, len(self.languages)))
        sums[:, 0] = 1
        for end in range(1, ids.shape[1] + 1):
            n = min(end, ids.shape[2])
            sums[:, end] = (self.p[ids[:, end - 1, :n]] * sums[:, end - n : end][:, ::-1]).sum(axis=1)
        return sums

    def log_p(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, over all segmentations."""
        found = np.zeros((len(words), len(self.languages)))
        order = sorted(range(len(words)), key=lambda k: len(words[k]))
        for k in range(0, len(order), 1_000):
            own = order[k : k + 1_000]
            sums = self._forward(self._pieces([words[i] for i in own]))
            found[own] = np.log(sums[np.arange(len(own)), [len(words[i]) + 1 for i in own]])
        return found

    def log_p_long(self, word: str) -> np.ndarray:
        """As ``log_p`` for one word of any length, holding only the sums that the longest piece reaches back to."""
        word, scale = _START + word, np.zeros(len(self.languages))
        sums: deque[np.ndarray] = deque([np.ones(len(self.languages))], maxlen=self.longest)
        found = {end: [piece for _, piece in hits] for end, hits in groupby(self._finder.iter(word), lambda hit: hit[0])} if self.place else {}
        for end in range(len(word)):
            pieces = found.get(end, [])
            if all(length > 1 for _, length in pieces):
                pieces = [*pieces, (len(self.place), 1)]
            sums.append(sum(self.p[k] * sums[-length] for k, length in pieces))
            if end % 16 == 15:  # before the numbers get too small
                top = sums[-1]
                scale += np.log(top)
                sums = deque((s / top for s in sums), maxlen=self.longest)
        return np.log(sums[-1]) + scale

    def fit(self, words: list[str], counts: np.ndarray, rounds: int = 3) -> None:
        """Set the probabilities to the shares of pieces expected in words counted by language, again and again."""
        order = sorted(range(len(words)), key=lambda k: len(words[k]))
        parts = [order[k : k + 1_000] for k in range(0, len(order), 1_000)]
        cut = [self._pieces([words[i] for i in own]) for own in parts]
        for _ in range(rounds):
            expected = np.zeros_like(self.p)
            for own, ids in zip(parts, cut, strict=True):
                sums, ends = self._forward(ids), np.array([len(words[i]) + 1 for i in own])
                total = sums[np.arange(len(own)), ends]
                after = np.zeros_like(sums)  # sums over what follows, weighted by the word's count
                after[np.arange(len(own)), ends] = counts[own] / total
                for end in range(ids.shape[1], 0, -1):
                    n = min(end, ids.shape[2])
                    chosen = ids[:, end - 1, :n]
                    use = self.p[chosen] * after[:, None, end]
                    np.add.at(expected, chosen, use * sums[:, end - n : end][:, ::-1])
                    after[:, end - n : end][:, ::-1] += use
            expected[:-1] += 0.01  # no piece is impossible in any language
            expected[-1] = 0
            self.p = expected / expected.sum(axis=0)


class Judge:
    """Predicts languages of texts, remembering the scores of words it has met."""

    def __init__(self, models: Models) -> None:
        self.models, self.rows, self.table = models, {}, np.zeros((0, len(models.languages)))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The most likely language of each text and its share of the probability."""
        found: list[str] = []
        scores: list[float] = []
        for text in texts:
            words = _WORD.findall((text or "").lower())
            if not "".join(words).isalpha():  # fractions and numerals are no letters
                words = _LETTERS.findall((text or "").lower())
            if not words or not self.models.languages:
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = np.zeros(len(self.models.languages))
            if max(map(len, words)) > LONGEST:
                total += sum(self.models.log_p_long(w) for w in words if len(w) > LONGEST)
                words = [w for w in words if len(w) <= LONGEST]
            if len(self.rows) > REMEMBERED:
                self.rows, self.table = {}, self.table[:0]
            if new := [w for w in set(words) if w not in self.rows]:
                first = len(self.rows)
                if first + len(new) > len(self.table):
                    self.table = np.vstack((self.table[:first], np.zeros((first + 2 * len(new), self.table.shape[1]))))
                self.table[first : first + len(new)] = self.models.log_p(new)
                self.rows |= {w: first + k for k, w in enumerate(new)}
            total += self.table[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0)
            share = np.exp(total - total.max())
            best = int(share.argmax())
            found.append(self.models.languages[best])
            scores.append(float(share[best] / share.sum()))
        return found, scores


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_models(docs: DataFrame, pieces: list[str]) -> Models:
    """Fit on documents (doc_id, text, lang) that have a language and are not held out.

    Of each language, about ``DOCS_PER_LANGUAGE`` documents are taken, chosen by a
    hash of their ids, with all their words.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = checked_broadcast(usable.groupBy("lang").agg(F.count(F.lit(1)).alias("docs")))
    texts = usable.join(sizes, "lang").where(F.pmod(F.xxhash64("doc_id"), F.col("docs")) < DOCS_PER_LANGUAGE)
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{1,%d}" % LONGEST), F.lit(0)))
    rows = texts.select("lang", word.alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).collect()
    languages, words = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    table = np.zeros((len(words), len(languages)))
    at, of = {w: k for k, w in enumerate(words)}, {x: k for k, x in enumerate(languages)}
    for lang, w, n in rows:
        table[at[w], of[lang]] = n
    models = Models(pieces, languages)
    if words:
        models.fit(words, table)
    return models


@lru_cache(maxsize=1)
def _judge(models: Models) -> Judge:
    """One judge for each Python worker, which keeps the words it has met from task to task."""
    return Judge(models)


def predict_languages(docs: DataFrame, models: Models) -> DataFrame:
    """(doc_id, lang_pred, score) for every row; ``und`` with score 0 for a text without letters."""
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def rows(columns: list[list]) -> dict[str, list]:
        languages, scores = _judge(sent.value).predict(columns[1])
        return {"doc_id": columns[0], "lang_pred": languages, "score": scores}

    return map_rows(docs.select("doc_id", "text"), rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with the held-out ones marked."""
    docs = read(spark, folder, "documents")
    models = fit_models(docs, public_pieces())
    return predict_languages(docs, models).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
