"""Toxicity of documents, by a small recurrent network over windows of words.

Each word enters as an embedding of its own and one averaged over its
character n-grams, so that inflected and unseen forms of a word are known by
their parts. A bidirectional gated recurrent network reads a window, attention
pools its states, and a document scores as high as its worst window.
Documents are labelled as a whole, so training takes the windows of toxic ones
that hold a telling word, against all windows of clean ones and, ever more,
those that the network itself gets wrong.

The network is fitted in numpy on a bounded sample of labelled documents and
sent to the executors, which score every window of every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.tables import map_rows, read, slices

#: Words in a window, and words from one window's start to the next.
WINDOW, STRIDE = 32, 16
#: Labelled documents of each class, and windows of each, that the network is fitted on at most.
DOCS_PER_CLASS, WINDOWS_PER_DOC = 1_500, 60
#: Score from which a document counts as toxic.
THRESHOLD = 0.7
#: Standard errors from which a word or n-gram counts as linked with toxic or with clean texts.
TELLING = 5.0
WORD_ROWS, GRAM_ROWS, WORD_DIM, GRAM_DIM, HIDDEN = 1 << 13, 1 << 15, 6, 12, 8
#: Different words whose network inputs a worker remembers before it starts afresh.
REMEMBERED = 100_000
_WORD = re.compile(r"[^\W_]+")


def words(text: str | None) -> list[str]:
    """Runs of letters and digits in lower case."""
    return _WORD.findall((text or "").lower())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def features(vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of each word, of all words' character n-grams, and the word that each n-gram belongs to."""
    spelled = [b"<" + (w or " ").encode() + b">" for w in vocabulary]
    letters = np.frombuffer(b"".join(spelled), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
    word = np.repeat(np.arange(len(spelled)), sizes)
    ends = np.cumsum(sizes)
    grams, owners, key = [], [], letters + np.uint64(1)
    place = np.arange(len(letters)) - (ends - sizes)[word]
    whole = np.zeros(len(spelled), np.uint64)
    np.add.at(whole, word, (letters + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(2) + np.uint64(3)) ** np.uint64(5))
    for n in range(2, 10):
        key = key[:-1] * np.uint64(0x100000001B3) + letters[n - 1 :]
        inside = word[: len(key)] == word[n - 1 :]
        if n > 5:
            inside &= place[: len(key)] == 0  # of longer ones, only how the word begins
        if n > 2:
            grams.append(key[inside])
            owners.append(word[: len(key)][inside])
    mix = np.uint64(0x9E3779B97F4A7C15)
    gram, owner = np.concatenate(grams), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    top = np.uint64(40)
    return ((whole * mix) >> top) % np.uint64(WORD_ROWS), ((gram[order] * mix) >> top) % np.uint64(GRAM_ROWS), owner[order]


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping windows of texts that lie one after another: document, first word, and words in it."""
    count = np.maximum(1, -(-(lengths - WINDOW) // STRIDE) + 1)
    doc = np.repeat(np.arange(len(lengths)), count)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    return doc, start + (np.cumsum(lengths) - lengths)[doc], np.minimum(WINDOW, lengths[doc] - start)


class Network:
    """Parameters of the network, with scoring and gradients."""

    def __init__(self, seed: int = 7) -> None:
        rng, width = np.random.default_rng(seed), WORD_DIM + GRAM_DIM
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        # small, so that what training never met says little
        self.p = {"word": draw(WORD_ROWS, WORD_DIM, scale=0.01), "gram": draw(GRAM_ROWS, GRAM_DIM, scale=0.02)}
        for way in ("there", "back"):
            self.p[f"in_{way}"] = draw(width, 3 * HIDDEN, scale=width**-0.5)
            self.p[f"bias_{way}"] = np.zeros(3 * HIDDEN, np.float32)
            self.p[f"state_{way}"] = draw(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5)
        self.p |= {"look": draw(2 * HIDDEN, scale=0.5), "out": draw(2 * HIDDEN, scale=0.5), "base": np.zeros(1, np.float32)}
        self.slope, self.offset = 1.0, 0.0  # from a document's highest window to its score

    def embed(self, vocabulary: list[str]) -> tuple[np.ndarray, tuple]:
        word, gram, owner = features(vocabulary)
        starts = np.searchsorted(owner, np.arange(len(vocabulary)))
        sizes = np.diff(np.append(starts, len(owner)))[:, None].astype(np.float32)
        mean = np.add.reduceat(self.p["gram"][gram], starts, axis=0) / sizes
        return np.hstack((self.p["word"][word], mean)), (word, gram, owner, sizes)

    def inputs(self, vocabulary: list[str]) -> np.ndarray:
        """What each word adds to the gates of both directions."""
        x, _ = self.embed(vocabulary)
        return np.hstack([x @ self.p[f"in_{w}"] + self.p[f"bias_{w}"] for w in ("there", "back")]).astype(np.float32)

    def _read(self, gates: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States after each word; ``gates`` is (word, window, gate)."""
        weights, h = self.p[f"state_{way}"], np.zeros((gates.shape[1], HIDDEN), np.float32)
        states = np.empty((*gates.shape[:2], HIDDEN), np.float32)
        for t in range(len(gates)) if way == "there" else reversed(range(len(gates))):
            x, s = gates[t], h @ weights
            zr = x[:, : 2 * HIDDEN] + s[:, : 2 * HIDDEN]
            zr = 1 / (1 + np.exp(-zr))
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(x[:, 2 * HIDDEN :] + r * s[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, n, s[:, 2 * HIDDEN :]))
            h = n + z * (h - n)
            states[t] = h
        return states

    def _pool(self, states: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        look = np.where(np.arange(len(states))[:, None] < np.maximum(sizes, 1), states @ self.p["look"], -np.inf)
        share = np.exp(look - look.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return share, pooled, pooled @ self.p["out"] + self.p["base"][0]

    def logits(self, gates: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        half = 3 * HIDDEN
        states = np.concatenate((self._read(gates[..., :half], "there"), self._read(gates[..., half:], "back")), axis=2)
        return self._pool(states, sizes)[2]

    def gradients(self, vocabulary: list[str], ids: np.ndarray, sizes: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over windows; ``ids`` is (word, window), pointing into the vocabulary."""
        p, (x, (word, gram, owner, counts)) = self.p, self.embed(vocabulary)
        kept: dict[str, list] = {"there": [], "back": []}
        states = np.concatenate([self._read((x @ p[f"in_{w}"] + p[f"bias_{w}"])[ids], w, kept[w]) for w in kept], axis=2)
        share, pooled, logit = self._pool(states, sizes)
        d_logit = ((_sigmoid(logit) - toxic) / len(toxic)).astype(np.float32)
        d_pooled = d_logit[:, None] * p["out"]
        d_share = np.einsum("tbh,bh->tb", states, d_pooled)
        d_look = share * (d_share - (share * d_share).sum(axis=0))
        d_states = share[..., None] * d_pooled + d_look[..., None] * p["look"]
        g = {"out": pooled.T @ d_logit, "base": d_logit.sum(keepdims=True), "look": np.einsum("tb,tbh->h", d_look, states)}
        d_x = np.zeros_like(x)
        for k, way in enumerate(kept):
            weights, d_gates = p[f"state_{way}"], np.empty((*ids.shape, 3 * HIDDEN), np.float32)
            d_h, g[f"state_{way}"] = np.zeros((ids.shape[1], HIDDEN), np.float32), np.zeros_like(weights)
            for t, h, z, r, n, s in reversed(kept[way]):
                d_h = d_h + d_states[t, :, k * HIDDEN : (k + 1) * HIDDEN]
                d_n = d_h * (1 - z) * (1 - n * n)
                d_z, d_r = d_h * (h - n) * z * (1 - z), d_n * s * r * (1 - r)
                d_gates[t] = np.hstack((d_z, d_r, d_n))
                d_s = np.hstack((d_z, d_r, d_n * r))
                g[f"state_{way}"] += h.T @ d_s
                d_h = d_h * z + d_s @ weights.T
            by_word = np.zeros((len(vocabulary), 3 * HIDDEN), np.float32)
            np.add.at(by_word, ids.ravel(), d_gates.reshape(-1, 3 * HIDDEN))
            g[f"in_{way}"], g[f"bias_{way}"] = x.T @ by_word, by_word.sum(axis=0)
            d_x += by_word @ p[f"in_{way}"].T
        g["word"], g["gram"] = np.zeros_like(p["word"]), np.zeros_like(p["gram"])
        np.add.at(g["word"], word, d_x[:, :WORD_DIM])
        np.add.at(g["gram"], gram, (d_x[:, WORD_DIM:] / counts)[owner])
        return g


class Scorer:
    """Scores texts with a network, remembering the inputs of words it has met."""

    def __init__(self, network: Network) -> None:
        self.network, self.rows = network, {"": 0}
        self.inputs = network.inputs([""])

    def ids(self, tokens: list[str]) -> np.ndarray:
        """Rows of the words' inputs; row 0 stands for no word."""
        if len(self.rows) > REMEMBERED:
            self.rows = {"": 0}
        if new := list({w for w in set(tokens) if w not in self.rows}):
            first = len(self.rows)
            if first + len(new) > len(self.inputs):
                self.inputs = np.vstack((self.inputs[:first], np.zeros((first + len(new) + 20_000, 6 * HIDDEN), np.float32)))
            for k in range(0, len(new), 20_000):
                self.inputs[first + k : first + k + 20_000][: len(new[k : k + 20_000])] = self.network.inputs(new[k : k + 20_000])
            self.rows |= {w: first + k for k, w in enumerate(new)}
        return np.fromiter(map(self.rows.__getitem__, tokens), np.int32, len(tokens))

    def windows(self, texts: list[list[str]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(document, logit) of all windows of tokenised texts, a bounded number at a time."""
        ids = self.ids([w for t in texts for w in t])
        doc, start, size = windows(np.fromiter(map(len, texts), np.int64, len(texts)))
        ids, step = np.append(ids, np.zeros(WINDOW, np.int32)), np.arange(WINDOW)[:, None]
        for k in range(0, len(doc), 2_048):
            n = size[k : k + 2_048]
            some = np.where(step < n, ids[np.minimum(start[k : k + 2_048] + step, len(ids) - 1)], 0)
            yield doc[k : k + 2_048], self.network.logits(self.inputs[some], n)

    def highest(self, texts: list[str | None]) -> np.ndarray:
        """The logit of each text's worst window."""
        best, held, size, first = np.full(len(texts), -np.inf), [], 0, 0
        for k, text in enumerate(texts):
            held.append(words(text))
            size += len(held[-1])
            if size > 100_000 or k == len(texts) - 1:
                for doc, logit in self.windows(held):
                    np.maximum.at(best, first + doc, logit)
                held, size, first = [], 0, k + 1
        return best

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return _sigmoid(self.network.slope * self.highest(texts) + self.network.offset)


def _telling(texts: list[list[str]], toxic: np.ndarray) -> tuple[dict[str, float], np.ndarray, np.ndarray]:
    """How much more often something is in toxic texts than in others: differences of shares in standard errors.

    For each word (its own or that of its most telling part), and for the
    embedding rows of words and of n-grams.
    """
    vocabulary = sorted({w for t in texts for w in t} | {""})
    place = {w: k for k, w in enumerate(vocabulary)}
    word, gram, owner = features(vocabulary)
    starts = np.searchsorted(owner, np.arange(len(vocabulary) + 1))
    of_word, of_gram = np.zeros((2, WORD_ROWS)), np.zeros((2, GRAM_ROWS))
    for text, y in zip(texts, toxic, strict=True):
        own = [place[w] for w in {"", *text}]
        of_word[y, np.unique(word[own])] += 1
        of_gram[y, np.unique(np.concatenate([gram[starts[k] : starts[k + 1]] for k in own]))] += 1
    n = np.maximum(np.bincount(toxic, minlength=2), 1)

    def errors(seen: np.ndarray) -> np.ndarray:
        share = (seen.sum(axis=0) + 1) / (n.sum() + 2)
        return (seen[1] / n[1] - seen[0] / n[0]) / np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))

    z_word, z_gram = errors(of_word), errors(of_gram)
    best = np.maximum(z_word[word], np.maximum.reduceat(z_gram[gram], starts[:-1]))
    return dict(zip(vocabulary, best.tolist(), strict=True)), z_word, z_gram


def fit(texts: list[list[str]], toxic: list[int], rounds: int = 3, steps: int = 120, batch: int = 192, seed: int = 7) -> Network:
    """A network fitted on tokenised texts and their labels (0 or 1).

    With one class only, or no texts at all, every text scores the share of
    toxic ones. A quarter of the texts is kept from the network to fit the
    step from a text's worst window to its score.
    """
    network, rng, toxic = Network(seed), np.random.default_rng(seed), np.array(toxic, np.int64)
    if len(set(toxic.tolist())) < 2:
        network.slope, network.offset = 0.0, 20.0 * (toxic.mean() - 0.5) if len(toxic) else -10.0
        return network
    apart = np.arange(len(texts)) % 4 == 3
    own = np.flatnonzero(~apart)
    telling, *by_row = _telling([texts[k] for k in own], toxic[own])
    known = {k: (np.abs(z) >= TELLING)[:, None] for k, z in zip(("word", "gram"), by_row, strict=True)}
    for k, rows in known.items():
        network.p[k] *= rows  # all other words and n-grams say nothing, so single texts cannot be learnt by heart
    doc, start, size = windows(np.array([len(texts[k]) for k in own]))
    flat = [w for k in own for w in texts[k]]
    hint = np.array([telling[w] for w in flat] + [0.0] * WINDOW)
    value = hints = np.array([hint[a : a + n].max(initial=-9) for a, n in zip(start, size, strict=True)])
    moments: dict[str, list[np.ndarray]] = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.p.items()}
    done = 0
    for turn in range(rounds):
        if turn:
            value = np.concatenate([x for _, x in Scorer(network).windows([texts[k] for k in own])])
        order = np.lexsort((-value, doc))
        rank = np.empty(len(doc), np.int64)
        rank[order] = np.arange(len(doc)) - np.searchsorted(doc[order], doc[order])
        bad, fine = np.flatnonzero((hints >= min(TELLING, hints.max())) & (toxic[own][doc] == 1)), np.flatnonzero(toxic[own][doc] == 0)
        hard = fine[rank[fine] < 2]
        for _ in range(steps):
            done += 1
            some = np.concatenate([rng.choice(x, n) for x, n in ((bad, batch // 4), (hard, batch // 4), (fine, batch // 2))])
            tokens = [flat[a : a + n] + [""] * (WINDOW - n) for a, n in zip(start[some], size[some], strict=True)]
            vocabulary, ids = np.unique(np.array(tokens, dtype=object).astype(str), return_inverse=True)
            g = network.gradients(vocabulary.tolist(), ids.reshape(len(some), WINDOW).T, size[some], toxic[own][doc[some]])
            rate = 0.01 * (1 - (done - 1) / (rounds * steps)) ** 0.5
            for k, slope in g.items():  # Adam
                slope = slope * known[k] if k in known else slope
                mean, square = moments[k]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                network.p[k] -= (rate * mean / (1 - 0.9**done) / (np.sqrt(square / (1 - 0.99**done)) + 1e-6)).astype(np.float32)
    held = np.flatnonzero(apart)
    top = np.full(len(held), -np.inf)
    for d, x in Scorer(network).windows([texts[k] for k in held]):
        np.maximum.at(top, d, x)
    n = np.maximum(np.bincount(toxic[held], minlength=2), 1)
    aim = np.where(toxic[held] == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))  # softened, as few texts cannot prove certainty
    steps_to_try = [(slope, slope * middle) for slope in (0.25, 0.5, 1.0, 2.0) for middle in np.linspace(-8, 8, 65)]

    def loss(line: tuple[float, float]) -> float:
        x = line[0] * top - line[1]
        return float(((np.logaddexp(0, x) - aim * x) / np.sqrt(n[toxic[held]])).sum())  # rare toxic texts weigh more, but not as much as all others

    slope, offset = min(steps_to_try, key=loss)
    network.slope, network.offset = slope, -offset
    return network


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_network(docs: DataFrame, labels: DataFrame) -> Network:
    """Fit on documents (doc_id, text) that have a label (doc_id, toxic) and are not held out.

    At most ``DOCS_PER_CLASS`` of each class are taken, in the order of a hash,
    and of each at most ``WINDOWS_PER_DOC`` windows, evenly spread.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    usable = usable.join(docs.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    classes = [usable.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(DOCS_PER_CLASS) for y in (0, 1)]
    chosen = docs.select("doc_id", "text").join(F.broadcast(classes[0].unionByName(classes[1])), "doc_id")

    def sample(columns: list[list]) -> dict[str, list]:
        tokens = []
        for text in columns[1]:
            own = words(text)
            parts = range(0, max(1, len(own)), WINDOW)
            step = -(-len(parts) // WINDOWS_PER_DOC)
            tokens.append(" ".join(w for a in parts[::step] for w in own[a : a + WINDOW]))
        return {"doc_id": columns[0], "toxic": columns[2], "tokens": tokens}

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = map_rows(chosen.select("doc_id", "text", "toxic"), sample, f"doc_id {kind}, toxic int, tokens string").collect()
    rows.sort(key=lambda r: (str(r[0]), r[2]))
    return fit([r[2].split() for r in rows], [r[1] for r in rows])


def toxicity_scores(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score) for every row, from 0 to 1; null and empty texts are scored as a window without words."""
    sent, built = docs.sparkSession.sparkContext.broadcast(network), []

    def rows(columns: list[list]) -> dict[str, list]:
        if not built:  # once for each task
            built.append(Scorer(sent.value))
        return {"doc_id": columns[0], "score": built[0].scores(columns[1])}

    return map_rows(docs.select("doc_id", "text"), rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, network: Network, threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores below the threshold, with all their columns."""
    sent, built, at = docs.sparkSession.sparkContext.broadcast(network), [], docs.columns.index("text")

    def keep(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            if not built:
                built.append(Scorer(sent.value))
            for part in slices(batch):
                yield part.filter(pa.array(built[0].scores(part.column(at).to_pylist()) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the held-out ones marked."""
    docs = read(spark, folder, "documents")
    network = fit_network(docs, read(spark, folder, "labels"))
    return toxicity_scores(docs, network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
