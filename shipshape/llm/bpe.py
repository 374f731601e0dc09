"""Byte-pair encoding as a streaming transducer, and decoding back to text.

Encoding a text means merging its bytes by a ranked list of merges. Instead of
repeating merges over a whole word, the encoder reads bytes from the left and
keeps, for each prefix, the last token of the prefix's encoding: two
neighbouring tokens are right exactly if no earlier merge would have joined
across their border. Later bytes can still change the last few tokens, but
only within a lookahead that the merge list fixes. Tokens further back are
emitted, so a word of any length needs constant memory.

Decoding maps tokens to bytes and bytes to text with an incremental UTF-8
decoder, which keeps only the bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.tables import map_rows, read

#: How the vocabulary's byte-level tokenizer cuts a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space in which a cut before a single space would not be a cut between words.
SPACE_RUN = re.compile(r"\s (?:\s|\Z)")
#: Entries that the encoder remembers before it starts afresh.
REMEMBERED = 250_000
VOCABULARY = "byte_bpe_50k.json"


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from code point 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Encoder:
    """Encodes and decodes with the merges and the vocabulary of a tokenizer file's content."""

    def __init__(self, content: str) -> None:
        model, letters = json.loads(content), byte_letters()
        names = model["model"]["vocab"]
        spelled = {name: bytes(letters[c] for c in name) for name in names if all(c in letters for c in name)}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.bytes_of = {names[name]: spelled[name] for name in spelled}
        self.bytes_of |= {i: name.encode() for name, i in self.special.items()}
        self.token = {spelled[name]: names[name] for name in spelled if name not in self.special}
        #: by pair of tokens, and by merged token, the merge's place in the list
        self.place: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for place, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]):
            pair = names[a], names[b]
            self.place[pair] = place
            self.made[names[a + b]] = (place, *pair)
        self.longest = max(map(len, self.token))
        self.decimals = {i: str(i) for i in self.bytes_of}
        self._apart: dict[tuple[int, int], bool] = {}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._words = _Known(self._word)
        self._first, self._spaced = _Known(self._piece), _Known(lambda piece: self._piece(" " + piece))

    @cached_property
    def lookahead(self) -> int:
        """Bytes before the end of a text within which later bytes can change its tokens.

        A change reaches further back only by a merge across the border where
        it begins. The border then moves to the start of the merge's left token,
        and the next such merge comes later in the list and has a right token
        that begins with that left one. The longest chain of this kind counts.
        """
        reach: dict[bytes, int] = {}  # by how a right token begins: bytes that chains from the merges seen can go back
        for left, right in sorted(self.place, key=self.place.__getitem__, reverse=True):
            before, after = self.bytes_of[left], self.bytes_of[right]
            back = len(before) + reach.get(before, 0)
            for size in range(len(after) + 1):
                reach[after[:size]] = max(back, reach.get(after[:size], 0))
        return reach.get(b"", 0)

    def apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay two when their bytes are encoded together.

        The merges that built them are undone from the last one back; at each
        step the pieces at the border must not have had an earlier merge of
        their own. Equal merges apply from left to right.
        """
        known = self._apart.get((left, right))
        if known is not None:
            return known
        a, b, before = left, right, len(self.place)
        while True:
            across = self.place.get((a, b))
            if across is not None and across < before:
                fine = False
                break
            of_a, of_b = self.made.get(a), self.made.get(b)
            if of_a is None and of_b is None:
                fine = True
                break
            if of_b is None or of_a is not None and of_a[0] > of_b[0]:
                before, _, a = of_a
            else:
                before, b, _ = of_b
                before += 1
        if len(self._apart) > REMEMBERED:
            self._apart.clear()
        self._apart[left, right] = fine
        return fine

    def _word(self, word: str) -> tuple[int, ...]:
        """The tokens of one whole word.

        A short word is read at once: longest tokens first, taking back the
        last one where no further token may follow. A border has only one
        valid encoding before it, so a border that failed is never tried again.
        """
        data, token, apart = word.encode(), self.token, self.apart
        size = end = len(data)
        if end > self.longest:
            return tuple(self.word([data]))
        found, sizes, dead, at = [], [], set(), 0
        while at < end:
            while size:
                new = token.get(data[at : at + size])
                if new is not None and at + size not in dead and (not at or apart(found[-1], new)):
                    found.append(new)
                    sizes.append(size)
                    at += size
                    size = end - at
                    break
                size -= 1
            else:
                dead.add(at)
                found.pop()
                size = sizes.pop()
                at -= size
                size -= 1
        return tuple(found)

    def word(self, parts: Iterable[bytes]) -> Iterator[int]:
        """The tokens of one word whose bytes arrive in parts, each as soon as nothing can change it."""
        token, apart, longest = self.token, self.apart, self.longest
        step = self.lookahead + longest
        held = b""  # bytes whose tokens are not yet emitted
        last: list[tuple[int, int]] = [(-1, 0)]  # by position: the last token of the prefix, and where it starts
        for part in parts:
            for at in range(0, len(part), step):
                held += part[at : at + step]
                for end in range(len(last), len(held) + 1):
                    for start in range(max(0, end - longest), end):
                        new = token.get(held[start:end])
                        if new is not None and (last[start][0] < 0 or apart(last[start][0], new)):
                            last.append((new, start))
                            break
                if len(held) > 2 * step:
                    done = self._settled(last)
                    if done:
                        yield from self._back(last, done)
                        # the token before the kept bytes still decides which one may follow
                        last = [(last[done][0], 0), *((t, s - done) for t, s in last[done + 1 :])]
                        held = held[done:]
        yield from self._back(last, len(last) - 1)

    def _settled(self, last: list[tuple[int, int]]) -> int:
        """The last border out of reach for later bytes, in the shortest prefix that a further token can follow."""
        at = len(last) - self.longest
        final = at - self.lookahead
        while at > final:
            at = last[at][1]
        return at

    @staticmethod
    def _back(last: list[tuple[int, int]], end: int) -> list[int]:
        found = []
        while end:
            found.append(last[end][0])
            end = last[end][1]
        return found[::-1]

    def _piece(self, piece: str) -> tuple[int, ...]:
        """Tokens of a piece of text that ends where a word ends."""
        words = [self._words[w] for w in WORDS.findall(piece)]
        return words[0] if len(words) == 1 else tuple(chain.from_iterable(words))

    def blocks(self, text: str) -> Iterator[list[tuple[int, ...]]]:
        """The text's tokens, in blocks of pieces."""
        for k, part in enumerate(self._special.split(text) if self._special else [text]):
            if k % 2:
                yield [(self.special[part],)]
            elif SPACE_RUN.search(part):
                words = WORDS.finditer(part)
                while some := [m[0] for _, m in zip(range(50_000), words, strict=False)]:
                    yield [self._first[w] for w in some]
            elif part:
                first, *rest = part.split(" ")
                yield [self._first[first]] * bool(first) + list(map(self._spaced.__getitem__, rest))

    def encode(self, text: str) -> list[int]:
        """All tokens of a text; a special token's own spelling gives that token."""
        return list(chain.from_iterable(chain.from_iterable(self.blocks(text))))

    def decode(self, tokens: Iterable[int]) -> str:
        """The text of a token sequence; bytes that are no valid text become U+FFFD."""
        return "".join(self.text_of([tokens]))

    def text_of(self, blocks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text for each block of tokens as it arrives; an unfinished character waits for the next one."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for block in blocks:
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, block)))
        yield state.decode(b"", final=True)


class _Known(dict):
    """What the encoder found for strings it has met, remembered up to a fixed number of short ones."""

    def __init__(self, find: Callable[[str], tuple]) -> None:
        self.find = find

    def __missing__(self, piece: str) -> tuple:
        found = self.find(piece)
        if len(piece) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = found
        return found


@lru_cache(maxsize=2)
def _encoder(name: str) -> Encoder:
    """One encoder for each Python worker, from a file that Spark has handed to it."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return Encoder(file.read())


def _share(spark: SparkSession, tokenizer: str | None) -> str:
    """Hand the tokenizer file to the executors, which may not see the folder it is in."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, tokens, restored) for every row; a null text has no tokens.

    ``restored`` tells whether the tokens decode to the text they came from.
    ``tokenizer`` is a byte-level BPE file in JSON form, ``byte_bpe_50k.json``
    in the folder TOKENIZER_DIR by default.
    """
    name = _share(docs.sparkSession, tokenizer)

    def rows(columns: list[list]) -> dict[str, list]:
        encoder, texts = _encoder(name), [t or "" for t in columns[1]]
        tokens = [encoder.encode(t) for t in texts]
        return {"key": columns[0], "tokens": tokens, "restored": [encoder.decode(k) == t for k, t in zip(tokens, texts, strict=True)]}

    return map_rows(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
        rows,
        f"key {docs.schema[key].dataType.simpleString()}, tokens array<int>, restored boolean",
    )


def _digests(encoder: Encoder, text: str) -> tuple[int, str, str]:
    """Number of tokens, digest of the tokens in decimals, and digest of the text decoded from them."""
    ids, back, n = hashlib.sha256(), hashlib.sha256(), 0

    def blocks() -> Iterator[Iterable[int]]:
        nonlocal n
        for block in encoder.blocks(text):
            tokens = list(chain.from_iterable(block))
            ids.update(((n > 0) * "," + ",".join(map(encoder.decimals.__getitem__, tokens))).encode())
            n += len(tokens)
            yield tokens

    for piece in encoder.text_of(blocks()):
        back.update(piece.encode())
    return n, ids.hexdigest(), back.hexdigest()


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of its tokens and of the text decoded from them."""
    name = _share(docs.sparkSession, tokenizer)

    def rows(columns: list[list]) -> dict[str, list]:
        found = [_digests(_encoder(name), t or "") for t in columns[1]]
        return {"doc_id": columns[0]} | {
            k: [x[i] for x in found] for i, k in enumerate(("n_tokens", "ids_sha256", "decoded_sha256"))
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), rows, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def documents_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every whole document, to compare tokens and texts with other systems by digest."""
    return token_digests(read(spark, folder, "documents"))
