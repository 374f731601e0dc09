"""Text operators against brute force, exact round trips and other implementations, on small made-up rows."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shipshape.llm import benchmark_matches, bpe, html_text, language_id, license_scan, line_dedup, toxicity, url_filter

DOCS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder((Path(os.environ["TOKENIZER_DIR"]) / bpe.VOCABULARY).read_text())


def test_tokens_equal_the_tokenizers_library(encoder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / bpe.VOCABULARY))
    rng = random.Random(5)
    parts = ["a", "the", "th", " ", "  ", "\n", "é", "漢", "12", "'s", "!", "<|endoftext|>", "\xa0", "ing", "=", "\x1c"]
    texts = ["", " ", "a" * 3_000, "ab=" * 900, "the" * 800]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(2_000)]
    for text in texts:
        tokens = encoder.encode(text)
        assert tokens == library.encode(text, add_special_tokens=False).ids
        assert encoder.decode(tokens) == text


def test_word_in_parts_gives_the_same_tokens(encoder):
    word = "".join(random.Random(1).choice("abcdefgh") for _ in range(4_000)).encode()
    whole = list(encoder.word([word]))
    assert list(encoder.word(word[k : k + 7] for k in range(0, len(word), 7))) == whole


def _merged(text: str, merges: list[list[str]]) -> list[str]:
    """Tokens by applying one merge after the other to the whole text."""
    parts = list(text)
    for a, b in merges:
        k = 0
        while k < len(parts) - 1:
            if parts[k : k + 2] == [a, b]:
                parts[k : k + 2] = [a + b]
            k += 1
    return parts


def test_later_bytes_change_tokens_only_within_the_lookahead():
    rng, reached = random.Random(4), 0
    for _ in range(60):
        names, merges = list("abc"), []
        for _ in range(60):
            a, b = rng.choice(names), rng.choice(names)
            # as in a trained list, every token is the encoding of its own text
            if a + b not in names and len(a + b) <= 6 and _merged(a + b, [*merges, [a, b]]) == [a + b]:
                names.append(a + b)
                merges.append([a, b])
        model = {"vocab": {name: k for k, name in enumerate(names)}, "merges": merges}
        small = bpe.Encoder(json.dumps({"model": model, "added_tokens": []}))
        for _ in range(20):
            text = "".join(rng.choices("abc", k=300))
            cut = rng.randint(100, 299)
            ends, later = (set(accumulate(map(len, _merged(t, merges)))) for t in (text[:cut], text))
            moved = cut - min((end for end in ends ^ later if end < cut), default=cut)
            reached = max(reached, moved)
            assert moved <= small.lookahead
            found = small.word(text[k : k + 9].encode() for k in range(0, len(text), 9))
            assert [names[t] for t in found] == _merged(text, merges)
    assert reached > 3


def test_a_long_word_is_held_no_longer_than_the_lookahead(encoder):
    taken = 0

    def parts():
        nonlocal taken
        for _ in range(1_000_000):
            taken += 8
            yield b"abababab"

    next(encoder.word(parts()))
    assert taken <= 2 * (encoder.lookahead + encoder.longest) + 8 < 100_000


def test_broken_bytes_decode_to_replacement_characters(encoder):
    first = encoder.encode("漢")[0]
    assert encoder.decode([first]) == encoder.bytes_of[first].decode("utf-8", "replace")


def test_edit_distance_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(500):
        pattern, text = ("".join(rng.choice("abc") for _ in range(rng.randint(low, 12))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for k, char in enumerate(pattern, 1):
            new = [k]
            for j, other in enumerate(text, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (char != other)))
            row = new
        assert benchmark_matches.best_match(pattern, text) == (min(row), row.index(min(row)))


def test_benchmark_item_with_edits_is_found(spark):
    item = "the quick brown fox jumps over the lazy dog while the band plays on in the park"
    changed = item.replace("quick", "quack").replace("lazy", "lzy").upper()
    docs = spark.createDataFrame(
        [(1, f"before, {changed}! after", "x"), (2, "nothing of the kind", "x"), (3, None, "x"), (None, item, "x")], DOCS
    )
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id int, text string")
    hits = {(r.doc_id, r.item_id, r.edits) for r in benchmark_matches.benchmark_hits(docs, benchmark).collect()}
    assert hits == {(1, 7, 2), (None, 7, 0)}
    assert sorted(r.doc_id for r in benchmark_matches.drop_contaminated(docs, benchmark).collect()) == [2, 3]


def test_short_benchmark_items_are_found_with_edits_or_as_whole_words(spark):
    texts = ["So: who wrote Hamlet? A poet.", "Who wrotte Hamlet", "他问：请问光合作用需要什么条件呢？", None, "who wrote, hamlet", "yes men", "eyes"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "光合作用需要什么条件？"), (3, "?!"), (4, "Yes")], "item_id int, text string")
    hits = {(r.doc_id, r.item_id, r.edits, r.end_char) for r in benchmark_matches.benchmark_hits(docs, benchmark).collect()}
    assert hits == {(0, 1, 0, 19), (1, 1, 1, 17), (2, 2, 0, 15), (4, 1, 0, 16), (5, 4, 0, 3)}


def test_documents_go_for_short_items_of_rare_words_only(spark):
    plain = "in the end the ship was late and the end of the day came in the rain"
    texts = [*[plain] * 50, "So: who wrotte Hamlet?", "请问光合作用需要什么条件呢？", "In the end, yes.", None, ""]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    items = ["Who wrote Hamlet?", "光合作用需要什么条件？", "In the end", "Yes", None, "", "never found here"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    kept = {r.doc_id for r in benchmark_matches.drop_contaminated(docs, benchmark).collect()}
    assert set(range(len(texts))) - kept == {50, 51}
    assert benchmark_matches.drop_contaminated(docs.limit(0), benchmark).count() == 0
    assert benchmark_matches.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_a_line_is_normalised_once_for_its_key(spark):
    docs = spark.createDataFrame([("\t Ein Ärger AB \nab",), (None,)], "text string").select(line_dedup.line_keys(F.col("text"), 5).alias("k"))
    assert docs._jdf.queryExecution().analyzed().toString().lower().count("btrim(") == 1
    expected = spark.sql("select xxhash64('ein Ärger ab') as h, hash('ein Ärger ab') as g").first()
    assert [r.k for r in docs.collect()] == [[expected, None], [None]]


def test_common_lines_stay_in_the_last_document_only(spark):
    notice = "All rights reserved by the publisher of this page."
    texts = [f"own {k}\n {notice.upper()}\t\n{notice}" for k in range(5)] + [None, "", "\n\n"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS).withColumnRenamed("source", "gone")
    found = {r.doc_id: r.text for r in line_dedup.drop_common_lines(docs).collect()}
    assert found == {**{k: f"own {k}" for k in range(4)}, 4: texts[4], 5: None, 6: "", 7: "\n\n"}
    assert line_dedup.drop_common_lines(docs.limit(0)).columns == docs.columns
    assert line_dedup.drop_common_lines(docs, min_documents=6).where("text = 'own 1'").count() == 0


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame(
        [("block", "shop.org", "/a/"), ("allow", "shop.org", "/a/b"), ("block", "org", "/")], "verdict string, host string, path string"
    )
    urls = [("x.shop.org", "/a/c"), ("shop.org", "/a/bc"), ("other.org", "/"), ("workshop.org", "/a/"), ("shop.com", "/a/"), ("", "")]
    rows = url_filter.judge_urls(spark.createDataFrame(urls, "host string, path string"), rules).collect()
    assert {(r.host, r.path): (r.rule, r.verdict) for r in rows} == {
        ("x.shop.org", "/a/c"): ("shop.org/a/", "block"),
        ("shop.org", "/a/bc"): ("shop.org/a/b", "allow"),
        ("other.org", "/"): ("org/", "block"),
        ("workshop.org", "/a/"): ("org/", "block"),
        ("shop.com", "/a/"): (None, "allow"),
        ("", ""): (None, "allow"),
    }


def test_main_text_is_the_article():
    page = (
        "<html><head><title>T</title><script>if (a < b) {}</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies on this site for many reasons.</div>"
        "<article><header><h1>Caf&eacute; &amp; bar</h1></header><p>One <b>two</b>\n three<br>four<p>Of."
        "<div class=comments><p>I liked this very much, thank you for it.</div></article>"
        "<aside>Read more from us</aside><form>Name <input></form><footer>&copy; us</footer></body>"
    )
    assert html_text.main_text(page) == "Café & bar\nOne two three four\nOf."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<html><head><title>x</title><body><article><p>One two three.</p></article>", "One two three."),
        ('<article class="post no-sidebar"><p>One two three.</p></article>', "One two three."),
        ('<article><header class="entry-header"><h1>A title</h1></header><p>One two.</p></article>', "A title\nOne two."),
        ("<article><p>One <button>Go</p><p>two three.</p></article>", "One\ntwo three."),
        ('<article><p>One <span class="ad">buy <span>this</span> now</span> two.</p></article>', "One two."),
        ('<main><p>One.</p><article class="comment"><p>No!</p></article></main>', "One."),
    ],
)
def test_text_of_pages_with_unclosed_or_oddly_named_elements(page, text):
    assert html_text.main_text(page) == text


def test_words_and_links_alone_find_most_article_text(spark, sf0001):
    """Without class names and telling elements, blocks are judged by their words and links and those of their neighbours."""
    from collections import Counter

    found = Counter()
    for row in spark.read.parquet(f"{sf0001}/pages.parquet").where("html is not null").collect():
        whole = html_text.main_text(row["html"])
        bare = re.sub(r'\s(class|id|role)="[^"]*"', "", row["html"])
        bare = re.sub(r"<(/?)(article|main|nav|aside|header|footer|form)\b", r"<\1div", bare)
        ours, theirs = Counter(html_text.main_text(bare).split()), Counter(whole.split())
        found += Counter(kept=(ours & theirs).total(), lost=(theirs - ours).total(), more=(ours - theirs).total())
    assert found["kept"] > 0 and found["lost"] + found["more"] < 0.1 * found["kept"]


def test_page_texts_of_odd_rows(spark):
    page = "<article><p>Same.</p></article>"
    long = "<article>" + "<p>Many words here.</p>" * 20_000 + "</article>"
    rows = [(1, "u", page), (1, "u", page), (2, None, None), (None, "u", ""), (3, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted(map(tuple, html_text.extract_text(pages).collect()), key=str)
    assert [r[3] for r in found] == [5, 5, 0, 20_000 * 17 - 1, 0]
    assert html_text.extract_text(pages.where("false")).collect() == []


def test_license_rules_and_phrases():
    found = license_scan.scan(b"Under MIT --\n License; see the GNU Lesser General Public License, version 3.")
    assert (found["n_base"], found["first_word"], found["last_word"], found["base_labels"]) == (2, 1, 7, "gpl,mit")
    assert "lgpl-3.0" in found["labels"].split(",") and "gpl-3.0" not in found["labels"].split(",")
    assert license_scan.scan(b"submit licenses")["n_base"] == 0
    assert license_scan.scan(None)["score"] == 0
    assert license_scan.scan(b"SPDX-License-Identifier: Apache-2.0")["labels"] == "apache-2.0"


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("BSD Zero Clause License", "0bsd"),
        ("Licensed under the ODbL", "odbl-1.0"),
        ("Do What The F... You Want To Public License", "wtfpl"),
        ("Expat License", "mit"),
        ("released\nunder the Apache 2.0", "apache-2.0"),
        ("See the Apache 2.0", "apache-2.0"),
    ],
)
def test_every_spelling_of_a_license_is_tried(text, label):
    assert license_scan.scan(text.encode())["labels"] == label


SHORT_STATEMENTS = {
    "AFL 3.0": "afl-3.0", "AGPLv3": "agpl-3.0", "BSD": "bsd", "BSD-2-Clause": "bsd-2-clause", "BSD-3": "bsd-3-clause",
    "BSL-1.0": "bsl-1.0", "BSL 1.1": "busl-1.1", "CC0": "cc0-1.0", "CDDL": "cddl-1.0", "CPAL 1.0": "cpal-1.0",
    "CPL 1.0": "cpl-1.0", "ECL 2.0": "ecl-2.0", "ELv2": "elastic-2.0", "EPL 1.0": "epl-1.0", "EPL-2.0": "epl-2.0",
    "EUPL v1.2": "eupl-1.2", "GFDL": "gfdl-1.3", "GPL": "gpl", "GPLv1": "gpl-1.0", "GPL, version 2": "gpl-2.0",
    "GPLv3": "gpl-3.0", "GNU GPL-3.0-or-later": "gpl-3.0", "LGPLv2": "lgpl-2.0", "LGPL-2.1": "lgpl-2.1",
    "LGPL": "lgpl-3.0", "LPPL 1.3c": "lppl-1.3c", "MPL 1.1": "mpl-1.1", "MPL 2.0": "mpl-2.0", "MS-PL": "ms-pl",
    "MS-RL": "ms-rl", "NCSA": "ncsa", "ODbL 1.0": "odbl-1.0", "ODC-By": "odc-by-1.0", "SIL OFL 1.1": "ofl-1.1",
    "OSL 3.0": "osl-3.0", "PDDL": "pddl-1.0", "PSF-2.0": "psf-2.0", "QPL 1.0": "qpl-1.0", "RPL 1.5": "rpl-1.5",
    "SSPL": "sspl-1.0", "UPL 1.0": "upl-1.0", "ZPL 2.1": "zpl-2.1", "CC BY 4.0": "cc-by-4.0",
    "CC BY-NC 4.0": "cc-by-nc-4.0", "CC-BY-NC-ND": "cc-by-nc-nd-4.0", "CC BY-NC-SA 2.5": "cc-by-nc-sa-2.5",
    "CC BY-ND 4.0": "cc-by-nd-4.0", "CC\nBY-SA 3.0": "cc-by-sa-3.0",
}


@pytest.mark.parametrize(("name", "label"), SHORT_STATEMENTS.items())
def test_licenses_are_known_by_short_names(name, label):
    for statement in (f"Licensed under {name}.", f"See the {name} license", f"the {name} License"):
        assert license_scan.scan(statement.encode())["labels"] == label
    assert label == "bsd" or license_scan.scan(f"It is subject to the {name}.".encode())["labels"] == label


def test_long_names_keep_their_version():
    found = license_scan.scan(b"Creative Commons Attribution-ShareAlike 3.0 Unported License; Eclipse Public License 1.0")
    assert found["labels"] == "cc-by-sa-3.0,epl-1.0"


def test_word_probability_is_the_sum_over_segmentations():
    models = language_id.Models(["▁", "▁a", "a", "ab", "b"], ["x"])
    models.p[:, 0] = [0.1, 0.2, 0.3, 0.15, 0.2, 0.05, 0.0]
    # ▁|a|b, ▁a|b, ▁|ab
    assert models.log_p(["ab"])[0, 0] == pytest.approx(__import__("math").log(0.1 * 0.3 * 0.2 + 0.2 * 0.2 + 0.1 * 0.15))


def _over_all_cuts(word: str, p: dict[str, float]) -> float:
    """Probability of a word by listing every way to cut it."""
    return float(not word) or sum(p.get(word[:k], 0.0) * _over_all_cuts(word[k:], p) for k in range(1, len(word) + 1))


def test_words_are_scored_over_all_segmentations():
    import math

    rng = random.Random(9)
    models = language_id.Models(["▁", "▁a", "a", "ab", "b", "bab", "ba"], ["x", "y"])
    models.p[:-1] = [[rng.random() / 8, rng.random() / 8] for _ in range(8)]
    words = ["".join(rng.choices("abc", [5, 5, 1], k=rng.randint(1, 9))) for _ in range(50)]
    found = models.log_p(words)
    for k in range(2):
        p = {piece: models.p[i, k] for piece, i in models.place.items()} | {"c": models.p[-2, k]}
        for word, got in zip(words, found, strict=True):
            assert got[k] == pytest.approx(math.log(_over_all_cuts("▁" + word, p)))
            assert models.log_p_long(word)[k] == pytest.approx(got[k])
    # 200 letters without a space are one word
    long = "".join(rng.choices("ab", k=200))
    assert models.log_p_long(long) == pytest.approx(models.log_p([long])[0])
    assert language_id.Judge(models).predict([long])[0] == [["x", "y"][int(models.log_p([long])[0].argmax())]]


def test_texts_without_letters_have_no_language(spark):
    rows = [(k, "der Hund und die Katze" if k % 2 else "the dog and the cat", "de" if k % 2 else "en") for k in range(40)]
    rows += [(40, None, None), (41, "½ ² Ⅷ 12", "en"), (42, "", None), (42, "der Hund", None), (None, "the cat", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.fit_models(docs, language_id.public_pieces())
    found = {(r[0], r[1]) for r in language_id.predict_languages(docs, models).where("doc_id >= 40 or doc_id is null").collect()}
    assert found == {(40, "und"), (41, "und"), (42, "und"), (42, "de"), (None, "en")}
    nobody = language_id.fit_models(docs.where("false"), ["a"])
    assert {r[1] for r in language_id.predict_languages(docs, nobody).collect()} == {"und"}


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_id.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count() > 0


def test_gradients_of_the_toxicity_network():
    import numpy as np

    net = toxicity.Network()
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    vocabulary, ids = ["", "abc", "clown", "x"], np.random.default_rng(0).integers(0, 4, (5, 3))
    sizes, toxic = np.array([5, 2, 0]), np.array([1, 0, 1])

    def loss() -> float:
        logit = net.logits(net.inputs(vocabulary).astype(np.float64)[ids], sizes)
        return float(np.mean(np.logaddexp(0, logit) - toxic * logit))

    for name, slope in net.gradients(vocabulary, ids, sizes, toxic).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        net.p[name][at] += 0.01
        above = loss()
        net.p[name][at] -= 0.02
        assert (above - loss()) / 0.02 == pytest.approx(float(slope[at]), rel=0.05, abs=2e-4)
        net.p[name][at] += 0.01


def test_toxic_texts_are_found_anywhere(spark):
    rng = random.Random(3)
    plain = ["river", "stone", "walk", "green", "paper", "window", "seven", "cloud", "table", "music"]
    # texts made up for the test; "grubnak" stands for an insult
    make = lambda toxic: " ".join(rng.choice(plain) for _ in range(60)) + " grubnak" * toxic + " " + " ".join(rng.choice(plain) for _ in range(60))
    texts = [make(k % 3 == 0) for k in range(240)]
    network = toxicity.fit([toxicity.words(t) for t in texts], [int(k % 3 == 0) for k in range(240)], rounds=2, steps=60)
    rows = [(1, make(True), "x"), (2, make(False), "x"), (3, None, "x"), (4, "", "x"), (5, "Grubnaks!", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, network).collect()}
    assert scores[1] >= toxicity.THRESHOLD > max(scores[2], scores[3], scores[4])
    assert 1 not in {r.doc_id for r in toxicity.drop_toxic(docs, network).collect()}


def test_token_digests(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "x")], DOCS)
    rows = {r.doc_id: tuple(r)[1:] for r in bpe.token_digests(docs).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert rows[2] == (0, digest(""), digest("")) and rows[1][0] == 2 and rows[1][2] == digest("a b")
