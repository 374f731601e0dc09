"""Finding license statements in texts with ordered signature rules.

Rules are regular expressions over the lower-cased bytes of a text. Each is
tried only where its keywords occur. Detections overlap: "gnu lesser general
public license" also holds "general public license". They are resolved by
priority: a detection goes if a rule of higher priority, or a longer one of the
same priority, covers it. Plain phrases are counted beside the rules, by words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shipshape.llm.tables import map_rows, read

#: Phrases that name a license family wherever their words stand together.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

#: Public licenses: label, keywords of which every spelling of the name holds one, pattern of the name. A space in a
#: pattern stands for any white space.
LICENSES = [
    ("0bsd", "bsd", r"0bsd|bsd zero[- ]clause"),
    ("afl-3.0", "academic", r"academic free(?: software)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public"),
    ("apache-1.1", "apache", r"apache software license,? (?:version |v)?1\.1"),
    ("apache-2.0", "apache", r"apache(?: software)?(?:[- ]license,?)?[- ](?:version |v)?2(?:\.0)?"),
    ("artistic-1.0", "artistic", r"artistic(?: license)?[- ](?:version |v)?1(?:\.0)?"),
    ("artistic-2.0", "artistic", r"artistic(?: license)?[- ](?:version |v)?2(?:\.0)?"),
    ("beerware", "beer", r"beer-?ware"),
    ("blessing", "sqlite", r"sqlite blessing"),
    ("bsd", "bsd", r"bsd"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|(?:2|two)[- ]clause) bsd|bsd[- ](?:2|two)[- ]clause"),
    ("bsd-3-clause", "bsd", r"(?:modified|new|revised|(?:3|three)[- ]clause) bsd|bsd[- ](?:3|three)[- ]clause"),
    ("bsd-4-clause", "bsd", r"(?:original|old|(?:4|four)[- ]clause) bsd|bsd[- ](?:4|four)[- ]clause"),
    ("bsl-1.0", "boost", r"boost software"),
    ("busl-1.1", "business source", r"business source"),
    ("cc0-1.0", "cc0", r"cc0(?:[- ]1\.0)?(?: universal)?"),
    ("cddl-1.0", "common development", r"common development and distribution"),
    ("cecill-2.1", "cecill", r"cecill(?:[- ]?v?2(?:\.1)?)?"),
    ("cpal-1.0", "common public attribution", r"common public attribution"),
    ("cpl-1.0", "common public", r"common public(?! attribution)"),
    ("ecl-2.0", "educational community", r"educational community"),
    ("elastic-2.0", "elastic", r"elastic(?: license)?[- ](?:version |v)?2(?:\.0)?"),
    ("epl-1.0", "eclipse", r"eclipse public(?: license)?(?:,? -? ?(?:version |v ?)?1(?:\.0)?)"),
    ("epl-2.0", "eclipse", r"eclipse public(?: license)?(?:,? -? ?(?:version |v ?)?2(?:\.0)?)?"),
    ("eupl-1.2", "european union", r"european union public"),
    ("fair", "fair", r"fair"),
    ("gfdl-1.3", "free documentation", r"(?:gnu )?free documentation"),
    ("gpl-1.0", "general public", r"(?:gnu )?general public license,? (?:version |v)1(?:\.0)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public license,? (?:as published by the free software foundation; )?(?:either )?(?:version |v)2(?:\.0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public license,? (?:as published by the free software foundation,? )?(?:either )?(?:version |v)3(?:\.0)?"),
    ("hpnd", "historical permission", r"historical permission notice and disclaimer"),
    ("ipl-1.0", "ibm", r"ibm public"),
    ("isc", "isc", r"isc"),
    ("lgpl-2.0", "library general", r"(?:gnu )?library general public"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public license,? (?:version |v)2(?:\.1)?"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public(?: license,? (?:version |v)3(?:\.0)?)?"),
    ("lppl-1.3c", "latex", r"latex project public"),
    ("mit", "mit|expat", r"(?:mit|expat)(?:[/ ](?:x11|expat))?"),
    ("mit-0", "mit", r"mit[- ](?:0|no attribution)"),
    ("mpl-1.1", "mozilla", r"mozilla public license,? (?:version |v\.? ?)?1\.[01]"),
    ("mpl-2.0", "mozilla", r"mozilla public(?: license,? (?:version |v\.? ?)?2(?:\.0)?)?"),
    ("ms-pl", "microsoft", r"microsoft public"),
    ("ms-rl", "microsoft", r"microsoft reciprocal"),
    ("mulan-psl-2.0", "mulan", r"mulan (?:psl|permissive software)"),
    ("ncsa", "illinois", r"university of illinois(?:/ncsa)? open source"),
    ("odbl-1.0", "open|odbl", r"open database|odbl"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution"),
    ("ofl-1.1", "open font", r"(?:sil )?open font"),
    ("openssl", "openssl", r"openssl"),
    ("osl-3.0", "open software", r"open software"),
    ("pddl-1.0", "public domain dedication", r"public domain dedication and"),
    ("php-3.01", "php", r"php"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf-2.0", "python software", r"python software foundation"),
    ("qpl-1.0", "q public", r"q public"),
    ("rpl-1.5", "reciprocal public", r"reciprocal public"),
    ("ruby", "ruby", r"ruby"),
    ("sleepycat", "sleepycat", r"sleepycat"),
    ("sspl-1.0", "server side public", r"server side public"),
    ("unicode-3.0", "unicode", r"unicode"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl-1.0", "universal permissive", r"universal permissive"),
    ("vim", "vim", r"vim"),
    ("w3c", "w3c", r"w3c(?: software)?"),
    ("wtfpl", "wtfpl|want", r"wtfpl|do what the f\S+ you want to public"),
    ("x11", "x11", r"x11"),
    ("zlib", "zlib", r"zlib(?:/libpng)?"),
    ("zpl-2.1", "zope", r"zope public"),
]

#: Short names that only a license has: label, keywords, pattern. {3.0} stands for that version in any spelling, and
#: {3.0?} also for no version.
SHORT_NAMES = [
    ("afl-3.0", "afl", "afl{3.0}"),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl{3.0?}"),
    ("bsd-2-clause", "bsd", "bsd[- ]?2(?:[- ]clause)?|(?:2|two)[- ]clause bsd"),
    ("bsd-3-clause", "bsd", "bsd[- ]?3(?:[- ]clause)?|(?:3|three)[- ]clause bsd"),
    ("bsl-1.0", "bsl", "bsl{1.0}"),
    ("busl-1.1", "bsl|busl", "bu?sl{1.1}"),
    ("cc0-1.0", "cc0", "cc0{1.0?}"),
    ("cddl-1.0", "cddl", "cddl{1.0?}"),
    ("cpal-1.0", "cpal", "cpal{1.0?}"),
    ("cpl-1.0", "cpl", "cpl{1.0}"),
    ("ecl-2.0", "ecl", "ecl{2.0}"),
    ("elastic-2.0", "elv2", "elv2"),
    ("epl-1.0", "epl", "epl{1.0}"),
    ("epl-2.0", "epl", "epl{2.0}"),
    ("eupl-1.2", "eupl", "eupl{1.2?}"),
    ("gfdl-1.3", "gfdl|gnu fdl", "(?:gfdl|gnu fdl){1.3?}"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gpl-1.0", "gpl", "(?:gnu )?gpl{1.0}"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl{2.0}"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl{3.0}"),
    ("lgpl-2.0", "lgpl", "(?:gnu )?lgpl{2.0}"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl{2.1}"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl{3.0?}"),
    ("lppl-1.3c", "lppl", "lppl(?:[- ]?v?1[.]3c?)?"),
    ("mpl-1.1", "mpl", "mpl{1.1}"),
    ("mpl-2.0", "mpl", "mpl{2.0?}"),
    ("ms-pl", "ms-pl", "ms-pl"),
    ("ms-rl", "ms-rl", "ms-rl"),
    ("ncsa", "ncsa", "(?:uiuc/)?ncsa"),
    ("odbl-1.0", "odbl", "odbl{1.0?}"),
    ("odc-by-1.0", "odc-by|odc by", "odc[- ]by{1.0?}"),
    ("ofl-1.1", "ofl", "(?:sil )?ofl{1.1?}"),
    ("osl-3.0", "osl", "osl{3.0}"),
    ("pddl-1.0", "pddl", "pddl{1.0?}"),
    ("psf-2.0", "psf", "psf{2.0}|psfl"),
    ("qpl-1.0", "qpl", "qpl{1.0}"),
    ("rpl-1.5", "rpl", "rpl{1.5}"),
    ("sspl-1.0", "sspl", "sspl{1.0?}"),
    ("upl-1.0", "upl", "upl{1.0}"),
    ("zpl-2.1", "zpl", "zpl{2.1}"),
]

#: Creative Commons licenses: the parts in the label, and in the long name after "attribution".
COMMONS = [
    ("by", ""),
    ("by-nc", "[- ]non-?commercial"),
    ("by-nc-nd", "[- ]non-?commercial[- ]no-?deriv(?:ative)?s?"),
    ("by-nc-sa", "[- ]non-?commercial[- ]share-?alike"),
    ("by-nd", "[- ]no-?deriv(?:ative)?s?"),
    ("by-sa", "[- ]share-?alike"),
]
#: Their versions; a name without one means the last.
COMMONS_VERSIONS = ["1.0", "2.0", "2.1", "2.5", "3.0", "4.0?"]
for _parts, _long in COMMONS:
    for _number in COMMONS_VERSIONS:
        _label, _end = f"cc-{_parts}-{_number.rstrip('?')}", f"{{{_number}}}(?: international| unported| generic)?"
        _short = "(?:cc|creative commons)[- ]" + _parts.replace("-", "[- ]")
        LICENSES.append((_label, "commons attribution", f"creative commons attribution{_long}{_end}"))
        SHORT_NAMES.append((_label, "cc by|cc-by|commons by|commons-by", _short + _end))

#: Ways to state a license, from the surest: priority, certainty, keyword, pattern around the name or label. A name
#: with a version may stand alone in the last form, but only in a text that speaks of licenses.
FORMS = [
    (4, 1.0, "spdx", r"spdx-license-identifier:[ \t]*\(?{label}(?:-only|-or-later|\+)?"),
    (3, 0.95, "under", r"(?:licen[sc]ed|released|distributed|available|provided|published)(?: \w+)? under (?:the )?(?:terms of (?:the )?)?(?:{name})(?: licen[sc]e)?"),
    (2, 0.9, "", r"(?:see|read|accept|subject to|governed by|terms of|permitted by) (?:the )?(?:{name})(?: licen[sc]e)"),
    (1, 0.8, "licen", r"(?:{name})(?: licen[sc]e)"),
]
#: Ways to state one by its short name, which needs no word "license" after it where the words before tell enough.
SHORT_FORMS = [
    FORMS[1],
    (2, 0.9, "", r"(?:see|read|accept|subject to|governed by|terms of|permitted by|licen[sc]e:) (?:the )?(?:{name})(?: licen[sc]e)?"),
    FORMS[3],
]
PHRASE_CERTAINTY = 0.7

_WORD = b"0-9a-z\\x80-\\xff"
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass(frozen=True)
class Rule:
    """One signature: what it detects, how much it counts, what must occur (a keyword and one of several), and its pattern."""

    label: str
    priority: int
    certainty: float
    keyword: bytes
    names: frozenset[bytes]
    pattern: re.Pattern[bytes]


def _bounded(pattern: bytes) -> re.Pattern[bytes]:
    return re.compile(b"(?<![" + _WORD + b"])(?:" + pattern + b")(?![" + _WORD + b"])")


def _version(match: re.Match[str]) -> str:
    """Pattern of a version, as in "v3", "-3.0" or ", version 3"; where none is needed, no other one may follow."""
    (major, minor), before = match[1].split("."), r",? ?-?(?:version |v[.]? ?)?"
    number = before + major + ("(?:[.]0)?" if minor == "0" else f"[.]{minor}") + r"(?![.]?\d)(?:[+]|[- ](?:only|or[- ]later))?"
    return f"(?:{number}|(?!{before}\\d[.]\\d))" if match[2] else f"(?:{number})"


def _rule(label: str, priority: int, certainty: float, keyword: str, names: str, pattern: str) -> Rule:
    pattern = re.sub(r"\{(\d[.]\d)(\??)\}", _version, pattern).replace(" ?", r"\s*").replace(" ", r"\s+")
    return Rule(label, priority, certainty, keyword.encode(), frozenset(names.encode().split(b"|")), _bounded(pattern.encode()))


def signature_rules() -> list[Rule]:
    """Every license in every form, from the highest priority down."""
    rules = []
    for priority, certainty, keyword, form in FORMS:
        for label, own, name in LICENSES:
            ended = form.removesuffix("?") + "?" * (priority == 3 or "license" in name)  # unless the name holds that word
            text = (form if priority == 4 else ended).replace("{name}", name).replace("{label}", re.escape(label))
            rules.append(_rule(label, priority, certainty, keyword, keyword if priority == 4 else own, text))
    for priority, certainty, keyword, form in SHORT_FORMS:
        rules += [_rule(label, priority, certainty, keyword, own, form.replace("{name}", name)) for label, own, name in SHORT_NAMES]
    return sorted(rules, key=lambda rule: -rule.priority)


RULES = signature_rules()
_KEYWORDS = sorted({k for r in RULES for k in (r.keyword, *r.names)})
_PHRASES = [(_bounded((b"[^" + _WORD + b"]+").join(p.encode().split())), p.encode().split()[-1], label) for p, label in PHRASES]


def detections(text: bytes) -> list[tuple[int, int, str, float]]:
    """(start, end, label, certainty) of the license statements in a lower-cased text, overlaps resolved."""
    flat = b" ".join(text.split())
    there = {k for k in _KEYWORDS if k in flat}
    found = [
        (-rule.priority, match.start() - match.end(), match.start(), match.end(), rule.label, rule.certainty)
        for rule in RULES
        if rule.keyword in there and not there.isdisjoint(rule.names)
        for match in rule.pattern.finditer(text)
    ]
    kept: list[tuple[int, int, str, float]] = []
    starts = ends = np.zeros(0, np.int64)
    for _, _, start, end, label, certainty in sorted(found):
        if not ((starts <= start) & (ends >= end)).any():
            kept.append((start, end, label, certainty))
            starts, ends = np.append(starts, start), np.append(ends, end)
    return sorted(kept)


def scan(text: bytes | None) -> dict[str, object]:
    """Words, phrase places and license labels of one text; A-Z count as lower case."""
    text = (text or b"").lower()
    begins = _IS_WORD[np.frombuffer(text, np.uint8)]
    begins[1:] &= ~begins[:-1].copy()
    places, base = [], set()
    for pattern, last, label in _PHRASES:
        if last in text:
            at = [m.start() for m in pattern.finditer(text)]
            places += at
            base |= {label} if at else set()
    found = detections(text)
    return {
        "n_words": int(begins.sum()),
        "n_base": len(places),
        "first_word": int(begins[: min(places)].sum()) if places else None,
        "last_word": int(begins[: max(places)].sum()) if places else None,
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | {f[2] for f in found})),
        "score": max([f[3] for f in found] + [PHRASE_CERTAINTY * bool(places)]),
    }


_SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every document (doc_id, text); null texts count as empty.

    ``n_base`` counts the places of plain phrases, ``first_word`` and
    ``last_word`` are the first and last of them in words from 0 (null if there
    is none), ``labels`` holds those of phrases and of signature rules, and
    ``score`` is the certainty of the surest statement.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rows(columns: list[list]) -> dict[str, list]:
        found = [scan(t) for t in columns[1]]
        return {"doc_id": columns[0]} | {k: [f[k] for f in found] for k in found[0]}

    return map_rows(docs.selectExpr("doc_id", "cast(text as binary) as text"), rows, f"doc_id {kind}, {_SCHEMA}")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in every document."""
    return scan_licenses(read(spark, folder, "documents"))
