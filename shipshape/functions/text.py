"""Text features of passenger records: honorific titles and cabin decks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipshape.functions.columns import col_of

# The title is the text between the first comma of a name and the next full stop.
TITLE_PATTERN = r",\s*([^.]*)\."

# Synonyms recoded before the allow-list is applied.
TITLE_SYNONYMS = {"Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"}

# Titles kept as they are; every other title, or none, becomes the catch-all.
COMMON_TITLES = ("Mr", "Miss", "Mrs", "Master")
RARE_TITLE = "Rare"

# Deck given to rows whose cabin is missing or empty.
UNKNOWN_DECK = "Unknown"

# Leading or trailing white space in any script, tabs included.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_space(c: str | Column) -> Column:
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def first_capture(c: str | Column, pattern: str) -> Column:
    """First capture group of ``pattern``, trimmed; NULL when there is no match or it is empty."""
    c = col_of(c)
    matched = F.regexp_extract(c, pattern, 0) != F.lit("")
    token = strip_space(F.regexp_extract(c, pattern, 1))
    return F.when(matched, F.nullif(token, F.lit("")))


def title_token(name: str | Column) -> Column:
    """Raw title token of a ``Surname, Title. Given`` name."""
    return first_capture(name, TITLE_PATTERN)


def normalize_title(token: str | Column) -> Column:
    """Recode synonyms, keep the common titles, map everything else (NULL too) to Rare."""
    token = col_of(token)
    mapping = F.create_map(*[F.lit(x) for kv in TITLE_SYNONYMS.items() for x in kv])
    recoded = F.coalesce(F.try_element_at(mapping, token), token)
    return F.when(recoded.isin(*COMMON_TITLES), recoded).otherwise(F.lit(RARE_TITLE))


def title(name: str | Column) -> Column:
    """The normalised title of a name; one that is spelled as expected is looked up without being trimmed."""
    known = {t: t for t in COMMON_TITLES} | TITLE_SYNONYMS
    mapping = F.create_map(*[F.lit(x) for kv in known.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, F.regexp_extract(col_of(name), TITLE_PATTERN, 1)), normalize_title(title_token(name)))


def deck(cabin: str | Column) -> Column:
    """First character of the cabin list, or Unknown when the cabin is missing or empty."""
    first = F.nullif(F.substring(col_of(cabin), 1, 1), F.lit(""))
    return F.coalesce(first, F.lit(UNKNOWN_DECK))


def presence_flag(c: str | Column) -> Column:
    """1 when the value is present (an empty string counts), else 0."""
    return col_of(c).isNotNull().cast("long")
