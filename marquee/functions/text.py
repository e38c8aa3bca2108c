"""Movie titles, variant keys, slugs, matching keys and language groups.

A variant is one title in one format and language, keyed ``Title [2D | Hindi]``.
Everything here is a column expression except the Unicode compatibility
decomposition (NFKD) behind the matching key, which Spark lacks; that step
runs as an Arrow-batched pandas UDF and should only be applied to a distinct
set of names.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whitespace as Python's str.strip() sees it: Unicode White_Space plus the
# four ASCII separator controls.
_WS = r"[\s\x1c-\x1f]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"

# Variant key: title '[' format '|' language ']' at the end of the text.
VARIANT_KEY_PATTERN = r"(?dU)^(.*)\[(.+?)\|\s*(.+?)\]$"

# Matching-key removals, applied in this order: bracket groups, years
# 1900-2099 as whole words, and a trailing "Box Office..." tail.
BRACKET_GROUP_PATTERN = r"(?dU)\s*\[.*?\]"
YEAR_PATTERN = r"(?U)\b(19|20)\d{2}\b"
BOX_OFFICE_TAIL_PATTERN = r"(?idU)\s+Box Office.*$"

# Languages grouped as South.
SOUTH_LANGUAGES = ("Tamil", "Telugu", "Malayalam", "Kannada", "Tulu")

# Format tag of stand-in keys for movie-feed titles without a match.
FALLBACK_FORMAT = "District"


def utrim(col: Column) -> Column:
    """Trim leading and trailing Unicode whitespace (Spark's trim only strips spaces)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def compose_variant_key(title: Column, fmt: Column, language: Column) -> Column:
    """Venue-feed key: title plus the non-empty trimmed format and language.

    A missing title reads as ``Unknown``; with no format and no language the
    key is the bare title.
    """
    title = F.coalesce(title, F.lit("Unknown"))
    fmt = utrim(F.coalesce(fmt, F.lit("")))
    language = utrim(F.coalesce(language, F.lit("")))
    suffix = F.concat_ws(" | ", F.nullif(fmt, F.lit("")), F.nullif(language, F.lit("")))
    return F.when(suffix == "", title).otherwise(F.concat(title, F.lit(" ["), suffix, F.lit("]")))


def fallback_variant_key(movie: Column, language: Column) -> Column:
    """Stand-in key ``Title [District | language]``; a blank language reads ``Unknown``.

    The title is used as given (not trimmed; an empty title stays empty);
    a null title reads ``Unknown``.
    """
    title = F.coalesce(movie, F.lit("Unknown"))
    lang = utrim(F.coalesce(language, F.lit("")))
    lang = F.when(lang == "", F.lit("Unknown")).otherwise(lang)
    return F.concat(title, F.lit(f" [{FALLBACK_FORMAT} | "), lang, F.lit("]"))


def split_variant_key(key: Column) -> tuple[Column, Column, Column]:
    """(name, format, language) of a variant key, each trimmed.

    A key without the bracketed ``format | language`` tail is all name, with
    empty format and language; a three-part tail leaves the last two parts in
    the language.
    """
    k = utrim(key)
    matched = k.rlike(VARIANT_KEY_PATTERN)

    def part(i: int) -> Column:
        return utrim(F.regexp_extract(k, VARIANT_KEY_PATTERN, i))

    name = F.when(matched, part(1)).otherwise(k)
    fmt = F.when(matched, part(2)).otherwise(F.lit(""))
    language = F.when(matched, part(3)).otherwise(F.lit(""))
    return name, fmt, language


def title_slug(name: Column) -> Column:
    """URL slug: lowercase, runs outside a-z0-9 become '-', edges stripped.

    Accents are not folded, so a name with no ASCII letters or digits gives ''.
    """
    return F.btrim(F.regexp_replace(F.lower(name), "[^a-z0-9]+", "-"), F.lit("-"))


def _nfkd_ascii(values: pd.Series) -> pd.Series:
    return values.map(
        lambda s: None if s is None else unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    )


nfkd_ascii = F.pandas_udf(_nfkd_ascii, T.StringType())


def title_match_key(name: Column) -> Column:
    """Accent- and year-insensitive key used to match titles across feeds.

    Removes bracket groups, years and a box-office tail, decomposes (NFKD),
    drops non-ASCII, lowercases, turns symbols into spaces and collapses them.
    A title made only of a year gives ''.
    """
    stripped = F.regexp_replace(name, BRACKET_GROUP_PATTERN, "")
    stripped = F.regexp_replace(stripped, YEAR_PATTERN, "")
    stripped = F.regexp_replace(stripped, BOX_OFFICE_TAIL_PATTERN, "")
    ascii_only = nfkd_ascii(stripped)
    spaced = F.regexp_replace(F.lower(ascii_only), "[^a-z0-9]", " ")
    return F.btrim(F.regexp_replace(spaced, r"\s+", " "), F.lit(" "))


def language_group(language: Column) -> Column:
    """Hindi, English, South or Other for a language label.

    Only exactly ``Hindi`` is Hindi; English is any label whose lowercase form
    starts with ``english`` or ends with `` english``; South is an exact
    southern language name.
    """
    lang = utrim(F.coalesce(language, F.lit("")))
    low = F.lower(lang)
    english = (low != "") & (low.startswith("english") | low.endswith(" english"))
    return (
        F.when(lang == "Hindi", F.lit("Hindi"))
        .when(english, F.lit("English"))
        .when(lang.isin(*SOUTH_LANGUAGES), F.lit("South"))
        .otherwise(F.lit("Other"))
    )
