"""Normalization of phone numbers and postal addresses as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Street-type words and their postal abbreviations, applied to the last word of a street line.
STREET_SUFFIXES = {"STREET": "ST", "AVENUE": "AVE", "ROAD": "RD", "LANE": "LN", "BOULEVARD": "BLVD", "COURT": "CT"}


def collapse_upper(c: Column) -> Column:
    """Trimmed, runs of white space made one space, upper-cased."""
    return F.upper(F.regexp_replace(F.trim(c), r"\s+", " "))


def street(c: Column) -> Column:
    s = collapse_upper(c)
    for word, abbr in STREET_SUFFIXES.items():
        s = F.regexp_replace(s, rf"(^|\s){word}$", rf"$1{abbr}")
    return s


def postal_code5(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(r"^[0-9]{5}(-[0-9]{4})?$"), F.substring(t, 1, 5))


def phone_parts(raw: Column) -> tuple[Column, Column, Column]:
    """(digits before the extension, extension digits or NULL, whether it starts with '+').

    The extension is whatever follows the first letter 'x' in any case.
    """
    pos = F.locate("x", F.lower(raw))
    head = F.when(pos > 0, F.substr(raw, F.lit(1), pos - 1)).otherwise(raw)
    ext = F.when(pos > 0, F.nullif(F.regexp_replace(F.substr(raw, pos + 1), r"[^0-9]", ""), F.lit("")))
    digits = F.regexp_replace(head, r"[^0-9]", "")
    return digits, ext, F.startswith(F.trim(raw), F.lit("+"))
