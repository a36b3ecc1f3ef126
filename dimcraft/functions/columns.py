"""Scalar column expressions: activity flags, operation ranks, hashes, UTC calendar."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimcraft.spec import ACTIVE_OPERATIONS, DELETE_OPERATION, OPERATION_RANK, OTHER_OPERATION_RANK

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc(ts: str | datetime) -> datetime:
    """A timezone-aware UTC instant from text like '2024-12-31 00:00:00' or a datetime."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00").replace(" UTC", ""))
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def ts_lit(ts: str | datetime) -> Column:
    """A TIMESTAMP literal for an instant; independent of the session time zone."""
    return F.lit(utc(ts))


def is_active(op: str | Column) -> Column:
    """True only for the exact operations 'create' and 'update'; NULL and others give false."""
    return F.coalesce(col(op).isin(*ACTIVE_OPERATIONS), F.lit(False))


def is_delete(op: str | Column) -> Column:
    return F.coalesce(col(op) == F.lit(DELETE_OPERATION), F.lit(False))


def operation_rank(op: str | Column) -> Column:
    """Order of operations tied on source time: delete 1, update 2, create 3, other or NULL 4."""
    expr = F.when(F.lit(False), F.lit(0))
    for name, rank in OPERATION_RANK.items():
        expr = expr.when(col(op) == F.lit(name), F.lit(rank))
    return expr.otherwise(F.lit(OTHER_OPERATION_RANK))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1_000_000.0)


def version_key(keys: list[str], valid_from: str | Column) -> Column:
    """Version key: lower-case hex MD5 of the key columns, '|', and valid_from in epoch microseconds."""
    parts = [col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws("|", *parts, F.unix_micros(col(valid_from)).cast("string")))


def record_hash(key: str | Column, texts: list[str], numbers: list[str]) -> Column:
    """Case-insensitive, delimited record hash including the key.

    MD5 hex of key | UPPER(text) ... | number ..., each NULL part as the empty string.
    The delimiter keeps text from moving across a field boundary unnoticed.
    """
    parts = [F.coalesce(col(key).cast("string"), F.lit(""))]
    parts += [F.coalesce(F.upper(col(c)), F.lit("")) for c in texts]
    parts += [F.coalesce(col(c).cast("string"), F.lit("")) for c in numbers]
    return F.md5(F.concat_ws("|", *parts))


def row_checksum(cols: list[str]) -> Column:
    """Per-row 64-bit hash for control totals; a NULL flag per column keeps (a, NULL) and (NULL, a) apart."""
    flags = F.concat_ws("", *[F.when(col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.xxhash64(*[col(c) for c in cols], flags)


def length_prefixed_key(*parts: str | Column) -> Column:
    """Injective text key: each part as '<length>:<text>' (NULL as '-'), joined by '|'.

    Because every part carries its length, ('ab', '1') and ('a', 'b1') differ.
    """
    pieces = []
    for p in parts:
        text = col(p).cast("string")
        pieces.append(F.when(text.isNull(), F.lit("-"))
                      .otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.concat_ws("|", *pieces)


def norm_label(c: str | Column) -> Column:
    """Grouping label: trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(col(c)))


def valid_at(valid_from: str | Column, valid_to: str | Column, ts: Column) -> Column:
    """Half-open containment: valid_from <= ts < valid_to, a NULL valid_to being open."""
    return (col(valid_from) <= ts) & (col(valid_to).isNull() | (col(valid_to) > ts))


def differs(a: list[Column], b: list[Column]) -> Column:
    """NULL-safe inequality of two column lists."""
    out = F.lit(False)
    for x, y in zip(a, b):
        out = out | ~x.eqNullSafe(y)
    return out
