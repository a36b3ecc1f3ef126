"""Small change logs built by the tests: the documented samples and an edge-case feed."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from dimcraft.sources import schemas

UTC = timezone.utc


def t(s: str) -> datetime:
    return datetime.fromisoformat(s).replace(tzinfo=UTC)


# Six full-image change events of two employees (source time doubles as ingest time).
FULL_SAMPLE = [
    (101, "Alice Johnson", "Engineering", 75000, "create", "2024-01-10 09:00"),
    (102, "Bob Smith", "Sales", 65000, "create", "2024-01-12 10:00"),
    (101, "Alice Johnson", "Engineering", 85000, "update", "2024-02-15 14:00"),
    (101, "Alice Johnson", "Engineering", 85000, "delete", "2024-03-01 08:00"),
    (101, "Alice Johnson", "Platform", 95000, "update", "2024-03-20 11:00"),
    (102, "Bob Smith", "Marketing", 72000, "update", "2024-04-05 16:00"),
]

# The same changes as a sparse feed: updates carry only changed columns, the delete only the key.
SPARSE_SAMPLE = [
    (101, "Alice Johnson", "Engineering", 75000, "create", "2024-01-10 09:00"),
    (102, "Bob Smith", "Sales", 65000, "create", "2024-01-12 10:00"),
    (101, None, None, 85000, "update", "2024-02-15 14:00"),
    (101, None, None, None, "delete", "2024-03-01 08:00"),
    (101, None, "Platform", 95000, "update", "2024-03-20 11:00"),
    (102, None, "Marketing", None, "update", "2024-04-05 16:00"),
]


def day(n: int) -> datetime:
    return datetime(2024, 1, n, tzinfo=UTC)


# One case per key: redelivery, late column owner, no-op, double delete, reactivation, moved
# version start, tied updates, tied update and delete, tied create and update, delete only,
# create after its update, unknown operation.  (key, name, dept, salary, op, source day, ingest day)
EDGE_FEED = [
    (1, "Ann", "Ops", 10, "create", 1, 1), (1, "Ann", "Ops", 10, "create", 1, 2),
    (2, "Ben", "Ops", 10, "create", 1, 1), (2, None, None, 30, "update", 5, 5), (2, None, "Law", None, "update", 3, 8),
    (3, "Cy", "Ops", 10, "create", 1, 1), (3, None, None, 10, "update", 3, 3),
    (4, "Di", "Ops", 10, "create", 1, 1), (4, None, None, None, "delete", 4, 4), (4, None, None, None, "delete", 6, 6),
    (5, "Ed", "Ops", 10, "create", 1, 1), (5, None, None, None, "delete", 3, 3), (5, None, None, None, "update", 5, 5),
    (6, "Flo", "Ops", 10, "create", 1, 1), (6, None, None, 20, "update", 5, 5), (6, None, None, 20, "update", 3, 8),
    (7, "Gus", "Ops", 10, "create", 1, 1), (7, None, None, 20, "update", 3, 3), (7, None, "Law", None, "update", 3, 4),
    (8, "Hal", "Ops", 10, "create", 1, 1), (8, None, None, 20, "update", 3, 3), (8, None, None, None, "delete", 3, 4),
    (9, "Ivy", "Ops", 10, "create", 1, 1), (9, None, None, 20, "update", 1, 2),
    (10, None, None, None, "delete", 2, 2),
    (11, None, None, 20, "update", 3, 3), (11, "Jo", "Ops", 10, "create", 1, 7),
    (12, "Kit", "Ops", 10, "create", 1, 1), (12, None, None, 20, "merge", 3, 3),
]


def events_df(spark, rows, sparse: bool = False):
    """Rows of (key, name, dept, salary, op, source[, ingest]) as a change log with the declared schema."""
    out = []
    for r in rows:
        if len(r) == 6:
            k, n, d, s, op, src = r
            src_t = t(src)
            ing_t = src_t
        else:
            k, n, d, s, op, src, ing = r
            src_t, ing_t = day(src), day(ing)
        out.append((k, n, d, s, op, src_t, ing_t, "test", 1))
    df = spark.createDataFrame(out, schemas.EMPLOYEE_EVENTS)
    return df.drop("_de_batch_id") if sparse else df
