"""Column roles of a change log and the knobs that steer skew handling."""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class SkewPolicy:
    """How the per-key window operators split keys that carry too many events.

    A key with more than ``hot_key_rows`` events is cut into time segments of
    ``segment_seconds`` of source time.  Each segment is windowed in its own
    task, and small per-segment summaries carry state (last known values,
    previous event, next boundary) across segment edges, so no single task has
    to sort all events of a hot key.  The list of hot keys is broadcast; its
    size is bounded by ``total_rows / hot_key_rows``.  ``hot`` names those keys
    where they have been counted before (see ``segments.counted``), and ``rows``
    how many rows were counted.  Logs of many rows are dealt to so many tasks that
    each has about ``task_rows``, which keeps the memory of a task the same however
    long the log is.
    """

    hot_key_rows: int = 1_000_000
    segment_seconds: int = 7 * 24 * 3600
    hot: tuple[tuple, ...] | None = None
    rows: int = 0
    task_rows: int = 500_000


@dataclass(frozen=True)
class CdcSpec:
    """Names the roles of the columns of a change log.

    keys       business key columns
    attrs      tracked attribute columns
    op         operation column (``create``, ``update``, ``delete``)
    source_ts  time of the change at the source; orders events
    ingest_ts  time the event landed; selects batches and breaks ties
    sparse     True when an update carries only changed columns (NULL = unchanged)
    tie_order  how the history orders events at one source time: "operation"
               (delete, update, create, other, then arrival) or "arrival"
    """

    keys: tuple[str, ...] = ("employee_id",)
    attrs: tuple[str, ...] = ("full_name", "department", "salary")
    op: str = "_de_source_operation"
    source_ts: str = "_de_source_datetime"
    ingest_ts: str = "_de_ingested_datetime"
    sparse: bool = False
    tie_order: str = "operation"
    skew: SkewPolicy = field(default_factory=SkewPolicy)

    @property
    def event_columns(self) -> list[str]:
        return [*self.keys, *self.attrs, self.op, self.source_ts, self.ingest_ts]

    def with_attrs(self, *attrs: str) -> "CdcSpec":
        return replace(self, attrs=tuple(attrs))

    def with_skew(self, skew: SkewPolicy) -> "CdcSpec":
        return replace(self, skew=skew)


# Operations that leave a key active in the current-state dimension.
ACTIVE_OPERATIONS = ("create", "update")
# The operation that closes a version.
DELETE_OPERATION = "delete"
# Order of operations that share a source time in the history build:
# a delete sorts first, then update, then create, then anything else.
OPERATION_RANK = {"delete": 1, "update": 2, "create": 3}
OTHER_OPERATION_RANK = 4

EMPLOYEE = CdcSpec()
EMPLOYEE_SPARSE = replace(EMPLOYEE, sparse=True)
POSITION = CdcSpec(attrs=("position_id", "job_title", "location", "manager_id", "fte"))
