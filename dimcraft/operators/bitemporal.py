"""History with two times: when a state was valid, and when it was known.

Each row says that a version, with its values and both its ends, belonged to the history during one stretch of knowledge.
Two range conditions then answer what held at any time as known at any other, without rebuilding anything.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from dimcraft.operators.segments import counted, dealt
from dimcraft.spec import DELETE_OPERATION, OPERATION_RANK, OTHER_OPERATION_RANK, CdcSpec

_OUT_ROWS = 10_000
#: Events of a task.
TASK_ROWS = 200_000


class KeyHistory:
    """The history of one key while its events arrive.

    Events of one source time form a moment.  A moment needs from those before it only the last known values and the last
    event, so an arrival changes its own moment and the following ones until both come out as before.
    """

    def __init__(self, attrs: int):
        self.start = ((None,) * attrs, None)
        self.events: dict[int, dict[tuple, int]] = {}  # moment -> change -> latest delivery
        self.after: dict[int, tuple] = {}  # moment -> last known values, last event
        self.starts: dict[int, tuple | None] = {}  # boundary -> values of the version that starts there, None after a delete
        self.times: list[int] = []
        self.bounds: list[int] = []
        self.versions: dict[int, tuple] = {}  # start -> values, end, known since

    def _moment(self, at: int, known: tuple, last: tuple | None) -> tuple[tuple, bool, tuple | None]:
        """What holds after a moment, whether a version starts or ends in it, and the values of the one that starts last."""
        if len(self.events[at]) == 1:
            (op, *values), = self.events[at]
            known, deleted = tuple([old if value is None else value for value, old in zip(values, known)]), op == DELETE_OPERATION
            bound = deleted or last is None or last[0] or last[1] != known
            return (known, (deleted, known)), bound, None if deleted or not bound else known
        low = lambda values: tuple((value is not None, value) for value in values)
        filled = []
        for (op, *values), seen in sorted(self.events[at].items(), key=lambda e: (e[1], low(e[0]))):
            known = tuple(old if value is None else value for value, old in zip(values, known, strict=True))
            filled.append((OPERATION_RANK.get(op, OTHER_OPERATION_RANK), seen, low((op, *known)), op == DELETE_OPERATION, known))
        bound, opened = False, None
        for *_, deleted, values in sorted(filled):
            if deleted or last is None or last[0] or last[1] != values:
                bound, opened = True, None if deleted else values
            last = (deleted, values)
        return (known, last), bound, opened

    def _append(self, seen: int, at: int, *change) -> Iterator[tuple]:
        """Take an event later than all others, as most are: it changes no moment but its own, and ends the open version at most."""
        before = self.after[self.times[-1]] if self.times else self.start
        self.events[at] = {change: seen}
        self.times.append(at)
        self.after[at], bound, opened = self._moment(at, *before)
        if not bound:
            return
        if self.bounds and (old := self.versions.get(self.bounds[-1])):
            yield *old[0], self.bounds[-1], old[1], old[2], seen
            self.versions[self.bounds[-1]] = (old[0], at, seen)
        self.bounds.append(at)
        self.starts[at] = opened
        if opened:
            self.versions[at] = (opened, None, seen)

    def arrive(self, seen: int, events: list[tuple]) -> Iterator[tuple]:
        """Take the events that arrive at one instant; gives the rows whose stretch of knowledge ends with it."""
        if len(events) == 1 and (not self.times or events[0][0] > self.times[-1]):
            yield from self._append(seen, *events[0])
            return
        touched = set()
        for at, *change in events:
            if at not in self.events:
                self.events[at] = {}
                insort(self.times, at)
            self.events[at][tuple(change)] = seen
            touched.add(at)
        moved = set()
        while touched:
            place = bisect_left(self.times, min(touched))
            before = self.after[self.times[place - 1]] if place else self.start
            while place < len(self.times):
                at = self.times[place]
                touched.discard(at)
                after, bound, opened = self._moment(at, *before)
                if bound != (at in self.starts) or bound and opened != self.starts[at]:
                    moved.add(at)
                    if bound and at not in self.starts:
                        insort(self.bounds, at)
                    elif not bound:
                        del self.bounds[bisect_left(self.bounds, at)], self.starts[at]
                    if bound:
                        self.starts[at] = opened
                if after == self.after.get(at):
                    break
                self.after[at] = before = after
                place += 1
        # A boundary that moves also ends another version: the one that starts at the boundary before it.
        earlier = {self.bounds[place - 1] for at in moved if (place := bisect_left(self.bounds, at))}
        for at in sorted(moved | earlier):
            opened, next_ = self.starts.get(at), bisect_right(self.bounds, at)
            new = opened and (opened, self.bounds[next_] if next_ < len(self.bounds) else None)
            old = self.versions.get(at)
            if old and old[:2] != new:
                yield *old[0], at, old[1], old[2], seen
                del self.versions[at]
            if new and not (old and old[:2] == new):
                self.versions[at] = (*new, seen)

    def rest(self) -> Iterator[tuple]:
        """The rows that are still part of the history."""
        for at, (values, end, since) in self.versions.items():
            yield *values, at, end, since, None


def history(events: DataFrame, spec: CdcSpec) -> DataFrame:
    """``spec.keys``, ``spec.attrs``, ``valid_from``, ``valid_to``, ``known_from`` and ``known_to``.

    At any time k the rows known then are the history that ``scd2.history`` builds from the events that had arrived by k,
    without versions of zero length.  A version that is altered, or goes and returns, gives a row for each stretch.

    Events stream through a task key by key in order of arrival.  A task holds the moments of one key, so memory grows with
    the busiest key.
    """
    keys, attrs = list(spec.keys), list(spec.attrs)
    first = len(keys)
    arrivals = events.select(*keys, F.unix_micros(spec.ingest_ts).alias("_seen"), F.unix_micros(spec.source_ts).alias("_at"), spec.op, *attrs)
    times = ["valid_from", "valid_to", "known_from", "known_to"]
    schema = T.StructType([*[events.schema[c] for c in [*keys, *attrs]], *[T.StructField(c, T.LongType()) for c in times]])

    arrow = to_arrow_schema(schema)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        out = []
        for key, of_key in groupby(rows, key=lambda row: row[:first]):
            found = KeyHistory(len(attrs))
            for seen, together in groupby(of_key, key=lambda row: row[first]):
                out += [(*key, *row) for row in found.arrive(seen, [row[first + 1:] for row in together])]
            out += [(*key, *row) for row in found.rest()]
            if len(out) >= _OUT_ROWS:
                yield _batch(out, arrow)
                out = []
        if out:
            yield _batch(out, arrow)

    # Many short tasks, which end at about the same time; merged ones would leave most cores idle behind the last.
    skew = counted(replace(spec.skew, task_rows=TASK_ROWS), keys, events)
    found = dealt(arrivals, skew, *keys).sortWithinPartitions(*keys, "_seen").mapInArrow(build, schema)
    return found.select(*keys, *attrs, *[F.timestamp_micros(c).alias(c) for c in times])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)],
                                      schema=schema)


def as_first_reported(rows: DataFrame) -> DataFrame:
    """The history as it was known at each instant about that same instant: intervals that never overlap within a key.

    A row holds at an instant that lies in both its intervals, which is from the later of its starts to the earlier of its ends.
    """
    return (rows.withColumns({"valid_from": F.greatest("valid_from", "known_from"), "valid_to": F.least("valid_to", "known_to")})
            .filter("valid_to is null or valid_from < valid_to").drop("known_from", "known_to"))
