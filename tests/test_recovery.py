"""Commits, loads, bookmarks and stream restarts lose nothing and add nothing twice."""

import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from dimcraft.operators import scd1
from dimcraft.plans import refresh
from dimcraft.sources import schemas
from dimcraft.sources.staging import Staging
from dimcraft.sources.store import TableStore
from dimcraft.sources.tables import read_table, table_path
from dimcraft.spec import EMPLOYEE

VALUES = ["employee_id", "full_name", "department", "salary", "is_active"]


def values(dim):
    return sorted(map(str, dim.select(*[c for c in VALUES if c in dim.columns]).collect()))


def test_writers_of_several_tables_keep_every_commit(spark):
    store = TableStore(spark, tempfile.mkdtemp())

    def write(table):
        return [store.write(table, spark.range(i + 1)).count() for i in range(4)]

    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(write, [f"t{i}" for i in range(6)])) == [[1, 2, 3, 4]] * 6
    assert [TableStore(spark, store.root).read(f"t{i}").count() for i in range(6)] == [4] * 6


def test_a_store_sees_what_another_one_wrote(spark):
    one = TableStore(spark, tempfile.mkdtemp())
    other = TableStore(spark, one.root)
    one.write("t", spark.range(1))
    assert other.read("t").count() == 1
    one.write("t", spark.range(2))
    assert other.read("t").count() == 2


def test_a_load_that_breaks_off_adds_no_row_twice(spark, sf001, monkeypatch):
    staging = Staging(spark, tempfile.mkdtemp(), schemas.EMPLOYEE_EVENTS)
    landed = table_path(sf001, "employee_events")
    monkeypatch.setattr(Staging, "files_path", "/dev/null/unwritable")
    with pytest.raises(Exception):
        staging.load(landed)
    monkeypatch.undo()
    assert staging.read().count() == 0
    assert staging.load(landed) == 1
    assert staging.load(landed) == 0
    assert staging.read().count() == read_table(spark, sf001, "employee_events").count()


def test_refresh_without_a_bookmark_reads_everything(spark, sf001):
    events, store = read_table(spark, sf001, "employee_events"), TableStore(spark, tempfile.mkdtemp())
    early = refresh.upto(events, EMPLOYEE, "2024-12-20 00:00:00")
    store.write(refresh.CURRENT_TABLE, scd1.stamp_audit(scd1.build(early, EMPLOYEE), refresh.now_utc()))
    got = refresh.refresh_current(spark, events, store, "2024-12-31 00:00:00", EMPLOYEE)
    assert values(got) == values(scd1.build(refresh.upto(events, EMPLOYEE, "2024-12-31 00:00:00"), EMPLOYEE))
