"""Matching of people, against a comparison of all pairs."""

import random
from datetime import datetime, timedelta, timezone

from dimcraft.operators import graphs, people
from dimcraft.plans import people as jobs
from dimcraft.sources import schemas
from dimcraft.sources.tables import read_table


def one_apart(a, b):
    """Whether two names are equal or differ by one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def plain_persons(rows):
    """The smallest record that each record reaches, from comparing all pairs."""
    person = {r.record_id: r.record_id for r in rows}
    known = [(r, {("p", r.phone_e164)} - {("p", None)} | ({(r.street_norm, r.postal_code5)} if r.street_norm and r.postal_code5 else set()))
             for r in rows if r.name]
    pairs = [(a.record_id, b.record_id) for i, (a, x) in enumerate(known) for b, y in known[:i]
             if x & y and one_apart(a.name.lower(), b.name.lower())]
    while True:
        changed = False
        for a, b in pairs:
            least = min(person[a], person[b])
            changed |= person[a] != least or person[b] != least
            person[a] = person[b] = least
        if not changed:
            return person


def test_persons_equal_those_of_all_pairs(spark, sf001, sf01):
    for folder in (sf001, sf01):
        rows = people.standardized(read_table(spark, folder, "person_records"), read_table(spark, folder, "reference_codes")).collect()
        got = jobs.match_people(spark, folder).collect()
        assert {r.record_id: r.person_id for r in got} == plain_persons(rows) and len(got) == len(rows)
    systems = {}
    for r in got:
        systems.setdefault(r.person_id, []).append(r.source_system)
    assert all((r.person_records, r.person_systems) == (len(systems[r.person_id]), len(set(systems[r.person_id]))) for r in got)


def made_up(spark, rows):
    """Made-up people: (id, system, name, phone, street, postal code, days)."""
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    full = [(i, system, name, phone, street, "Town", "tx" if street else None, code, start + timedelta(days=days))
            for i, system, name, phone, street, code, days in rows]
    codes = spark.createDataFrame([("state", "TX", "Texas", None), ("dial_code", "1", "US", None)], schemas.REFERENCE_CODES)
    return people.standardized(spark.createDataFrame(full, schemas.PERSON_RECORDS), codes)


def test_a_shared_office_number_keeps_people_apart(spark):
    rng = random.Random(2)
    names = ["".join(rng.choice("abcdef") for _ in range(5)) for _ in range(300)] + ["Ann", " ANN ", "an", "Anne", "Anéw", "Anew", "", None, "a", "b"]
    records = made_up(spark, [(i, "s", name, "(415) 555-0100" if i % 2 else "+1 415.555.0100 x7", None, None, 0) for i, name in enumerate(names)])
    got = {r.record_id: r.person_id for r in people.matched(records).collect()}
    assert got == plain_persons(records.collect())


def test_best_details_come_from_the_newest_usable_record(spark):
    records = made_up(spark, [
        (1, "b", "Jo  Doe", "415 555 0101", "1 Oak Street", "75001", 1), (2, "a", "jo doe", "415-555-0101", "2 Oak Road", "bad", 5),
        (3, "a", "Jo Do", "+1 (415) 555 0101", None, None, 5), (4, "c", None, "12", None, None, 9)])
    got = {r.person_id: r for r in people.best_details(people.matched(records)).collect()}
    assert got.keys() == {1, 4}
    assert tuple(got[1]) == (1, "Jo Do", "+14155550101", "1 OAK ST", "TOWN", "TX", "75001", ["a", "b"], 3)
    assert tuple(got[4]) == (4, None, None, None, None, None, None, ["c"], 1)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    chain, star = [(i, i + 1) for i in range(1000, 1400)], [(2000, 2000 + i) for i in range(1, 300)]
    ring = [(5000 + i, 5000 + (i * 7 + 1) % 50) for i in range(50)]
    edges = [pair if rng.random() < 0.5 else pair[::-1] for pair in [*chain, *star, *ring, (7, 7), (9, 8), (8, 9)]]
    rng.shuffle(edges)
    got = {r.node: r.component for r in graphs.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {}
    for a, b in edges:
        if a != b:
            want |= {a: a, b: b} | want
    for _ in range(500):
        for a, b in edges:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    assert got == want
    assert graphs.components(spark.createDataFrame([], "a long, b long")).count() == 0
