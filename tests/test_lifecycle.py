"""Undecided share, volumes mart, related applications and causes of repeated numbers."""

import datetime as dt
from collections import defaultdict

import duckdb
import pytest

from dalens.jobs import lifecycle as jobs
from dalens.operators import profiling, sites, timelines
from dalens.schemas import RAW_RECORD
from dalens.session import materialize
from oracle import assert_matches_sql
from test_profiles import nf, parse_date


def records(spark, *rows):
    """Raw records with the given fields; all others are null."""
    return spark.createDataFrame([tuple(row.get(f.name) for f in RAW_RECORD) for row in rows], RAW_RECORD)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.decision_time_curve, jobs.DECISION_TIME_CURVE_SQL),
        (jobs.mart_volumes_and_timelines, jobs.MART_VOLUMES_AND_TIMELINES_SQL),
        (jobs.repeated_number_causes, jobs.REPEATED_NUMBER_CAUSES_SQL),
    ],
)
def test_jobs_equal_their_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), path, sql)


def expected_groups(rows):
    """Groups by union-find over ``(number, lodgement text, addresses)``."""
    parent, first, lodged = {}, {}, defaultdict(list)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for number, lodgement, addresses in rows:
        if number is None:
            continue
        parent.setdefault(number, number)
        lodged[number] += [d for d in [parse_date(lodgement)] if d]
        for address in addresses or []:
            if address is not None and nf(address):
                a, b = root(number), root(first.setdefault(nf(address), number))
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for number in parent:
        groups[root(number)].append((min(lodged[number], default=dt.date.max), number))
    return sorted(
        (number, group, len(members), None if day == dt.date.max else day, i + 1)
        for group, members in groups.items()
        for i, (day, number) in enumerate(sorted(members))
    )


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_related_applications_equal_union_find(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = duckdb.sql(f"SELECT PlanningPortalApplicationNumber, LodgementDate, [l.FullAddress FOR l IN Location] FROM '{path}/da_applications.parquet'").fetchall()
    assert sorted(tuple(r) for r in jobs.related_applications(spark, path).collect()) == expected_groups(rows)


def test_related_through_a_chain_of_addresses(spark):
    at = lambda *addresses: [{"FullAddress": a} for a in addresses]
    raw = records(
        spark,
        {"PlanningPortalApplicationNumber": "P3", "LodgementDate": "2024-01-01", "Location": at("1 A St", " 2  b st ")},
        {"PlanningPortalApplicationNumber": "P1", "LodgementDate": "01/02/2024", "Location": at("2 B St")},
        {"PlanningPortalApplicationNumber": "P2", "Location": at("1 a st", None)},
        {"PlanningPortalApplicationNumber": "P4", "Location": at(" ", None)},
        {"PlanningPortalApplicationNumber": "P5", "Location": at("")},
        {"Location": at("1 A St")},
    )
    found = {r["application_number"]: (r["group_id"], r["group_size"], r["sequence"]) for r in sites.related_applications(raw).collect()}
    assert found == {"P3": ("P1", 3, 1), "P1": ("P1", 3, 2), "P2": ("P1", 3, 3), "P4": ("P4", 1, 1), "P5": ("P5", 1, 1)}


def test_linked_groups_shrink_in_every_round(spark, monkeypatch):
    """A chain in order of its numbers, a star and a pair; the rounds together write few times the links."""
    chain = [(f"c{i + 1:03}", f"c{i:03}") for i in range(400)]
    links = chain + [(f"s{i}", "s0") for i in range(1, 50)] + [("z2", "z1")]
    written = []

    def counted(df, purpose):
        found = materialize(df, purpose)
        written.append(found.count())
        return found

    monkeypatch.setattr(sites, "materialize", counted)
    found = {r.node: r.label for r in sites.linked_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {n: {"c": "c000", "s": "s0", "z": "z1"}[n[0]] for link in links for n in link}
    assert sum(written) < 8 * len(links)


def test_undecided_share_counts_open_applications(spark):
    day = {"DateLastUpdated": "2024-01-11T00:00:00", "ApplicationType": "DA", "LodgementDate": "2024-01-01"}
    raw = records(spark, {**day, "DeterminationDate": "2024-01-03"}, {**day, "DeterminationDate": "2024-02-01"}, day, {**day, "LodgementDate": "2024-01-10"}, {**day, "DeterminationDate": "2024-01-11"})
    found = [tuple(r) for r in timelines.decision_time_curve(raw).orderBy("age_days").collect()]
    assert found == [("DA", 2, 4, 1, 0.75), ("DA", 10, 3, 1, 0.75 * (1 - 1 / 3))]


def test_nulls_and_empty_values_differ(spark):
    number = {"PlanningPortalApplicationNumber": "P1"}
    raw = records(spark, number, {**number, "DevelopmentType": [], "Council": {"CouncilName": None}})
    assert [tuple(r) for r in profiling.repeated_number_causes(raw).collect()] == [("Council,DevelopmentType", 1, 2)]


def test_empty_table_gives_no_rows(spark):
    raw = records(spark)
    for operator in (timelines.decision_time_curve, timelines.volumes_and_timelines, sites.related_applications, profiling.repeated_number_causes):
        assert operator(raw).count() == 0
