"""Quarantine and merging, published models, and the reports on coverage, against plain-Python versions.

The hand-built records are made up for the tests.
"""

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from dalens.jobs import history, ingest, quality
from dalens.operators import coverage
from dalens.schemas import RAW_RECORD

FIELDS = [f.name for f in RAW_RECORD]


def raw_row(number="1", council="Here", status="Determined", kind="Development Application", cost=1.0, updated="2025-01-01T00:00:00", lodged=None, decided=None, categories=("Dwelling",)):
    listed = None if categories is None else [(c,) for c in categories]
    return (number, (council,), status, kind, cost, None, None, updated, lodged, decided, None, listed, None)


def test_caseload_and_gaps(spark):
    rows = [
        raw_row(council="A", lodged="2021-08-31", decided="2021-09-01"),
        raw_row(council="A", lodged="01/08/2021"),
        raw_row(council="A", lodged="2021-12-01", decided="2021-11-30"),  # decided too early
        raw_row(council="A", decided="2021-09-05"),
        raw_row(council=" a ", lodged="2019-01-01", updated="2022-02-03T00:00:00"),
        raw_row(council="B", lodged="TBC"),
        raw_row(council=None, lodged="2021-08-02"),
    ]
    rows = [r if r[7] > "2022" and r[7] < "2023" else (*r[:7], "2021-10-01T00:00:00", *r[8:]) for r in rows]
    raw = spark.createDataFrame(rows, RAW_RECORD)
    found = sorted(map(tuple, coverage.monthly_caseload(raw).collect()), key=str)
    assert found == sorted(
        [("A", date(2021, 8, 1), 2, 0, 2), ("A", date(2021, 9, 1), 0, 1, 1), (" a ", date(2019, 1, 1), 1, 0, 1), (None, date(2021, 8, 1), 1, 0, 1)], key=str
    )
    gaps = sorted(map(tuple, coverage.coverage_gaps(raw).collect()))
    assert gaps == [
        ("A", date(2021, 7, 1), date(2021, 7, 1), 1),
        ("A", date(2021, 9, 1), date(2021, 11, 1), 3),
        ("A", date(2022, 1, 1), date(2022, 2, 1), 2),
        ("B", date(2021, 7, 1), date(2022, 2, 1), 8),
    ]
    assert coverage.coverage_gaps(raw.withColumn("DateLastUpdated", raw.LodgementDate.substr(1, 0))).collect() == []
    assert coverage.coverage_gaps(raw.where("false")).collect() == coverage.monthly_caseload(raw.where("false")).collect() == []


def test_caseload_is_never_negative_and_carries_over(spark, odd):
    so_far = defaultdict(int)
    for r in quality.monthly_caseload_by_council(spark, odd).orderBy("month_start").collect():
        so_far[r.council_name] += r.lodged - r.decided
        assert r.undecided_at_end == so_far[r.council_name] >= 0


def _fields(value, path=""):
    if path:
        kinds = [(bool, "boolean"), (str, "string"), ((int, float), "number"), (dict, "object"), (list, "array"), (type(None), "null")]
        yield path, next(name for kind, name in kinds if isinstance(value, kind))
    for key, inner in value.items() if isinstance(value, dict) else []:
        yield from _fields(inner, f"{path}.{key}" if path else key)
    for inner in value if isinstance(value, list) else []:
        yield from _fields(inner, path + "[]")


def test_field_inventory(spark, odd):
    values, holders = Counter(), Counter()
    for r in ingest.flatten_pages(spark, odd).collect():
        found = Counter(_fields(json.loads(r.record)))
        values.update({(r.run_id, *f): n for f, n in found.items()})
        holders.update((r.run_id, *f) for f in found)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in ingest.landed_field_inventory(spark, odd).collect()}
    assert got == {f: (n, holders[f]) for f, n in values.items()}


def test_review_of_successive_snapshots(spark, sf001):
    changes = history.snapshot_review_diff(spark, sf001).where("mart = 'council'").collect()
    records = defaultdict(list)
    loaded = {r.run_id for r in ingest.run_history_report(spark, sf001).where("loaded").collect()}
    for r in ingest.flatten_pages(spark, sf001).collect():
        if r.run_id in loaded:
            records[r.run_id].append(json.loads(r.record))
    order = [r.run_id for r in spark.read.parquet(f"{sf001}/da_runs.parquet").orderBy("started_at", "run_id").collect() if r.run_id in loaded]

    def mart(run):
        groups = defaultdict(list)
        for r in records[run]:
            groups[(r.get("Council") or {}).get("CouncilName"), r.get("ApplicationStatus"), r.get("ApplicationType")].append(r)
        latest = lambda rows: max((datetime.fromisoformat(re.sub(r"(\.\d+)$", lambda m: m[1].ljust(7, "0"), r["DateLastUpdated"])) for r in rows if r.get("DateLastUpdated")), default=None)
        return {k: (len(v), latest(v)) for k, v in groups.items()}

    got = {(r.run_id, r.council_name, r.application_status, r.application_type): r for r in changes}
    assert len(order) > 1 and len(got) == len(changes)
    for old_run, new_run in zip(order, order[1:]):
        old, new = mart(old_run), mart(new_run)
        for key in old.keys() | new.keys():
            row = got.pop((new_run, *key), None)
            if old.get(key) != new.get(key):
                assert row.previous_run_id == old_run
                assert row.change == ("added" if key not in old else "removed" if key not in new else "changed")
            if row is not None:
                assert (row.old_application_count, row.old_latest_source_updated_at) == old.get(key, (None, None))
                assert (row.new_application_count, row.new_latest_source_updated_at) == new.get(key, (None, None))
    assert not got
