"""Scheduled refreshes against one call over all files.  All pages here are made up for the tests."""

import json
from datetime import datetime

import pytest

from dalens.operators import marts, staging
from dalens.plans.schedule import RefreshTarget, scheduled_refresh
from dalens.schemas import PAGE_FILE, RUN


def record(number, updated="2025-02-01T00:00:00", council="Here"):
    return {
        "PlanningPortalApplicationNumber": number,
        "Council": {"CouncilName": council},
        "ApplicationStatus": "Determined",
        "ApplicationType": "Development Application",
        "CostOfDevelopment": 10.5,
        "DateLastUpdated": updated,
        "DevelopmentType": [{"DevelopmentType": "Dwelling"}],
    }


def page(run, number, records, total=2):
    body = json.dumps({"PageNumber": number, "TotalPages": total, "Application": records})
    return (f"da_snapshot_{run}_page{number:03}_raw.json", run, number, datetime(2026, 1, 1), body)


def run(name, day):
    return (name, datetime(2026, 1, day), "snapshot", 2, 100, None)


RUNS = [run("A", 1), run("B", 2), run("C", 3), run("D", 4), run("E", 5)]
PAGES = {
    "A": [page("A", 1, [record("1"), record("2")]), page("A", 2, [record("3")])],
    "B": [page("B", 1, [record("1")]), page("B", 2, [record("4", council="There")])],
    "C": [page("C", 1, [record("1"), record("1")]), page("C", 2, [record("5", council=None)])],  # fails tests
    "D": [page("D", 1, []), page("D", 2, [])],  # nothing found
    "E": [page("E", 1, [record("9")])],  # a page is missing
}


@pytest.fixture
def refresh(spark):
    def call(root, runs, *names, pages=()):
        files = [p for n in names for p in PAGES[n]] + list(pages)
        target = RefreshTarget(spark, str(root))
        rows = scheduled_refresh(spark.createDataFrame(files, PAGE_FILE), spark.createDataFrame(runs, RUN), target)
        return [tuple(r) for r in rows.orderBy("run_id").collect()], target

    return call


def state(target):
    parts = [p for p in sorted(target.places()) if p != "snapshot_metadata"]
    found = {p: sorted(map(repr, target.read(p).collect())) for p in parts}
    metadata = target.read("snapshot_metadata")
    return found | {"metadata": metadata and [tuple(r)[1:] for r in metadata.collect()]}


def test_outcomes_and_tables(spark, refresh, tmp_path):
    rows, target = refresh(tmp_path, RUNS, *"ABCDE")
    assert rows == [
        ("A", True, "A", 0, True, "A"),
        ("B", True, "B", 0, True, "B"),
        ("C", True, "C", 5, False, "B"),  # null council in the records and both marts, repeated number, repeated pair
        ("D", False, "C", None, False, "B"),
        ("E", False, "C", None, False, "B"),
    ]
    raw = target.read("raw")
    assert sorted(r[0] for r in raw.select("PlanningPortalApplicationNumber").collect()) == ["1", "1", "5"]
    want = marts.mart_activity_by_category(staging.stg_applications(raw), staging.stg_application_categories(raw))
    assert target.read("category").exceptAll(want).isEmpty() and want.exceptAll(target.read("category")).isEmpty()
    assert {r.council_name for r in target.read("snapshot_council").collect()} == {"Here", "There"}
    assert target.read("snapshot_metadata").first().total_applications == 2
    assert {(r.run_id, r.page_number, r.verdict) for r in target.read("verdicts").where("run_id = 'E'").collect()} == {("E", 1, "ok"), ("E", 2, "missing_page")}
    assert [(r.record_count, r.records_so_far) for r in target.read("manifest").where("run_id = 'A'").orderBy("page_number").collect()] == [(2, 2), (1, 3)]


def test_finished_runs_are_not_loaded_again(refresh, tmp_path):
    refresh(tmp_path, RUNS, *"ABC")
    other = page("A", 1, "now broken")
    assert refresh(tmp_path, RUNS, *"BCD", pages=[other])[0][0] == ("A", True, "A", 0, True, "A")


def test_no_runs_and_no_pages(refresh, tmp_path):
    assert refresh(tmp_path / "a", [])[0] == []
    rows, target = refresh(tmp_path / "b", RUNS[:1])
    assert rows == [("A", False, None, None, False, None)] and target.read("raw") is None
