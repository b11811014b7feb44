import json

import pytest

from dalens.jobs import ingest as jobs
from dalens.sources import pages as S
from oracle import assert_matches_sql
from runrule import load, run_rule

FOLDERS = ["sf0.01", "sf0.1", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    files, runs = load(folder)
    return folder, run_rule(files, runs)


def test_validate_pages(spark, case):
    folder, expected = case
    got = sorted(tuple(r) for r in jobs.validate_pages(spark, folder).collect())
    want = sorted((rid, p, v, e["ok"]) for rid, e in expected.items() for p, v, _ in e["pages"])
    assert got == want


def test_scan_pages_bodies(spark, case):
    folder, expected = case
    got = sorted(tuple(r) for r in jobs.scan_pages(spark, folder).collect())
    want = sorted((rid, p, b) for rid, e in expected.items() for p, _, b in e["pages"])
    assert got == want


def test_run_history(spark, case):
    folder, expected = case
    got = {r["run_id"]: r.asDict() for r in jobs.run_history_report(spark, folder).collect()}
    assert set(got) == set(expected)
    for rid, e in expected.items():
        row = got[rid]
        assert row["pages_limit"] == e["limit"]
        assert row["pages_read"] == e["stop"]
        assert row["failed_page"] == e["failed"]
        assert row["failure"] == (None if e["failed"] is None else e["pages"][-1][1])
        assert row["loaded"] == e["loaded"]
        assert row["record_count"] == len(e["records"])


def test_page_manifest(spark, case):
    folder, expected = case
    got = sorted(tuple(r) for r in jobs.page_manifest(spark, folder).collect())
    want = []
    for rid, e in expected.items():
        total = 0
        for page, verdict, body in e["pages"]:
            if verdict != "ok":
                continue
            doc = json.loads(body)
            total += len(doc["Application"])
            want.append((rid, page, len(doc["Application"]), total, doc.get("TotalPages"), doc.get("TotalCount")))
    assert got == sorted(want)


def _canonical(value):
    """JSON text of a value with every number as a float, so 0 and 0.0 compare equal."""
    return json.dumps(json.loads(json.dumps(value), parse_int=float), sort_keys=True)


def test_flatten_pages(spark, case):
    folder, expected = case
    got = sorted((r[0], r[1], r[2], _canonical(json.loads(r[3]))) for r in jobs.flatten_pages(spark, folder).collect())
    want = sorted(
        (rid, page, pos, _canonical(rec))
        for rid, e in expected.items()
        for page, pos, rec in e["records"]
    )
    assert got == want


def test_bounded_sample(spark, case):
    folder, expected = case
    got = sorted(tuple(r) for r in jobs.bounded_sample(spark, folder).collect())
    want = sorted(
        (rid, page, pos, rec.get("PlanningPortalApplicationNumber"), rec.get("DateLastUpdated"))
        for rid, e in expected.items()
        if e["ok"]
        for page, pos, rec in e["records"][:50]
    )
    assert got == want


def test_raw_table_after_runs_is_latest_loaded_run(spark, case):
    folder, expected = case
    loaded = [(e["started_at"], rid) for rid, e in expected.items() if e["loaded"]]
    got = jobs.raw_table_after_runs(spark, folder)
    if not loaded:
        assert got.count() == 0
        return
    winner = max(loaded)[1]
    rows = got.select("run_id", "page_number", "position", "PlanningPortalApplicationNumber").collect()
    assert {r["run_id"] for r in rows} == {winner}
    want = sorted((winner, p, pos, rec.get("PlanningPortalApplicationNumber")) for p, pos, rec in expected[winner]["records"])
    assert sorted(tuple(r) for r in rows) == want


def test_ingest_latest_run(spark, case):
    folder, expected = case
    latest = max((e["started_at"], rid) for rid, e in expected.items())[1]
    got = jobs.ingest_run(spark, folder)
    assert got.count() == (len(expected[latest]["records"]) if expected[latest]["loaded"] else 0)


def _files(spark, rows):
    return spark.createDataFrame(
        [(name, run, page, None, body) for name, run, page, body in rows],
        "file_name string, run_id string, page_number bigint, landed_at timestamp, body string",
    )


def _runs(spark, rows):
    return spark.createDataFrame(
        [(run, None, mode, pages, 100, None) for run, mode, pages in rows],
        "run_id string, started_at timestamp, mode string, requested_pages bigint, page_size bigint, updated_from string",
    )


# Page bodies below are made up for the test, including the broken ones.
BROKEN = {
    "empty_list": '{"Application": []}',
    "html": "<html><body>503</body></html>",
    "truncated": '{"PageSize": 100, "Application": [{"PlanningPortalApplicationNumber": "PAN-1"',
    "zero_bytes": "",
    "top_array": '[{"Application": []}]',
    "app_null": '{"Application": null}',
    "app_object": '{"Application": {}}',
    "app_missing": '{"PageSize": 100}',
    "trailing_text": '{"Application": []} trailing',
    "extra_brace": '{"Application": []}}',
    "two_objects": '{"Application": []} {"Application": []}',
    "comma_objects": '{"Application": []},{"Application": []}',
    "padded": ' \n {"Application": []} \n ',
    "json_null": "null",
}
EXPECTED = {
    "empty_list": "ok",
    "html": "invalid_json",
    "truncated": "invalid_json",
    "zero_bytes": "invalid_json",
    "top_array": "no_application_list",
    "app_null": "no_application_list",
    "app_object": "no_application_list",
    "app_missing": "no_application_list",
    "trailing_text": "invalid_json",
    "extra_brace": "invalid_json",
    "two_objects": "invalid_json",
    "comma_objects": "invalid_json",
    "padded": "ok",
    "json_null": "no_application_list",
}


def test_single_page_verdicts(spark):
    rows = [(f"da_snapshot_R{k}_page001_raw.json", f"R{k}", 1, body) for k, body in BROKEN.items()]
    runs = _runs(spark, [(f"R{k}", "snapshot", 1) for k in BROKEN])
    got = {r["run_id"]: (r["verdict"], r["run_ok"]) for r in S.page_reads(_files(spark, rows), runs).collect()}
    assert got == {f"R{k}": (v, v == "ok") for k, v in EXPECTED.items()}


def test_stop_rules_and_missing_pages(spark):
    def page(n, total, apps):
        return json.dumps({"PageNumber": n, "TotalPages": total, "Application": apps})

    rec = {"PlanningPortalApplicationNumber": "PAN-9"}
    rows = [
        # A: five pages asked, TotalPages 2, page 3 broken -> pages 1 and 2 load.
        ("da_snapshot_A_page001_raw.json", "A", 1, page(1, 2, [rec])),
        ("da_snapshot_A_page002_raw.json", "A", 2, page(2, 2, [rec, rec])),
        ("da_snapshot_A_page003_raw.json", "A", 3, "<html>"),
        # B: page 2 of 3 absent -> missing_page at 2.
        ("da_snapshot_B_page001_raw.json", "B", 1, page(1, 3, [rec])),
        ("da_snapshot_B_page003_raw.json", "B", 3, page(3, 3, [rec])),
        # C: no TotalPages -> every requested page is read; empty page does not stop.
        ("da_snapshot_C_page001_raw.json", "C", 1, json.dumps({"Application": []})),
        ("da_snapshot_C_page002_raw.json", "C", 2, json.dumps({"Application": [rec]})),
        # D: sample run reads its sample file as page 1.
        ("da_sample_D_raw.json", "D", None, json.dumps({"TotalPages": 99, "Application": [rec]})),
        # E: requested 0 pages is clamped to 1; page number only in the file name.
        ("da_snapshot_E_page001_raw.json", "E", None, json.dumps({"Application": [rec]})),
    ]
    runs = _runs(spark, [("A", "snapshot", 5), ("B", "snapshot", 3), ("C", "snapshot", 2), ("D", "sample", 1), ("E", "snapshot", 0), ("F", "snapshot", 2)])
    reads = S.page_reads(_files(spark, rows), runs)
    out = {r["run_id"]: r.asDict() for r in S.run_outcomes(reads).collect()}
    assert (out["A"]["pages_read"], out["A"]["run_ok"], out["A"]["record_count"]) == (2, True, 3)
    assert (out["B"]["pages_read"], out["B"]["failed_page"], out["B"]["failure"]) == (2, 2, "missing_page")
    assert (out["C"]["pages_read"], out["C"]["loaded"], out["C"]["record_count"]) == (2, True, 1)
    assert (out["D"]["pages_limit"], out["D"]["pages_read"], out["D"]["loaded"]) == (1, 1, True)
    assert (out["E"]["pages_limit"], out["E"]["loaded"]) == (1, True)
    assert (out["F"]["failed_page"], out["F"]["failure"], out["F"]["loaded"]) == (1, "missing_page", False)
    loaded = S.loaded_records(_files(spark, rows), runs).groupBy("run_id").count().collect()
    assert {r["run_id"]: r["count"] for r in loaded} == {"A": 3, "C": 1, "D": 1, "E": 1}


def test_pages_from_a_landing_folder(spark, tmp_path):
    # Landed response files made up for the test, one of them truncated.
    bodies = {
        "da_snapshot_20260101T000000Z_page001_raw.json": json.dumps({"TotalPages": 2, "Application": [{"PlanningPortalApplicationNumber": "PAN-1"}]}),
        "da_snapshot_20260101T000000Z_page002_raw.json": json.dumps({"TotalPages": 2, "Application": [{"PlanningPortalApplicationNumber": "PAN-2"}]}),
        "da_snapshot_20260102T000000Z_page001_raw.json": '{"Application": [',
        "da_sample_20260103T000000Z_raw.json": json.dumps({"Application": [{"PlanningPortalApplicationNumber": "PAN-3"}]}),
        "notes.txt": "not a page",
    }
    for name, body in bodies.items():
        (tmp_path / name).write_text(body)
    files = S.pages_from_folder(spark, str(tmp_path))
    assert files.count() == 4
    assert S.pages_from_folder(spark, str(tmp_path), "20260101T000000Z").count() == 2
    runs = _runs(spark, [("20260101T000000Z", "snapshot", 5), ("20260102T000000Z", "snapshot", 1), ("20260103T000000Z", "sample", 1)])
    out = {r["run_id"]: (r["pages_read"], r["loaded"], r["failure"]) for r in S.run_outcomes(S.page_reads(files, runs)).collect()}
    assert out == {
        "20260101T000000Z": (2, True, None),
        "20260102T000000Z": (1, False, "invalid_json"),
        "20260103T000000Z": (1, True, None),
    }


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.validate_pages, jobs.VALIDATE_PAGES_SQL),
        (jobs.scan_pages, jobs.SCAN_PAGES_SQL),
        (jobs.page_manifest, jobs.PAGE_MANIFEST_SQL),
        (jobs.run_history_report, jobs.RUN_HISTORY_REPORT_SQL),
    ],
    ids=["validate_pages", "scan_pages", "page_manifest", "run_history_report"],
)
@pytest.mark.parametrize("which", FOLDERS)
def test_page_jobs_match_reference_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_matches_sql(job(spark, folder), folder, sql)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.bounded_sample, jobs.BOUNDED_SAMPLE_SQL),
        (jobs.run_filter_check, jobs.RUN_FILTER_CHECK_SQL),
        (jobs.land_raw_pages, jobs.LAND_RAW_PAGES_SQL),
        (jobs.ingest_run, jobs.INGEST_RUN_SQL),
        (jobs.raw_table_after_runs, jobs.RAW_TABLE_AFTER_RUNS_SQL),
    ],
    ids=["bounded_sample", "run_filter_check", "land_raw_pages", "ingest_run", "raw_table_after_runs"],
)
@pytest.mark.parametrize("which", FOLDERS)
def test_record_jobs_match_reference_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_matches_sql(job(spark, folder), folder, sql)
