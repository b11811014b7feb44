import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from dalens.jobs import history as jobs
from runrule import load, run_rule


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def _key(version):
    ts = version["ts"]
    return (ts is not None, ts or dt.datetime.min, version["started_at"], version["page"], version["pos"])


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    files, runs = load(folder)
    rule = run_rule(files, runs)
    versions = []
    for rid, e in rule.items():
        if not e["loaded"]:
            continue
        for page, pos, rec in e["records"]:
            number = rec.get("PlanningPortalApplicationNumber")
            if number is None:
                continue
            versions.append(
                dict(
                    number=number,
                    run=rid,
                    started_at=e["started_at"],
                    page=page,
                    pos=pos,
                    ts=_ts(rec.get("DateLastUpdated")),
                    status=rec.get("ApplicationStatus"),
                    type=rec.get("ApplicationType"),
                    council=(rec.get("Council") or {}).get("CouncilName"),
                    cost=rec.get("CostOfDevelopment"),
                )
            )
    loaded = sorted((e["started_at"], rid) for rid, e in rule.items() if e["loaded"])
    return folder, versions, [rid for _, rid in loaded]


def _latest(versions, keyfn):
    best = {}
    for v in versions:
        k = keyfn(v)
        if k not in best or _key(v) > _key(best[k]):
            best[k] = v
    return best


def test_latest_version(spark, case):
    folder, versions, _ = case
    best = _latest(versions, lambda v: v["number"])
    got = {r["application_number"]: (r["run_id"], r["application_status"], r["date_last_updated"]) for r in jobs.application_latest_version(spark, folder).collect()}
    assert got == {n: (v["run"], v["status"], v["ts"]) for n, v in best.items()}


def test_status_history(spark, case):
    folder, versions, order = case
    per_run = _latest(versions, lambda v: (v["number"], v["run"]))
    by_app = defaultdict(list)
    for (number, run), v in per_run.items():
        by_app[number].append(v)
    want = []
    for number, vs in by_app.items():
        vs.sort(key=lambda v: (v["started_at"], v["run"]))
        kept = []
        for v in vs:
            if not kept or kept[-1]["status"] != v["status"]:
                kept.append(v)
        want += [(number, i + 1, v["run"], v["status"]) for i, v in enumerate(kept)]
    got = [(r[0], r[1], r[2], r[3]) for r in jobs.application_status_history(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def test_snapshot_diff(spark, case):
    folder, versions, order = case
    per_run = _latest(versions, lambda v: (v["number"], v["run"]))
    want = []
    for a, b in zip(order, order[1:]):
        na = {n: v for (n, r), v in per_run.items() if r == a}
        nb = {n: v for (n, r), v in per_run.items() if r == b}
        for n in set(na) | set(nb):
            if n not in na:
                want.append((b, a, n, "added"))
            elif n not in nb:
                want.append((b, a, n, "dropped"))
            elif na[n]["status"] != nb[n]["status"]:
                want.append((b, a, n, "status"))
            elif na[n]["cost"] != nb[n]["cost"] and not (na[n]["cost"] is not None and nb[n]["cost"] is not None and float(na[n]["cost"]) == float(nb[n]["cost"])):
                want.append((b, a, n, "cost"))
    got = [tuple(r) for r in jobs.snapshot_diff(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def _cents(x):
    return None if x is None else Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_incremental_refresh_equals_full_rebuild(spark, case):
    folder, versions, _ = case
    best = _latest(versions, lambda v: v["number"])
    groups = defaultdict(lambda: [0, Decimal(0), 0, None])
    for v in best.values():
        g = groups[(v["council"], v["status"], v["type"])]
        g[0] += 1
        c = _cents(v["cost"])
        if c is not None:
            g[1] += c
            g[2] += 1
        if v["ts"] is not None and (g[3] is None or v["ts"] > g[3]):
            g[3] = v["ts"]
    want = {k: (n, float(s) if k2 else None, g3) for k, (n, s, k2, g3) in groups.items()}
    got = {(r[0], r[1], r[2]): (r[3], r[4], r[6]) for r in jobs.incremental_mart_refresh(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize(
    "name",
    ["application_latest_version", "application_status_history", "snapshot_diff", "incremental_mart_refresh"],
)
def test_history_jobs_match_reference_sql(spark, data_root, name):
    from oracle import assert_matches_sql

    sql = getattr(jobs, f"{name.upper()}_SQL")
    for which in ("sf0.1", "odd"):
        folder = f"{data_root}/{which}"
        assert_matches_sql(getattr(jobs, name)(spark, folder), folder, sql)
