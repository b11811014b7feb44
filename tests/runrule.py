"""A plain-Python statement of the run rule, used as the oracle for the page jobs."""

from __future__ import annotations

import json
import os
import re

import duckdb


def _reject_constant(name):
    raise ValueError(name)


def verdict_of(body):
    if body is None:
        return "missing_page"
    try:
        value = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return "invalid_json"
    if isinstance(value, dict) and isinstance(value.get("Application"), list):
        return "ok"
    return "no_application_list"


def load(folder):
    con = duckdb.connect()
    files = con.sql(
        f"SELECT file_name, run_id, page_number, body FROM read_parquet('{os.path.join(folder, 'da_page_files.parquet')}')"
    ).fetchall()
    runs = con.sql(
        f"SELECT run_id, started_at, mode, requested_pages, page_size, updated_from "
        f"FROM read_parquet('{os.path.join(folder, 'da_runs.parquet')}')"
    ).fetchall()
    return files, runs


def page_of(file_name, page_number):
    if re.match(r"^da_sample_.*_raw\.json$", file_name):
        return 1, True
    m = re.search(r"_page(\d+)_raw\.json$", file_name)
    return (int(m.group(1)) if m else page_number), False


def run_rule(files, runs):
    """Per run: dict with limit, pages (list of (page, verdict, body)), stop, failed, records."""
    out = {}
    for run_id, started_at, mode, requested, _size, updated_from in runs:
        limit = 1 if mode == "sample" else max(1, min(50, requested))
        mine = {}
        for name, rid, number, body in sorted(files):
            if rid != run_id:
                continue
            page, sample = page_of(name, number)
            if sample != (mode == "sample") or page is None:
                continue
            mine.setdefault(page, body)
        pages, failed, records = [], None, []
        for page in range(1, limit + 1):
            body = mine.get(page)
            verdict = verdict_of(body)
            pages.append((page, verdict, body))
            if verdict != "ok":
                failed = page
                break
            doc = json.loads(body)
            for pos, rec in enumerate(doc["Application"]):
                records.append((page, pos, rec))
            total = doc.get("TotalPages")
            if total is not None and page >= total:
                break
        out[run_id] = dict(
            started_at=started_at,
            limit=limit,
            pages=pages,
            stop=len(pages),
            failed=failed,
            ok=failed is None,
            records=records,
            loaded=failed is None and len(records) > 0,
            updated_from=updated_from,
        )
    return out
