"""Sales, staff and catalog write jobs against plain Python on the table with odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from searchframe.plans import catalog, catalog_jobs, staff
from searchframe.sources.tables import current_table, replace_table, scan_table, write_table

from . import brute


def day(text):
    """The day of a yyyy-MM-dd text, or None."""
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d") if text and len(text) == 10 else None
    except ValueError:
        return None


def by_key(df, key):
    rows = df.collect()
    out = {r[key]: r for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.fixture(scope="module")
def sold(spark, odd_dir):
    return {r.sale_id: r for r in scan_table(spark, odd_dir, "purchases").collect()}


def amount(r):
    return Decimal(str(r.price)) * r.quantity


def test_tables_are_replaced_whole_and_never_removed(spark, tmp_path):
    first = replace_table(spark.range(5), str(tmp_path / "t"))
    replace_table(spark.range(7, 9), str(tmp_path / "t"))
    assert sorted(r.id for r in current_table(spark, str(tmp_path / "t")).collect()) == [7, 8] and first.count() == 5
    write_table(spark.range(3), str(tmp_path / "once"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), str(tmp_path / "once"))


def test_staff_jobs(spark, odd_dir):
    people = {r.id: r for r in scan_table(spark, odd_dir, "employees").collect()}
    assert by_key(staff.employee_write_keyed(spark, odd_dir), "id") == people
    assert set(by_key(staff.employee_high_salary_read(spark, odd_dir), "id")) == {k for k, r in people.items() if (r.salary or 0) >= 75000}
    for k, r in by_key(staff.employee_enrich_write_back(spark, odd_dir), "id").items():
        pay = people[k].salary
        level = "Senior" if (pay or 0) >= 90000 else "Mid" if (pay or 0) >= 70000 else "Junior"
        assert r.salary_level == level and r.annual_bonus == (None if pay is None else pytest.approx(pay * 0.1))
    listed = sorted(map(tuple, staff.employee_sql_filter_sort(spark, odd_dir).collect()))
    team = sorted((r for r in people.values() if r.department == "Research"), key=lambda r: (r.salary is None, -(r.salary or 0), r.id))
    assert listed == [(i, r.id, r.name, r.salary) for i, r in enumerate(team, 1)]


def test_catalog_patches_and_index_actions(spark, odd_dir):
    docs = {r.doc_key: r.asDict() for r in scan_table(spark, odd_dir, "products").collect()}
    fields = [f for f in catalog.CATALOG_FIELDS if f != "doc_key"]
    patched, replaced = {k: dict(d) for k, d in docs.items()}, {k: dict(d) for k, d in docs.items()}
    for c in sorted(scan_table(spark, odd_dir, "product_changes").collect(), key=lambda c: c.seq):
        if c.op == "update" and c.doc_key in patched:
            patched[c.doc_key].update({f: c[f] for f in fields if f in (c.set_fields or [])})
        if c.op == "index":
            replaced[c.doc_key] = {"doc_key": c.doc_key} | {f: c[f] for f in fields}
    for job, want in ((catalog_jobs.catalog_update_partial, patched), (catalog_jobs.catalog_bulk_upsert, replaced)):
        assert {k: r.asDict() for k, r in by_key(job(spark, odd_dir), "doc_key").items()} == want


def test_match_any_with_filters(spark, odd_dir):
    docs = {r.doc_key: r for r in scan_table(spark, odd_dir, "products").collect()}
    scores = brute.bm25_scores({k: brute.tokens(r.description) for k, r in docs.items()}, ["speaker", "lamp"])
    want = {k: s for k, s in scores.items() if docs[k].in_stock and docs[k].price is not None and docs[k].price <= 200}
    assert {r.doc_key: r.score for r in catalog.text_match_any(spark, odd_dir).collect()} == pytest.approx(want)
