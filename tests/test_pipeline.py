"""The staging and warehouse loads write, commit and rerun to the same tables."""

from __future__ import annotations

import pytest

from tillroll.plans import pipeline, staging, warehouse
from tillroll.plans.warehouse import StarSchema
from tillroll.session import scratch_path
from tillroll.sources.raw import read_csv
from tillroll.sources.sinks import TableStore


@pytest.fixture(scope="module")
def store(spark):
    return TableStore(spark, scratch_path(spark, "store-test"))


def test_ingest_reports_every_dataset(spark, sf_small):
    report = {r.dataset: r for r in pipeline.ingest_raw(spark, sf_small).collect()}
    assert len(report) == 9 and all(r.present and r.missing_columns == [] for r in report.values())


def test_ingest_fails_on_absent_dataset(spark, tmp_path):
    with pytest.raises(pipeline.RawInputError):
        pipeline.ingest_raw(spark, str(tmp_path))


def test_explore_and_profile_agree(spark, sf_small):
    explored = {r.dataset: r.null_cells for r in pipeline.explore(spark, sf_small).summary.collect()}
    profiled = {}
    for r in pipeline.profile_raw_columns(spark, sf_small).collect():
        profiled[r.dataset] = profiled.get(r.dataset, 0) + r.null_count
        assert r.null_count <= r.row_count
    assert explored == profiled


def test_full_load_and_rerun(spark, sf_small, store):
    first = {r.table_name: r.row_count for r in pipeline.raw_to_warehouse(spark, sf_small, store).collect()}
    assert first["transactions_clean"] == staging.resolve_lifecycle_job(spark, sf_small).count()
    assert first["fact_orders"] == warehouse.fact_orders_job(spark, sf_small).count()
    assert first["warehouse_total"] == sum(first[t] for t in pipeline.WAREHOUSE_TABLES)
    stored = store.read("warehouse", "dim_customer")
    assert stored.count() == first["dim_customer"]
    second = {r.table_name: r.row_count for r in pipeline.raw_to_warehouse(spark, sf_small, store).collect()}
    assert first == second
    again = store.read("warehouse", "dim_customer")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, stored.collect()))


def test_exports_are_compressed_and_read_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = [("a", 'say "hi", twice'), ("b", None)]
    store.write("staging", "notes", spark.createDataFrame(rows, "id string, note string"), "run")
    folder = store.export_csv("staging", "notes", "run")
    assert all(name.endswith(".csv.gz") for name in map(str, tmp_path.glob("exports/staging/run/notes/part-*")))
    assert sorted(map(tuple, read_csv(spark, folder).collect())) == rows


def test_constraints_hold_except_reported_nulls(spark, sf_small):
    from tillroll.plans.audits import warehouse_constraint_check

    checks = warehouse_constraint_check(StarSchema.from_raw(spark, sf_small).tables()).collect()
    for r in checks:
        if r.kind in ("primary_key", "unique") or (r.kind == "foreign_key" and "date" in r.column_name):
            assert r.violations == 0, r
