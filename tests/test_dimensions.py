import duckdb
import pytest

from tessera.plans import catalog


def test_lineage_equals_a_recursive_query(spark, root):
    got = {(r.table_name, r.distance) for r in catalog.lineage_impact(spark, root).filter("relation = 'dependant'").collect()}
    edges = duckdb.sql(f"SELECT DISTINCT lower(source_table), lower(target_table) FROM '{root}/table_lineage.parquet'").fetchall()
    seen, front, depth = {"prod.sales.customers": 0}, {"prod.sales.customers"}, 0
    while front:
        depth += 1
        front = {t for s, t in edges if s in front and t and t not in seen}
        seen |= dict.fromkeys(front, depth)
    assert got == {x for x in seen.items() if x[1]} and got


def test_storage_report_lists_idle_tables(spark, data_root):
    rows = catalog.storage_report(spark, data_root("sf0.1")).collect()
    sizes = [r.data_size for r in rows if r.report == "largest"]
    assert sizes == sorted(sizes, reverse=True) and len(sizes) == 20
    assert any(r.report == "idle" for r in rows)
