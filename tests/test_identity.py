"""Rows here are made up for the tests; no address or card number is real."""

import re
from collections import Counter

import pyarrow.parquet as pq

from tessera.operators.components import components
from tessera.plans.identity import find_personal_data, personal_data_scan

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
CARD = re.compile(r"(?<![^\W_])([0-9]{16}|[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4})(?![^\W_])")


def _texts(value, path):
    """Every text of a row with the path that the report names it by; map values go by the name of their map."""
    if isinstance(value, str):
        yield path, value
    elif isinstance(value, dict):
        for key, inner in value.items():
            yield from _texts(inner, f"{path}.{key}" if path else key)
    elif isinstance(value, list):
        for _, inner in value:
            yield from _texts(inner, path)


def test_scan_equals_a_search_row_by_row(spark, data_root):
    root, tables = data_root("sf0.001"), ("customers", "customer_cdc", "raw_orders", "access_audit", "billing_usage", "app_log")
    expected = {}
    for name in tables:
        rows = pq.read_table(f"{root}/{name}.parquet").to_pylist()
        found = Counter(hit for row in rows for hit in {(path, kind) for path, text in _texts(row, "")
                                                        for kind, pattern in (("email", EMAIL), ("card", CARD)) if pattern.search(text)})
        expected |= {(name, *hit): (n, round(100 * n / len(rows), 2)) for hit, n in found.items()}
    got = {(r.table_name, r.column_name, r.kind): (r.rows_matched, r.matched_pct) for r in personal_data_scan(spark, root, tables).collect()}
    assert got.keys() == expected.keys() and ("customer_cdc", "after.email", "email") in got
    assert all(got[k][0] == expected[k][0] and abs(got[k][1] - expected[k][1]) < 0.011 for k in got)


def test_what_counts_as_personal_data(spark):
    texts = ["a@b.co", "a@b", "@b.co", "x 1234-5678 9012-3456.", "12345678901234567", "a1234567890123456", "1234  5678 9012 3456", "", None]
    found = find_personal_data(spark.createDataFrame([(t,) for t in texts], "note string"), "notes").collect()
    assert {(r.kind, r.rows_matched, r.matched_pct) for r in found} == {("email", 1, 11.11), ("card", 1, 11.11)}
    assert find_personal_data(spark.createDataFrame([], "note string"), "notes").count() == 0


def test_components_of_a_long_chain_and_a_star(spark, scratch):
    links = [(k, k + 1) for k in range(100)] + [(1000, 1000 + k) for k in range(1, 500)] + [(7, 7), (3, 4)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), f"{scratch}/chain").collect()}
    assert got == {k: 0 for k in range(1, 101)} | {1000 + k: 1000 for k in range(1, 500)}
    assert components(spark.createDataFrame([], "a long, b long"), f"{scratch}/none").count() == 0
