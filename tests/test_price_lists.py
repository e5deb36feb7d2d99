from decimal import Decimal

from tessera.sources.price_lists import read_records

# Made up for the test: whole records, records cut off anywhere, and values of a wrong type.
JSON = '{"product_id":7,"unit_cost":1.50,"list_price":2.25}'
XML = "<p><product_id>7</product_id><unit_cost>1.50</unit_cost><list_price>2.25</list_price></p>"


def test_only_whole_records_are_read(spark, scratch):
    cut = {"json": [JSON[:n] for n in range(1, len(JSON))] + [JSON.replace("7", '"x"')], "xml": [XML[:n] for n in range(1, len(XML))] + [XML.replace("7", "x")]}
    for name, whole in (("json", JSON), ("xml", XML)):
        lines = [(x,) for broken in cut[name] for x in (whole, broken)] + [("",)]
        spark.createDataFrame(lines, "value string").write.text(f"{scratch}/{name}")
    got = read_records(spark, {name: f"{scratch}/{name}" for name in cut}).collect()
    for name, whole in (("json", JSON), ("xml", XML)):
        rows = [r for r in got if r.file_format == name]
        assert [tuple(r.record) for r in rows if r.record] == [(7, Decimal("1.50"), Decimal("2.25"))] * len(cut[name])
        assert sorted(r.raw_record for r in rows if not r.record) == sorted(cut[name]) and all(r.raw_record == whole for r in rows if r.record)
