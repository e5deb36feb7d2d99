import datetime as dt
from tessera.session import work_path
from tessera.sources.tables import read_csv, read_files


def test_csv_and_json_round_trip(spark, data_root):
    src = spark.read.parquet(f"{data_root('sf0.01')}/sensors.parquet")
    out = work_path(spark, "csv")
    src.write.option("header", "true").csv(f"{out}/csv")
    src.write.json(f"{out}/json")
    as_text = read_csv(spark, f"{out}/csv", all_strings=True)
    assert dict(as_text.dtypes)["max_temp_c"] == "string" and as_text.count() == src.count()
    typed = read_csv(spark, f"{out}/csv", schema=src.schema)
    assert typed.exceptAll(src).count() == 0
    assert read_files(spark, f"{out}/json", "json", src.schema).exceptAll(src).count() == 0


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _join_inputs(spark):
    # Made-up rows: repeated keys on both sides, null keys, and keys present on one side only.
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (4, "e")], "k INT, lv STRING")
    right = spark.createDataFrame([(1, 10), (2, 20), (2, 21), (None, 30), (5, 50)], "k INT, rv INT")
    return left, right


def test_join_strategies_match_plain_join(spark, capsys):
    from tessera.operators.joins import JOIN_STRATEGIES, join_with_strategy
    left, right = _join_inputs(spark)
    operator = {"merge": "SortMergeJoin", "shuffle_hash": "ShuffledHashJoin", "broadcast": "BroadcastHashJoin"}
    for how in ("inner", "left", "full", "left_anti"):
        expected = sorted(map(tuple, left.join(right, "k", how).collect()), key=repr)
        for strategy in JOIN_STRATEGIES:
            if strategy == "broadcast" and how == "full":
                continue
            out = join_with_strategy(left, right, "k", how, strategy)
            assert sorted(map(tuple, out.collect()), key=repr) == expected, (how, strategy)
            if strategy in operator:
                assert operator[strategy] in _plan(out, capsys), (how, strategy)


def test_broadcast_falls_back_above_the_row_bound(spark, capsys):
    from tessera.operators.joins import fits_broadcast, join_with_strategy
    left, right = _join_inputs(spark)
    assert fits_broadcast(right, 5) and not fits_broadcast(right, 4)
    out = join_with_strategy(left, right, "k", "inner", "broadcast", max_broadcast_rows=4)
    assert "SortMergeJoin" in _plan(out, capsys)


def test_bucketed_join_has_no_exchange(spark, root, capsys):
    from tessera.operators.joins import join_bucketed
    from tessera.plans.orders import load_silver
    from tessera.sources.tables import read_table
    orders = load_silver(spark, root).select("order_id", "customer_id", "amount")
    customers = read_table(spark, root, "customers").select("customer_id", "city")
    out = join_bucketed(orders, customers, "customer_id", 8, "left")
    plan = _plan(out, capsys)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    expected = orders.join(customers, "customer_id", "left")
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
