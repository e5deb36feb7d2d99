import pytest
from pyspark.sql import functions as F

from tessera.plans import rides as r
from tests.oracle import assert_matches_sql

CASES = [
    (r.rides_silver_stream, r.RIDES_SILVER_STREAM_SQL),
    (r.rides_daily_metrics_merge, r.RIDES_DAILY_METRICS_MERGE_SQL),
    (r.ride_metrics_unpivot, r.RIDE_METRICS_UNPIVOT_SQL),
    (r.ride_outcome_rates, r.RIDE_OUTCOME_RATES_SQL),
    (r.rider_rolling_7d, r.RIDER_ROLLING_7D_SQL),
    (r.driver_quartiles, r.DRIVER_QUARTILES_SQL),
    (r.rider_daily_spend, r.RIDER_DAILY_SPEND_SQL),
    (r.stream_union_feeds, r.STREAM_UNION_FEEDS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, folder):
    root = data_root(folder)
    assert_matches_sql(fn(spark, root), sql, root)


def test_watermark_dedup_rekeeps_after_expiry(spark):
    # Made-up ride events: copies of r1 arrive before and after the watermark passes it.
    rows = [
        ("r1", "2024-01-01 00:00:00", "2024-01-01 00:00:01"),
        ("r2", "2024-01-01 01:00:00", "2024-01-01 00:00:02"),
        ("r1", "2024-01-01 00:30:00", "2024-01-01 00:00:03"),  # copy, kept copy still on time: dropped
        ("r3", "2024-01-01 03:00:00", "2024-01-01 00:00:04"),
        ("r1", "2024-01-01 01:30:00", "2024-01-01 00:00:05"),  # kept copy 00:00 now > 2h behind 03:00: kept
        ("r4", "2023-12-31 23:00:00", "2024-01-01 00:00:06"),  # late: 4h behind
        ("r1", "2024-01-01 01:45:00", "2024-01-01 00:00:06"),  # same ingest time as r4; kept copy 01:30 on time
    ]
    df = spark.createDataFrame(rows, "ride_id string, e string, i string").select(
        "ride_id", F.to_timestamp("e").alias("event_timestamp"), F.to_timestamp("i").alias("_ingested_at"))
    got = sorted((x.ride_id, str(x.event_timestamp)) for x in r.watermark_dedup(df, "ride_id", 7200).collect())
    assert got == [("r1", "2024-01-01 00:00:00"), ("r1", "2024-01-01 01:30:00"),
                   ("r2", "2024-01-01 01:00:00"), ("r3", "2024-01-01 03:00:00")]
