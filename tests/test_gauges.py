"""Tests that each gauge uses its series' latest record by arrival and preserves the raw sample time."""

from itertools import product

from pyspark.sql.functions import col, lit, timestamp_micros

from gaugeworks.functions.clock import parse_sample_time
from gaugeworks.model import SERIES
from gaugeworks.operators.gauges import latest_gauges

VALID_TIMESTAMPS = ["0001-01-01 00:00:00", "1582-10-10 01:02:03", "9999-12-31 23:59:59"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 00:00:00",
    "2016-12-31 23:59:60",
    "2025-01-01 24:00:00",
]


def test_selects_latest_arrival_regardless_of_sample_time(spark):
    cases = list(product(VALID_TIMESTAMPS + INVALID_TIMESTAMPS, repeat=2))
    rows = [
        (str(host), *record)
        for host, (earlier, latest) in enumerate(cases)
        for record in [
            (0, 2**63 - 1, earlier, 1.0),
            (1, -2, earlier, 2.0),
            (1, -1, latest, 3.0),
        ]
    ]
    schema = (
        "host string, micros long, record_id long, sample_time string, reading double"
    )
    valid_df = spark.createDataFrame(rows, schema).withColumns(
        {label: lit(None).cast("string") for label in SERIES if label != "host"}
        | {"arrived_at": timestamp_micros("micros")}
        | {"event_ts": parse_sample_time(col("sample_time"))}
    )
    gauges = latest_gauges(valid_df, timestamp_micros(lit(1))).collect()
    assert {
        g.host: (g.record_id, g.sample_time, g.reading, g.updates) for g in gauges
    } == {str(host): (-1, latest, 3.0, 3) for host, (_, latest) in enumerate(cases)}
