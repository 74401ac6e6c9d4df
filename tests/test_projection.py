"""Lambert conformal conic round trip and a known state-plane point."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.functions import projection as PR


def test_round_trip_and_origin(spark):
    rows = [(-74.0, 40.0 + 10.0 / 60), (-73.98, 40.75), (8.4, 47.3), (-72.5, 41.2)]
    df = spark.createDataFrame(rows, "lon double, lat double")
    p = PR.NY_LONG_ISLAND
    x, y = PR.forward(p, F.col("lon"), F.col("lat"))
    fx = df.select("lon", "lat", x.alias("x"), y.alias("y"))
    lon, lat = PR.inverse(p, F.col("x"), F.col("y"))
    back = fx.select("lon", "lat", "x", "y", lon.alias("lon2"), lat.alias("lat2")).collect()
    for r in back:
        assert abs(r.lon - r.lon2) < 1e-9 and abs(r.lat - r.lat2) < 1e-9
    origin = back[0]
    # The projection origin maps to the false easting and zero northing.
    assert abs(origin.x - 984250.0) < 1e-6 and abs(origin.y) < 1e-6
    midtown = back[1]
    assert 980000 < midtown.x < 1000000 and 200000 < midtown.y < 230000
