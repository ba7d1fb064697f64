"""The nearest station of made-up places against a comparison with every station."""

from __future__ import annotations

import math
import random

from stormtally.operators.nearest_station import nearest_station

PLACES = "latitude double, longitude double, n int"
STATIONS = "station string, latitude double, longitude double, name string"


def distance(a, b):
    north, east = math.sin(math.radians(a[0] - b[0]) / 2), math.sin(math.radians(a[1] - b[1]) / 2)
    return round(2 * math.asin(math.sqrt(min(1, north ** 2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * east ** 2))), 12)


def test_nearest_station_equals_brute_force(spark):
    rng = random.Random(9)
    anywhere = [(round(rng.uniform(-90, 90), 4), round(rng.uniform(-180, 180), 4)) for _ in range(150)]
    town = [(round(41.8 + rng.uniform(-.2, .2), 4), round(-87.6 + rng.uniform(-.2, .2), 4)) for _ in range(150)]
    edges = [(89.9, 10.0), (89.9, -170.0), (-90.0, 0.0), (90.0, 55.0), (0.0, 180.0), (0.0, -180.0), (0.1, 179.9), (0.0, -179.8), (0.0, 0.0)]
    stations = rng.sample(anywhere, 30) + rng.sample(town, 40) + edges[:2] + edges[6:8] + [(10.0, 10.0), (10.0, 12.0), (10.0, 12.0)]
    stations = [(f"{i:03d}", *s, None) for i, s in enumerate(rng.sample(stations, len(stations)))]
    odd = [(None, 1.0), (1.0, None), (float("nan"), 1.0), (91.0, 0.0), (0.0, -180.5)]
    places = anywhere + town + edges + [(10.0, 11.0), (20.0, 11.0)] * 2 + odd
    want = sorted((lat, lon, min((distance((lat, lon), s[1:3]), s[0]) for s in stations)[1])
                  for lat, lon in places if (lat, lon) not in odd)
    found = nearest_station(spark.createDataFrame([(*p, 1) for p in places], PLACES),
                            spark.createDataFrame(stations + [("000", None, 1.0, ""), ("", 95.0, 1.0, "")], STATIONS))
    assert found.columns == ["latitude", "longitude", "n", "station"]
    assert sorted((r.latitude, r.longitude, r.station) for r in found.collect()) == want


def test_without_stations_no_place_has_one(spark):
    places = spark.createDataFrame([(1.0, 1.0, 1)], PLACES)
    assert nearest_station(places, spark.createDataFrame([], STATIONS)).collect() == []
