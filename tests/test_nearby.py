"""The distance join against comparing all pairs, and bikes near empty stations."""

import datetime as dt
import math
import random

from stationflow.jobs.reports import stranded_buckets
from stationflow.operators.nearby import near_places


def metres(a, b):
    (la, lo), (lb, ob) = (map(math.radians, x) for x in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - lo) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def test_pairs_equal_comparing_all_places(spark):
    chance = random.Random(3)
    around = lambda lat, lon, n: [(lat + chance.uniform(-0.01, 0.01), lon + chance.uniform(-0.02, 0.02)) for _ in range(n)]
    # A town, the date line, a pole, and one place held twice.
    places = around(48.8, 2.3, 60) + around(0.0, 180.0, 30) + [(89.9999, float(lon)) for lon in range(-180, 180, 45)] + [(10.0, 10.0)] * 2
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "place long, lat double, lon double")
    want = {(i, j) for i, a in enumerate(places) for j, b in enumerate(places) if metres(a, b) <= 500}
    found = [tuple(r) for r in near_places(rows, 500).collect()]
    assert set(found) == want and len(found) == len(want) > len(places) + 20


def test_many_stations_in_one_place_help_each_other(spark):
    at = lambda k: dt.datetime(2025, 3, 6, 0, 10 * k)
    # Stations 1 to 300 share a place; only station 300 has a bike, in the second bucket.  900 is alone.
    bikes = [(s, at(k), 1.0 if s == 300 and k == 1 else 0.0, 0.0) for s in [*range(1, 301), 900] for k in range(3)]
    series = spark.createDataFrame(bikes, "station_id long, bucket_ts timestamp, mechanical double, ebike double")
    positions = spark.createDataFrame([(s, 48.0, 2.0) for s in range(1, 301)] + [(900, 49.0, 2.0)], "station_id long, lat double, lon double")
    found = {r.station_id: (r.empty_buckets, r.stranded_buckets) for r in stranded_buckets(series, positions, 500.0).collect()}
    assert found[1] == (3, 2) and found[300] == (2, 2) and found[900] == (3, 3) and len(found) == 301
