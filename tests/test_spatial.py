"""Grid search for the nearest station and grid linking, against exhaustive checks on made-up positions."""

from __future__ import annotations

import math
import random

from wattrail.operators import spatial
from wattrail.operators.spatial import connected_components, link_positions, nearest_station, nearest_within, position_groups


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(x)))


def test_nearest_equals_exhaustive(spark):
    rnd = random.Random(5)
    stations = [(i, 39.7 + rnd.random() * 0.4, -105.2 + rnd.random() * 0.4, "operational", "L2") for i in range(60)]
    stations += [(100, None, -105.0, "faulted", "L1"), (101, 39.9, -105.0, "planned", None)]
    positions = [(39.6 + rnd.random() * 0.6, -105.3 + rnd.random() * 0.6) for _ in range(80)]
    positions += [(70.0, 20.0), (-33.9, 151.2), (39.9, -105.0)]
    st = spark.createDataFrame(stations, "station_id long, latitude double, longitude double, status string, "
                                         "level string")
    pos = spark.createDataFrame(positions, "latitude double, longitude double")
    got = {(r["latitude"], r["longitude"]): (r["station_id"], r["distance_km"])
           for r in nearest_station(pos, st).collect()}
    valid = [s for s in stations if s[1] is not None]
    for la, lo in positions:
        best = min(valid, key=lambda s: (_hav(la, lo, s[1], s[2]), s[0]))
        assert got[(la, lo)][0] == best[0]
        assert abs(got[(la, lo)][1] - _hav(la, lo, best[1], best[2])) < 1e-9


def far_places(rnd, n):
    """Positions around the 180th meridian, the poles and everywhere else."""
    spot = lambda lat, lon, r: (max(-90.0, min(90.0, lat + rnd.uniform(-r, r))), (lon + rnd.uniform(-r, r) + 180) % 360 - 180)
    return [spot(*rnd.choice([(10, 180, 0.02), (-60, 180, 0.02), (90, 0, 0.01), (89.99, 0, 180), (-90, 0, 0.02), (0, 0, 0.02), (0, 0, 90)])) for _ in range(n)]


def test_places_across_the_meridian_and_the_poles(spark):
    rnd = random.Random(6)
    stations = [(i, *p, "operational", "L2") for i, p in enumerate(far_places(rnd, 200))]
    positions = [*far_places(rnd, 200), (10.0, 180.0), (10.0, -180.0)]
    st = spark.createDataFrame(stations, "station_id long, latitude double, longitude double, status string, level string")
    pos = spark.createDataFrame(positions, "latitude double, longitude double")
    best = {p: min((_hav(*p, *s[1:3]), s[0]) for s in stations) for p in positions}
    found = {(r["latitude"], r["longitude"]): r["distance_km"] for r in nearest_station(pos, st).collect()}
    assert found.keys() == best.keys() and all(abs(found[p] - best[p][0]) < 1e-6 for p in best)
    near = {(r["latitude"], r["longitude"]): r["station_id"] for r in nearest_within(pos, st, 0.5).collect()}
    assert near == {p: i for p, (d, i) in best.items() if d <= 0.5} and len(near) > 20
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(positions)], "pid long, lat double, lon double")
    pairs = {(i, j) for i, a in enumerate(positions) for j, b in enumerate(positions) if i < j and _hav(*a, *b) <= 0.5}
    assert {(r["a"], r["b"]) for r in link_positions(df, 0.5).collect()} == pairs and len(pairs) > 20


def test_links_equal_exhaustive(spark):
    rnd = random.Random(9)
    pts = [(i, 40.0 + rnd.random() * 0.01, -105.0 + rnd.random() * 0.01) for i in range(150)]
    df = spark.createDataFrame(pts, "pid long, lat double, lon double")
    got = {(r["a"], r["b"]) for r in link_positions(df, 0.1).collect()}
    want = {(a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and _hav(a[1], a[2], b[1], b[2]) <= 0.1}
    assert got == want


def test_components_of_a_chain_a_star_and_single_nodes(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(60, i) for i in range(50, 60)]
    nodes = spark.createDataFrame([(i,) for i in [*range(10, 41), *range(50, 61), 70]], "pid long")
    labels = {r["node"]: r["label"] for r in connected_components(nodes, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert labels == {**{i: 10 for i in range(10, 41)}, **{i: 50 for i in range(50, 61)}, 70: 70}


def test_groups_of_busy_places_form_few_links(spark, monkeypatch):
    """Dense places, gaps just within and beyond reach, the poles and the 180th meridian."""
    rnd, links = random.Random(11), []
    spot = lambda lat, lon, r: (lat + rnd.uniform(-r, r), lon + rnd.uniform(-r, r))
    places = [spot(40.0, -105.0, 0.0001) for _ in range(300)] + [spot(40.0, -105.0 + 0.0014, 0.00012) for _ in range(300)]
    places += [spot(40.1, -105.0, 0.004) for _ in range(120)] + [(40.2 + i * 0.00089, -105.0) for i in range(12)] + [(40.3 + i * 0.00091, -105.0) for i in range(12)]
    places += far_places(rnd, 200) + [(10.0, 180.0), (10.0003, -179.9997), (10.0002, 179.9997), (90.0, 5.0), (89.9995, 100.0), (89.9995, -80.0)]
    places = sorted(set(places))
    parent = list(range(len(places)))
    for i, a in enumerate(places):
        for j in range(i):
            if abs(a[0] - places[j][0]) < 0.001 and parent[i] != parent[j] and _hav(*a, *places[j]) <= 0.1:
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]

    def count(nodes, edges):
        links.append(edges.count())
        return connected_components(nodes, edges)

    monkeypatch.setattr(spatial, "connected_components", count)
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "pid long, lat double, lon double")
    found = {r["pid"]: r["label"] for r in position_groups(df, 0.1).collect()}
    first = {}
    for i in sorted(found):
        first.setdefault(found[i], i)
    assert [first[found[i]] for i in range(len(places))] == parent
    assert sum(links) < len(places)


def test_nearest_station_works_on_all_cores(spark, monkeypatch):
    counts, keep = [], spatial.materialize
    def counted(df):
        out = keep(df)
        counts.append(out.rdd.getNumPartitions())
        return out
    monkeypatch.setattr(spatial, "materialize", counted)
    pos = spark.createDataFrame([(40 + i / 1000, -105.0) for i in range(100)], "latitude double, longitude double")
    st = spark.createDataFrame([(1, 40.0, -105.0, "operational", "L2")], "station_id long, latitude double, longitude double, status string, level string")
    assert nearest_station(pos, st).count() == 100
    assert counts[0] == spark.sparkContext.defaultParallelism


def test_positions_are_never_sent_whole_to_every_task(spark):
    points = spark.range(20).selectExpr("id as pid", "40 + id / 1e4 as lat", "-100.0D as lon")
    stations = spark.range(1).selectExpr("id as station_id", "40.0D as latitude", "-100.0D as longitude", "'operational' as status", "'L2' as level")
    for found in (link_positions(points, 0.1), nearest_within(points, stations, 0.5, ("lat", "lon"))):
        assert found.count() > 0
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
