"""Spatial operators: nearest charging station and destination clusters.

Distances are haversine on a 6371.0 km sphere. No operator compares every stop with
every station or every other stop: candidates come from grid cells. The grid has bands
of latitude, each cut into as many cells as its length allows. So a position's own and
the adjoining cells hold everything within one band's height of it, at any latitude and
across the 180th meridian.

There may be as many positions as stops, and each has several cells around it, which
Spark's estimates of size leave out. So tables of positions or cells are only joined by
merging: none is collected and sent whole to every task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattrail.functions.geo import KM_PER_DEGREE, haversine_km
from wattrail.session import materialize

# Band heights in degrees, finest first; the last covers the globe, so every position resolves.
NEAREST_LEVELS = (0.01, 0.1, 1.0, 10.0, 360.0)


def _cell_in_band(band: Column, lon: Column, size: float) -> tuple[Column, Column]:
    """The cell of a longitude in a band of latitude, and how many cells the band has."""
    edge = F.greatest(F.abs(band), F.abs(band + 1)) * size + size
    # Two positions within reach of each other differ by at most this part of a half turn.
    reach = F.asin(F.least(F.lit(1.0), F.lit(math.sin(math.radians(min(size, 180)) / 2)) / F.cos(F.radians(F.least(edge, F.lit(89.9999))))))
    cells = F.greatest(F.floor(F.lit(math.pi) / reach), F.lit(1))
    return F.least(F.floor(F.pmod(lon, F.lit(360.0)) / 360.0 * cells), cells - 1), cells


def own_cell(lat: Column, lon: Column, size: float) -> Column:
    """The grid cell of a position, in bands of ``size`` degrees."""
    band = F.floor(lat / size)
    return F.struct(band.alias("band"), _cell_in_band(band, lon, size)[0].alias("at"))


def cells_around(lat: Column, lon: Column, size: float) -> Column:
    """The cells, as an array, that hold every position within ``size`` degrees."""
    def of_band(step: int) -> Column:
        band = F.floor(lat / size) + step
        at, cells = _cell_in_band(band, lon, size)
        return F.array(*[F.struct(band.alias("band"), F.pmod(at + d, cells).alias("at")) for d in (-1, 0, 1)])

    return F.array_distinct(F.concat(*map(of_band, (-1, 0, 1))))


def _located(stations: DataFrame) -> DataFrame:
    return (stations.where("latitude is not null and longitude is not null")
            .select("station_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"), "status", "level"))


def _nearest(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    distance = haversine_km(F.col(keys[0]), F.col(keys[1]), F.col("s_lat"), F.col("s_lon"))
    best = F.min(F.struct(distance.alias("distance_km"), "station_id", "status", "level")).alias("b")
    return pairs.groupBy(*keys).agg(best).select(*keys, "b.station_id", "b.distance_km", "b.status", "b.level")


def _positions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()).distinct()


def _on_all_cores(df: DataFrame) -> DataFrame:
    """Deals rows out to all cores: positions take few bytes, so a single task would get them all, but each one is much work."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def nearest_station(positions: DataFrame, stations: DataFrame, keys: Sequence[str] = ("latitude", "longitude"),
                    levels: Sequence[float] = NEAREST_LEVELS) -> DataFrame:
    """For each distinct position, the nearest station (ties: smaller station_id) and its distance.

    Level by level, a position looks only at stations in its own and the adjoining cells.
    The answer is final when it lies within the reach of these cells; otherwise the
    position moves on to the next, coarser level. Stations with NULL coordinates are
    ignored. Output: the key columns plus station_id, distance_km, status, level.
    """
    st, pending, resolved = _located(stations), materialize(_on_all_cores(_positions(positions, keys))), []
    for size in levels:
        probes = pending.withColumn("cell", F.explode(cells_around(F.col(keys[0]), F.col(keys[1]), size)))
        best = materialize(_nearest(probes.join(st.withColumn("cell", own_cell(F.col("s_lat"), F.col("s_lon"), size)), "cell"), keys))
        if size == levels[-1]:
            resolved.append(best)
            break
        resolved.append(best.where(F.col("distance_km") <= size * KM_PER_DEGREE))
        pending = materialize(_on_all_cores(pending.join(resolved[-1].select(*keys).hint("merge"), list(keys), "left_anti")))
        if pending.isEmpty():
            break
    out = resolved[0]
    for r in resolved[1:]:
        out = out.unionByName(r)
    return out


def nearest_within(positions: DataFrame, stations: DataFrame, radius_km: float,
                   keys: Sequence[str] = ("latitude", "longitude")) -> DataFrame:
    """Like :func:`nearest_station`, but only for positions with a station at most ``radius_km`` away.

    The few stations are copied to the cells around them, so each position is looked up once.
    """
    size = radius_km / KM_PER_DEGREE * (1 + 1e-9)
    reached = _located(stations).withColumn("cell", F.explode(cells_around(F.col("s_lat"), F.col("s_lon"), size)))
    placed = _positions(positions, keys).withColumn("cell", own_cell(F.col(keys[0]), F.col(keys[1]), size))
    return _nearest(placed.join(reached.hint("merge"), "cell"), keys).where(F.col("distance_km") <= radius_km)


def link_positions(points: DataFrame, reach_km: float) -> DataFrame:
    """Pairs (a, b), a < b, of distinct positions at most reach_km apart.

    Each position is put in one cell and meets those of the adjoining cells.
    """
    size = reach_km / KM_PER_DEGREE * (1 + 1e-9)
    home = points.select(F.col("pid").alias("b"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"),
                         own_cell(F.col("lat"), F.col("lon"), size).alias("cell"))
    probes = points.select(F.col("pid").alias("a"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"),
                           F.explode(cells_around(F.col("lat"), F.col("lon"), size)).alias("cell"))
    near = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")) <= reach_km
    return probes.join(home.hint("merge"), "cell").where((F.col("a") < F.col("b")) & near).select("a", "b")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Rounds of min-label propagation along edges followed by pointer jumping (each
    node adopts its label's label), checkpointed every round, until no
    label changes. Labels only ever fall, so the loop ends. The driver only sees whether one changed.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both)
    labels = materialize(nodes.select(F.col("pid").alias("node"), F.col("pid").alias("label")))
    while True:
        sent = both.join(labels.select(F.col("node").alias("a"), "label").hint("merge"), "a").select(
            F.col("b").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old"))
        merged = materialize(labels.select("node", "label", F.col("label").alias("old")).unionByName(sent)
                             .groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old")))
        parent = merged.select(F.col("node").alias("p_node"), F.col("label").alias("p_label"))
        new = materialize(merged.join(parent.hint("merge"), F.col("label") == F.col("p_node"), "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("p_label"), F.col("label"))).alias("label"), "old"))
        labels = new.select("node", "label")
        if new.filter(F.col("label") != F.col("old")).limit(1).count() == 0:
            return labels


def _cells_of_friends(lat: Column, lon: Column, reach_km: float) -> Column:
    """A cell so small, at any latitude, that all its positions are within reach of each other."""
    size = reach_km / KM_PER_DEGREE
    band = F.floor(lat / (size / 2))
    widest = F.cos(F.radians(F.least(F.abs(band), F.abs(band + 1)) * (size / 2)))
    cells = F.greatest(F.ceil(360 * widest / (0.7 * size)), F.lit(1))
    return F.struct(band.alias("band"), F.floor(F.pmod(lon, F.lit(360.0)) / 360.0 * cells).alias("at"))


def _gap_km(a: Column, b: Column) -> Column:
    """A distance that no position of one box is nearer to any of the other."""
    lat = F.greatest(F.lit(0.0), a["south"] - b["north"], b["south"] - a["north"])
    lon = F.greatest(F.lit(0.0), F.least(F.greatest(a["west"] - b["east"], b["west"] - a["east"]),
                                         360 - F.greatest(a["east"], b["east"]) + F.least(a["west"], b["west"])))
    narrowest = F.cos(F.radians(F.greatest(*(F.abs(x[c]) for x in (a, b) for c in ("south", "north")))))
    part = F.pow(F.sin(F.radians(lat) / 2), 2) + F.pow(narrowest * F.sin(F.radians(lon) / 2), 2)
    return 2 * math.degrees(1) * KM_PER_DEGREE * F.asin(F.least(F.lit(1.0), F.sqrt(part))) * (1 - 1e-9)


def position_groups(points: DataFrame, reach_km: float) -> DataFrame:
    """``pid`` and ``label`` of distinct positions: those at most reach_km apart, directly or not, share a label.

    Positions in one small cell are all linked, so whole cells are joined, and busy places
    form no pairs of their positions. Most neighbouring cells are joined by their outermost
    positions. Single positions are only compared across two cells that are still apart,
    and of these only the ones within reach of the other cell's box.
    """
    turn, spot = F.pmod("lon", F.lit(360.0)), F.struct("lat", "lon")
    placed = materialize(points.select("pid", "lat", "lon", _cells_of_friends(F.col("lat"), F.col("lon"), reach_km).alias("cell")))
    box = F.struct(F.min("lat").alias("south"), F.max("lat").alias("north"), F.min(turn).alias("west"), F.max(turn).alias("east"))
    cells = materialize(placed.groupBy("cell").agg(
        F.min("pid").alias("pid"), F.min_by(spot, "pid").alias("one"), box.alias("box"),
        F.array_distinct(F.array(F.min_by(spot, "lat"), F.max_by(spot, "lat"), F.min_by(spot, turn), F.max_by(spot, turn))).alias("outer")))
    a, b = (cells.select(F.col("pid").alias(s), F.col("box").alias(f"{s}_box"), F.col("outer").alias(f"{s}_outer")) for s in "ab")
    near = lambda x, y: haversine_km(x["lat"], x["lon"], y["lat"], y["lon"]) <= reach_km
    # A cell's diagonal is below 0.9 times the reach.
    beside = (link_positions(cells.select("pid", "one.lat", "one.lon"), 2.8 * reach_km).join(a.hint("merge"), "a").join(b.hint("merge"), "b")
              .where(_gap_km(F.col("a_box"), F.col("b_box")) <= reach_km))
    beside = materialize(beside.select("a", "b", "a_box", "b_box", F.exists("a_outer", lambda x: F.exists("b_outer", lambda y: near(x, y))).alias("linked")))
    labels = connected_components(cells, beside.where("linked"))
    of = lambda s: labels.select(F.col("node").alias(s), F.col("label").alias(f"{s}_label"))
    apart = materialize(beside.where("not linked").join(of("a").hint("merge"), "a").join(of("b").hint("merge"), "b").where("a_label != b_label"))
    if not apart.isEmpty():
        members = placed.join(cells.select("cell", F.col("pid").alias("first")).hint("merge"), "cell")
        here = F.struct(F.col("lat").alias("south"), F.col("lat").alias("north"), turn.alias("west"), turn.alias("east"))
        side = lambda s, other: (apart.join(members.hint("merge"), F.col(s) == F.col("first")).where(_gap_km(here, F.col(f"{other}_box")) <= reach_km)
                                 .select("a", "b", "a_label", "b_label", spot.alias(f"{s}_spot")))
        met = (side("a", "b").join(side("b", "a").select("a", "b", "b_spot").hint("merge"), ["a", "b"]).where(near(F.col("a_spot"), F.col("b_spot")))
               .select(F.col("a_label").alias("a"), F.col("b_label").alias("b")).distinct())
        roots = connected_components(labels.select(F.col("label").alias("pid")).distinct(), met)
        labels = labels.join(roots.select(F.col("node").alias("label"), F.col("label").alias("root")).hint("merge"), "label").select("node", F.col("root").alias("label"))
    return placed.join(cells.select("cell", F.col("pid").alias("node")).join(labels.hint("merge"), "node").hint("merge"), "cell").select("pid", "label")
