"""Placement of rows on shards by a weighted hash tree of regions, racks and shards.

Each row descends the tree. At every level all children draw a number from the row's
key and their own name, scaled by their weight, and the lowest draw wins: an
exponential race, so a child's share equals its share of the weight. A child's draw
depends on nothing but itself, therefore a changed weight only moves rows into or out
of the subtrees whose weights changed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: region -> rack -> shard number -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

SUB_BUCKETS = 1024


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> Tree:
    """``shards`` shards of equal weight, filled rack by rack and region by region."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def grown_tree(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, numbered after the others, in a region of its own.

    No other subtree's weight changes, so rows move into the new shard and nowhere else.
    """
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else float(node)


def _winner(key: Column, children: Mapping) -> Column:
    """Name of the child with the lowest draw."""
    draws = []
    for name, node in children.items():
        if _weight(node) > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{name}")), 11)
            uniform = (bits.cast("double") + 0.5) / F.lit(float(2**53))
            draws.append(F.struct((-F.log(uniform) / _weight(node)).alias("draw"), F.lit(name).alias("name")))
    return draws[0]["name"] if len(draws) == 1 else F.least(*draws)["name"]


def _descend(df: DataFrame, key: Column, tree: Tree, to: str) -> DataFrame:
    """Adds the shard as column ``to``; each level is a column of its own, so no draw is computed twice."""
    region, rack = f"{to}__region", f"{to}__rack"

    def by_parent(parent: str, groups: Mapping) -> Column:
        out = F.lit(None)
        for name, children in groups.items():
            out = F.when(F.col(parent) == name, _winner(key, children)).otherwise(out)
        return out

    racks = {name: rack_map for regions in tree.values() for name, rack_map in regions.items()}
    return (df.withColumn(region, _winner(key, tree))
            .withColumn(rack, by_parent(region, tree))
            .withColumn(to, by_parent(rack, racks).cast("int"))
            .drop(region, rack))


def assign_shards(df: DataFrame, key: str, tree: Tree, to: str = "shard") -> DataFrame:
    """Adds column ``to``: the shard of each row, decided by its key and the tree alone.

    Rows with equal keys share a shard; null is a key like any other. Rack names must
    be unique in the tree. An existing column ``to`` is replaced.
    """
    return _descend(df, F.col(key), tree, to)


def number_slots(df: DataFrame, shard: str, key: str, to: str = "slot") -> DataFrame:
    """Numbers the rows of each shard from 0 without gaps.

    A shard is numbered in hashed sub-buckets, each sorted by itself, and a running
    total of the sub-buckets' sizes gives each its first number. So no task holds a
    shard, however large it grows.
    """
    bucketed = df.withColumn("__bucket", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(SUB_BUCKETS)))
    sizes = bucketed.groupBy(shard, "__bucket").count()
    before = Window.partitionBy(shard).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    inside = F.row_number().over(Window.partitionBy(shard, "__bucket").orderBy(key))
    return (bucketed.withColumn("__row", inside - 1).join(starts, [shard, "__bucket"])
            .withColumn(to, F.col("__start") + F.col("__row")).drop("__bucket", "__row", "__start"))
