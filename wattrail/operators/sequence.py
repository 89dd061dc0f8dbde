"""Neighbour lookups in time order that do not put one vehicle's history in one task.

A plain ``lag`` over ``Window.partitionBy(vehicle)`` sorts a vehicle's whole history
in a single task; one busy vehicle can hold a large share of all rows. Here the
window runs per (keys, time bucket) instead. The first row of each bucket takes its
neighbour from a small one-row-per-bucket summary, found with a window over buckets
(a few thousand rows per key per year), so the answer equals the unsplit window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattrail.functions.timecols import time_bucket

DEFAULT_BUCKET_SECONDS = 3600
EXPAND_CHUNK = 4096

Resolver = Callable[[str], Column]


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                   time_col: str, direction: str = "previous", prefix: str | None = None,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                   keep: Callable[[Resolver], Column] | None = None) -> DataFrame:
    """Add ``prefix + c`` for each carried column c: its value on the neighbouring row.

    The neighbour is the row just before (``previous``) or after (``next``) in
    ``order`` among rows with equal ``keys``; NULL at the ends. Rows equal in all
    ``order`` columns are neighbours in an arbitrary order. ``keep``, if given, is a
    row filter stated on the neighbour columns (called with a resolver from carried
    column name to neighbour value); it is applied before the bucket edges are
    joined, so only the kept rows travel further.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    forward = direction == "previous"
    prefix = prefix if prefix is not None else ("prev_" if forward else "next_")
    b = "__bucket"
    base = df.withColumn(b, time_bucket(F.col(time_col), bucket_seconds))
    sort = [F.col(c).asc() if forward else F.col(c).desc() for c in order]
    w = Window.partitionBy(*keys, b).orderBy(*sort)
    lagged = base.select("*", (F.row_number().over(w) == 1).alias("__first"),
                         *[F.lag(c).over(w).alias(prefix + c) for c in carry])
    if keep is not None:
        lagged = lagged.filter(F.col("__first") | keep(lambda c: F.col(prefix + c)))

    pick = F.max_by if forward else F.min_by
    edge = pick(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order]))
    wb = Window.partitionBy(*keys).orderBy(F.col(b).asc() if forward else F.col(b).desc())
    edges = (base.groupBy(*keys, b).agg(edge.alias("__edge"))
             .select(*keys, b, F.lag("__edge").over(wb).alias("__carry")))

    joined = lagged.join(edges, on=[*keys, b], how="left")
    resolved = {c: F.when(F.col("__first"), F.col("__carry")[c]).otherwise(F.col(prefix + c)) for c in carry}
    out = joined.select(*df.columns, *[resolved[c].alias(prefix + c) for c in carry])
    if keep is not None:
        out = out.filter(keep(lambda c: F.col(prefix + c)))
    return out


def fill_forward(df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str],
                 bucket_seconds: int = 24 * DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Replace NULLs in ``columns`` by the key's last earlier value, all columns in one pass.

    ``time_col`` is unique within ``keys``. Values pass from one time bucket to the next
    through one row per bucket, so a key's history is never sorted in one task.
    """
    b = "__bucket"
    base = df.withColumn(b, time_bucket(F.col(time_col), bucket_seconds))
    w = Window.partitionBy(*keys, b).orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    ends = base.groupBy(*keys, b).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(time_col))).alias(c) for c in columns])
    before = ends.select(*keys, b, *[F.last(c, ignorenulls=True).over(wb).alias(f"__{c}") for c in columns])
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(w), F.col(f"__{c}")) for c in columns}
    return base.join(before, [*keys, b]).withColumns(filled).select(*df.columns)


def ordinal(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str, name: str = "seq",
            bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add a 1-based position in ``order`` within ``keys`` (ties in any order).

    Exact copies are first collapsed to one row with a count (so a group of copies is
    pre-aggregated map-side), positions are computed per bucket plus the row count
    of all earlier buckets, and copies are expanded back with consecutive positions.
    """
    b = "__bucket"
    cols = list(df.columns)
    grouped = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
               .withColumn(b, time_bucket(F.col(time_col), bucket_seconds)))
    w = Window.partitionBy(*keys, b).orderBy(*[F.col(c) for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    within = grouped.withColumn("__upto", F.sum("__n").over(w))
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (grouped.groupBy(*keys, b).agg(F.sum("__n").alias("__bn"))
               .select(*keys, b, F.coalesce(F.sum("__bn").over(wb), F.lit(0)).alias("__offset")))
    j = within.join(offsets, on=[*keys, b], how="inner")
    last = F.col("__offset") + F.col("__upto")
    first = last - F.col("__n") + 1
    # Expand copies in chunks so no single array grows with the size of a copy group.
    chunk = F.lit(EXPAND_CHUNK)
    chunks = j.select(*cols, first.alias("__first"), last.alias("__last"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("__n") - 1) / chunk).cast("long")))
                      .alias("__c"))
    lo = F.col("__first") + F.col("__c") * chunk
    hi = F.least(F.col("__last"), lo + chunk - 1)
    return chunks.select(*cols, F.explode(F.sequence(lo, hi)).alias(name))


def as_of(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
          right_order: Sequence[str], values: Sequence[str], prefix: str = "asof_",
          bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For each left row, the values of the last right row at or before its time (same keys).

    Right rows are ordered by (right_time, *right_order); a right row at exactly the
    left time counts. A sort-based sweep over the union of both sides, bucketed in
    time, with each bucket's first rows carried in from the last right row of an
    earlier bucket: no pair of rows is ever formed, and no task holds a whole key.
    Adds ``prefix + v`` for each value column (NULL when there is no such right row).
    """
    b = "__b"
    vstruct = F.struct(*[F.col(v) for v in values])
    left_cols = [c for c in left.columns]
    l_rows = left.select(*[F.col(k) for k in keys], F.col(left_time).alias("__t"), F.lit(1).alias("__kind"),
                         F.lit(None).alias("__o"), F.lit(None).cast(right.select(vstruct.alias("v")).schema["v"]
                                                                     .dataType).alias("__v"),
                         F.struct(*[F.col(c) for c in left_cols]).alias("__left"))
    order_struct = F.struct(*[F.col(c) for c in right_order]) if right_order else F.lit(None)
    r_rows = right.select(*[F.col(k) for k in keys], F.col(right_time).alias("__t"), F.lit(0).alias("__kind"),
                          order_struct.alias("__o"), vstruct.alias("__v"),
                          F.lit(None).cast(left.select(F.struct(*[F.col(c) for c in left_cols]).alias("s"))
                                           .schema["s"].dataType).alias("__left"))
    if right_order:
        l_rows = l_rows.withColumn("__o", F.lit(None).cast(r_rows.schema["__o"].dataType))
    else:
        l_rows = l_rows.withColumn("__o", F.lit(None).cast("int"))
        r_rows = r_rows.withColumn("__o", F.lit(None).cast("int"))
    both = r_rows.unionByName(l_rows).withColumn(b, time_bucket(F.col("__t"), bucket_seconds))
    w = (Window.partitionBy(*keys, b).orderBy("__t", "__kind", "__o")
         .rowsBetween(Window.unboundedPreceding, 0))
    swept = both.withColumn("__hit", F.last("__v", ignorenulls=True).over(w)).filter(F.col("__kind") == 1)

    last_right = (right.withColumn(b, time_bucket(F.col(right_time), bucket_seconds))
                  .groupBy(*keys, b).agg(F.max_by(vstruct, F.struct(F.col(right_time), order_struct)).alias("__lv")))
    left_buckets = (left.select(*keys, time_bucket(F.col(left_time), bucket_seconds).alias(b)).distinct()
                    .withColumn("__lv", F.lit(None).cast(last_right.schema["__lv"].dataType)))
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = (last_right.unionByName(left_buckets).groupBy(*keys, b)
             .agg(F.first("__lv", ignorenulls=True).alias("__lv"))
             .select(*keys, b, F.last("__lv", ignorenulls=True).over(wb).alias("__in")))
    j = swept.join(carry, on=[*keys, b], how="left")
    hit = F.coalesce(F.col("__hit"), F.col("__in"))
    return j.select(*[F.col("__left")[c].alias(c) for c in left_cols],
                    *[hit[v].alias(prefix + v) for v in values])


def global_rank(df: DataFrame, order: Sequence[str], name: str = "rank") -> DataFrame:
    """A dense 1-based position over the whole DataFrame in ``order`` (ties broken arbitrarily).

    Distributed: a range-partitioned sort, row positions inside each partition, and
    offsets from the per-partition counts (one small row per partition). The sorted
    rows are checkpointed first so the positions and the counts see the same rows.
    """
    from wattrail.session import materialize
    ordered = df.orderBy(*order).select("*", F.spark_partition_id().alias("__p"),
                                         F.monotonically_increasing_id().alias("__m"))
    ordered = materialize(ordered)
    local = F.col("__m") - F.shiftleft(F.col("__p").cast("long"), 33)
    counts = ordered.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    wp = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__p", F.coalesce(F.sum("__n").over(wp), F.lit(0)).alias("__off"))
    j = ordered.join(F.broadcast(offsets), "__p")
    return j.select(*df.columns, (F.col("__off") + local + 1).alias(name))
