"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then a hash of the whole text.

Each step only goes on with groups that still hold several texts. The first two reduce
every text to two numbers. The texts of groups that are left are then read again, in
full. Only hashes are shuffled, never texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattrail.session import storage_dir

#: Characters at the beginning of a text that the second step hashes.
PREFIX = 512
#: Surviving groups are looked up by bucket, of which there are at most so many to broadcast.
BUCKETS = 1 << 20
#: Largest groups whose rows are matched by broadcast; any other holds less than one row in so many.
LARGE_GROUPS = 1000


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")


def _join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Joins rows to their groups, even if one group has most of the rows."""
    large = groups.orderBy(F.desc("group_size"), key).limit(LARGE_GROUPS)
    tried = rows.join(F.broadcast(large), key, "left")
    rest = tried.where("group_size is null").select(*rows.columns).join(groups, key)
    return tried.where("group_size is not null").unionByName(rest)


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """All rows and columns but ``text``, with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal if they are identical once every run of white space is one space; null
    texts count as empty. Of equal texts, the row with the smallest ``doc_id`` is kept.
    Equal texts that share an id are kept or dropped together; those without an id are
    kept only if no equal text has one. The three new columns replace any of their names.
    """
    spark = documents.sparkSession
    folder = f"{storage_dir(spark)}/duplicates-{uuid.uuid4().hex}"

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    own = [c for c in documents.columns if c not in ("text", "keep_id", "group_size", "kept")]
    whole = normalised(F.col("text"))
    length, start = F.octet_length(whole), F.xxhash64(F.substring(whole, 1, PREFIX))
    marks = keep(documents.select(*own, length.alias("__length"), start.alias("__start")), "marks")

    several = lambda df, *keys: df.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    # Texts of n different lengths have n * n / 2 bytes or more, so there are few lengths to broadcast.
    same_length = marks.join(F.broadcast(several(marks, "__length")), "__length", "left_semi")
    bucket = F.pmod(F.xxhash64("__length", "__start"), F.lit(BUCKETS))
    crowded = keep(several(same_length, "__length", "__start").select(bucket.alias("__bucket")).distinct(), "crowded")

    # A bucket may hold single texts too; their whole hash then leaves them alone.
    read_again = (documents.select(*own, "text", length.alias("__length"), start.alias("__start")).withColumn("__bucket", bucket)
                  .join(F.broadcast(crowded), "__bucket", "left_semi"))
    hashed = keep(read_again.select(*own, F.sha2(whole, 256).alias("__hash")), "hashed")
    groups = keep(hashed.groupBy("__hash").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    alone = (marks.withColumn("__bucket", bucket).join(F.broadcast(crowded), "__bucket", "left_anti")
             .select(*own, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
    return (_join_groups(hashed, groups, "__hash").drop("__hash").unionByName(alone)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))
