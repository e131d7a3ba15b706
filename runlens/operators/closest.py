"""Closest path: the stored path that shares the longest beginning with a wanted one.

In sorted order the closest path stands right before or after the wanted one, so
each is compared with two neighbours and never with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.exprs import is_blank
from runlens.session import checkpoint_dir


def without_dot_segments(path: str | Column) -> Column:
    return F.array_join(F.filter(F.split(path, "/"), lambda x: x != "."), "/")


def common_length(a: str, b: str) -> Column:
    """Number of characters with which both texts begin; 0 if one is NULL."""
    same = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: F.coalesce(x == y, F.lit(False)))
    different = F.array_position(same, F.lit(False))
    return F.coalesce(F.when(F.least(F.length(a), F.length(b)) == 0, 0).when(different == 0, F.length(a)).otherwise(different - 1), F.lit(0)).cast("int")


def with_neighbours(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Adds to each distinct ``text`` the last path up to it (``before``) and the first from it on (``after``).

    ``paths`` has one column, path. Both are sorted together in ranges; a range
    learns from a table of one row per range what the others hold. What follows a row is
    looked up in descending order, since a window to the end is read again for each row.
    """
    checkpoint_dir(texts.sparkSession)
    rows = paths.select(F.col("path").alias("text"), "path").unionByName(texts.select("text"), allowMissingColumns=True)
    rows = rows.groupBy("text").agg(F.max("path").alias("path"))
    ranges = rows.repartitionByRange("text").withColumn("part", F.spark_partition_id()).checkpoint()

    edges = ranges.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    up_to = lambda window, last: window.rowsBetween(Window.unboundedPreceding, last)
    edges = edges.select(
        "part",
        F.max("last").over(up_to(Window.orderBy("part"), -1)).alias("last_before"),
        F.min("first").over(up_to(Window.orderBy(F.desc("part")), -1)).alias("first_after"),
    )
    own = Window.partitionBy("part")
    before = F.max("path").over(up_to(own.orderBy("text"), Window.currentRow))
    after = F.min("path").over(up_to(own.orderBy(F.desc("text")), Window.currentRow))
    found = ranges.withColumns({"before": before, "after": after}).join(edges, "part")
    found = found.select("text", F.coalesce("before", "last_before").alias("before"), F.coalesce("after", "first_after").alias("after"))
    return texts.select("text").distinct().join(found, "text")


def closest_paths(wanted: DataFrame, stored: DataFrame) -> DataFrame:
    """For each distinct path of ``wanted`` the closest one of ``stored``; both have one column, path.

    Path segments '.' don't count. Of several with an equally long common
    beginning the first in code point order is taken, also where nothing is
    shared. NULL and blank paths take no part.
    """
    usable = ~is_blank("path")
    wanted = wanted.filter(usable).distinct().withColumn("text", without_dot_segments("path"))
    written = stored.filter(usable).groupBy(without_dot_segments("path").alias("match")).agg(F.min("path").alias("closest"))
    paths = written.select(F.col("match").alias("path"))

    near = with_neighbours(paths, wanted.select("text"))
    near = near.withColumn("length", F.greatest(common_length("text", "before"), common_length("text", "after")))
    near = near.withColumn("beginning", F.expr("substring(text, 1, length)")).select("text", "beginning", "length")
    # Paths with this beginning stand together; the first of them is the first path from it on.
    first = with_neighbours(paths, near.select(F.col("beginning").alias("text"))).select(F.col("text").alias("beginning"), F.col("after").alias("match"))
    found = near.join(first, "beginning").join(written, "match", "left")
    return wanted.join(found, "text").select(
        "path", "closest", F.col("length").alias("common_length"), F.coalesce(F.col("text") == F.col("match"), F.lit(False)).alias("is_same")
    )
