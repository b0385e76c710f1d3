"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.session import work_dir
from freightlens.sources.tables import write_table

# Shares into which the rows of one key are dealt in a join.
SHARES = 64


def spread_join(rows: DataFrame, found: DataFrame, key: list[str], by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``found``, which has one row for each ``key``, so that a key with very many rows is no single task.

    Each key's rows are dealt into :data:`SHARES` shares by the column ``by``. What was found
    goes to the shares of its key first, and from there to their rows.
    """
    dealt = rows.withColumn("share", F.pmod(F.xxhash64(by), F.lit(SHARES)))
    shares = dealt.select(*key, "share").distinct().join(found, key)
    return dealt.join(shares, [*key, "share"], how).drop("share")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node: columns ``node`` and ``component``.

    ``edges`` has integer columns ``a`` and ``b``, in any direction and with
    repeats; a node without an edge to another one isn't returned. Alternates
    the large-star and small-star steps of Kiveris et al. (2014): every step
    links neighbours to the smallest one near, so the number of rounds grows
    with the logarithm of the longest path. Each round is a table in the shared
    folder, so neither the plan nor the state on executors grows. A node with very
    many neighbours is dealt over many tasks.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    # Always from a node (a) to a smaller one (b).
    links = write_table(edges.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct(), f"{folder}/0")
    step = 0
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = spread_join(both.where("b > a"), nearest, ["a"], "b").select(F.col("b").alias("a"), F.col("m").alias("b"))
        step += 1
        large = write_table(large, f"{folder}/{step}-large")
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = spread_join(large, nearest, ["a"], "b").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        new = write_table(small.union(nearest.select("a", F.col("m").alias("b"))).distinct(), f"{folder}/{step}")
        # Settled when every node links once, to a node that links to none.
        roots = new.select(F.col("b").alias("a")).distinct()
        if not new.join(roots, "a", "left_semi").head(1) and not new.groupBy("a").count().where("count > 1").head(1):
            stars = new.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.union(new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        links = new


