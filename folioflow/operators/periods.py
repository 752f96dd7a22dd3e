"""Works per year of the period they were published in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioflow import KEY


def works_per_year(periods: DataFrame, clusters: DataFrame) -> DataFrame:
    """Count each work in every year that its period touches.

    ``periods`` has each record's ``period`` (struct of start, end and approximate, or null), ``clusters``
    its work. A work takes the period of most of its records, on ties the earliest, then the shortest.
    Returns year, n_works, n_within (works whose whole period lies in the year) and n_approximate, for
    years with works. Only the first and last year of a period are counted; the years between follow by
    adding up, so a long period costs no more than a short one.
    """
    work = ["cluster_shard_id", "cluster_item_id"]
    years = periods.filter(F.col("period").isNotNull()).select(
        *KEY, F.year("period.start").alias("first"), F.year("period.end").alias("last"), "period.approximate"
    )
    votes = years.join(clusters, KEY).groupBy(*work, "first", "last", "approximate").agg(F.count(F.lit(1)).alias("n"))
    chosen = votes.groupBy(*work).agg(F.min(F.struct(-F.col("n"), "first", "last", "approximate")).alias("p"))
    alike = chosen.groupBy("p.first", "p.last", "p.approximate").agg(F.count(F.lit(1)).alias("n"))
    n, about = F.col("n"), F.when(F.col("approximate"), F.col("n")).otherwise(0)
    within = F.when(F.col("first") == F.col("last"), n).otherwise(0)
    edges = alike.select(F.explode(F.array(
        F.struct(F.col("first").alias("year"), n.alias("n"), within.alias("within"), about.alias("about")),
        F.struct((F.col("last") + 1).alias("year"), (-n).alias("n"), F.lit(0).cast("long").alias("within"), (-about).alias("about")),
    )).alias("e")).select("e.*")
    # A row per year is left, so one window over all of them is small.
    changes = edges.groupBy("year").agg(F.sum("n").alias("n"), F.sum("within").alias("within"), F.sum("about").alias("about"))
    so_far = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    following = F.coalesce(F.lead("year").over(Window.orderBy("year")), F.col("year") + 1)
    running = changes.select("year", following.alias("until"), F.sum("n").over(so_far).alias("n_works"), "within", F.sum("about").over(so_far).alias("n_approximate"))
    each = running.filter("n_works > 0").select(
        F.explode(F.sequence("year", F.col("until") - 1)).alias("at"), "year", "n_works", "within", "n_approximate"
    )
    return each.select(F.col("at").alias("year"), "n_works", F.when(F.col("at") == F.col("year"), F.col("within")).otherwise(0).alias("n_within"), "n_approximate")
