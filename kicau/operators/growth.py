"""How the groups of a growing graph come together, day by day.

The graph of a day holds all edges dated up to then, so two groups join once and for all. Its whole history
fits into one row for each user and one for each joining:

    name   into   since
    null   null   a day with edges
    ana    null   the first day on which ana has an edge
    budi   ana    the day on which the group named after budi joined the one named after ana

Groups are named after their smallest member at the time. Histories of parts of the edges, by batch or by region, can be merged
in any order: ``merge_histories`` takes the joinings as links between users, next to those of the other parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kicau.operators.activity import edge_day, named_edges
from kicau.operators.components import star_components
from kicau.session import new_run_dir


def history_of_edges(edges: DataFrame) -> DataFrame:
    """The history of some edges by themselves. Edges without both names or without a day are left out."""
    spark, path = edges.sparkSession, new_run_dir(edges.sparkSession, "dated_edges")
    named_edges(edges).select("Source", "Target", edge_day().alias("day")).where("day is not null").distinct().write.parquet(path)
    none = F.lit(None).cast("string")
    row = lambda name, into: F.struct(name.alias("name"), into.alias("into"), F.col("day").alias("since"))
    source, target = F.col("Source"), F.col("Target")
    return merge_histories(spark.read.parquet(path).select(
        F.inline(F.array(row(none, none), row(source, none), row(target, none), row(source, target)))
    ))


def merge_histories(rows: DataFrame) -> DataFrame:
    """One history from the rows of several."""
    days = rows.where("name is null").distinct()
    seen = rows.where("name is not null and into is null").groupBy("name", "into").agg(F.min("since").alias("since"))
    return days.unionByName(seen).unionByName(_joinings(rows.where("into is not null")))


def _joinings(links: DataFrame) -> DataFrame:
    """Which group joined which other one on every day: each name at most once.

    Days are halved again and again. In every block of days, the groups made by its first half take the place of
    their members in the links of its second half. In the end, each day's links run between the groups of the day before.
    All blocks of one size are solved together, so a year takes nine steps and not 365.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "growth")

    def written(rows: DataFrame, name: str) -> DataFrame:
        ends = rows.where("a <> b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        ends.agg(F.min("since").alias("since")).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    table = written(links.select(F.col("name").alias("a"), F.col("into").alias("b"), "since"), "links")
    # At most one row for each day of the calendar.
    days = [(r.since, k) for k, r in enumerate(table.select("since").distinct().orderBy("since").collect())]
    place = spark.createDataFrame(days, "since date, place int")
    size = 1 << max(len(days) - 1, 0).bit_length()
    while size > 1:
        placed = table.join(F.broadcast(place), "since").withColumn("block", F.floor(F.col("place") / size))
        early = F.col("place") % size < size // 2
        groups = _groups(placed.where(early))
        late = placed.where(~early)
        for end in ("a", "b"):
            own = groups.select("block", F.col("name").alias(end), "into")
            late = late.join(own.hint("merge"), ["block", end], "left").withColumn(end, F.coalesce("into", end)).drop("into")
        table = written(placed.where(early).select("a", "b", "since").union(late.select("a", "b", "since")), f"blocks_of_{size // 2}")
        size //= 2
    return _groups(table.withColumn("block", F.col("since"))).where("name <> into").select("name", "into", F.col("block").alias("since"))


def _groups(links: DataFrame) -> DataFrame:
    """Connected names within every block, each with the smallest one of its group."""
    ends = [F.struct("block", F.col(end).alias("name")).alias(end) for end in ("a", "b")]
    found = star_components(links.select(*ends), "a", "b")
    return found.select("node.block", "node.name", F.col("component.name").alias("into"))


def growth_by_day(history: DataFrame) -> DataFrame:
    """Users, groups, the largest group and the groups joined, for each day with edges."""
    seen = history.where("name is not null and into is null").select("name", "since")
    joins = history.where("into is not null")
    began = seen.withColumnRenamed("since", "began")
    both = joins.join(began, "name").withColumnRenamed("began", "name_began").join(began.withColumnRenamed("name", "into"), "into")
    # Of the groups that became one, those with a user of an earlier day count, less the one that is left.
    joined = (
        both.groupBy("into", "since").agg((F.count_if(F.col("name_began") < F.col("since")) + F.max((F.col("began") < F.col("since")).cast("int"))).alias("old"))
        .groupBy("since").agg(F.sum(F.greatest(F.col("old") - 1, F.lit(0))).alias("joined"))
    )
    so_far = Window.partitionBy("into").orderBy("since")
    sizes = joins.join(_members(seen, joins), "name").groupBy("into", "since").agg(F.sum("members").alias("members"))
    largest = sizes.withColumn("size", 1 + F.sum("members").over(so_far)).groupBy("since").agg(F.max("size").alias("size"))
    days = history.where("name is null").select("since")
    for part in (seen.groupBy("since").agg(F.count("*").alias("new")), joins.groupBy("since").agg(F.count("*").alias("gone")), joined, largest):
        days = days.join(part, "since", "left")
    # One row a day from here on.
    until = Window.orderBy("since")
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(until)
    return days.select(
        F.col("since").alias("day"), total("new").alias("users"), (total("new") - total("gone")).alias("components"),
        F.coalesce(F.max("size").over(until), F.lit(1)).cast("long").alias("largest"), F.coalesce("joined", F.lit(0)).cast("long").alias("joined"),
    )


def _members(seen: DataFrame, joins: DataFrame) -> DataFrame:
    """How many users each group had when it joined another: name, members.

    Every name counts those up to 1, 2, 4... joinings below it, so a long row of joinings takes few steps.
    """
    spark = seen.sparkSession
    folder = new_run_dir(spark, "members")
    rows, step = seen.join(joins.select("name", "into"), "name", "left").select("name", F.col("into").alias("up"), F.lit(1).cast("long").alias("members")), 0
    while True:
        rows.write.parquet(f"{folder}/{step}")
        rows = spark.read.parquet(f"{folder}/{step}")
        if rows.where("up is not null").isEmpty():
            return rows.select("name", "members")
        below = rows.where("up is not null").groupBy(F.col("up").alias("name")).agg(F.sum("members").alias("below"))
        above = rows.select(F.col("name").alias("up"), F.col("up").alias("next"))
        rows = rows.join(below.hint("merge"), "name", "left").join(above.hint("merge"), "up", "left").select(
            "name", F.col("next").alias("up"), (F.col("members") + F.coalesce("below", F.lit(0))).alias("members")
        )
        step += 1
