"""Accounts behind screen names.

A screen name can change its case, be given up and be taken by another account; an account's id stays. Edges
carry names, so these operators find the ids that the posts themselves give for both ends, and work with those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kicau.functions import rules
from kicau.functions.time import truncate_to

BUCKET_SECONDS = 3600


def edges_with_ids(interactions: DataFrame) -> DataFrame:
    """Edges with ``source_id`` and ``target_id``, null where a post doesn't say which account it means.

    A reply gives the id of the account it answers, a quote or retweet the author in the status that it carries. A
    retweet without one may name its target in the text; then the first mention of that name gives the id.
    """
    named = rules.mention(F.col("Text"))
    mentioned = F.filter("mentions", lambda m: m["Id"].isNotNull() & (F.lower(m["ScreenName"]) == F.lower(named)))
    target = (
        F.when(F.col("Interaction") == "reply", F.col("reply_user_id"))
        .when(F.col("Interaction") == "quote", F.col("QuotedDF.User.Id"))
        .when(F.col("IsRetweet"), F.col("RetweetDF.User.Id"))
        .otherwise(F.get(mentioned, F.lit(0))["Id"])
    )
    return interactions.select(
        "CreatedAt", F.col("ScreenName").alias("Source"), "Target", "Interaction", F.col("user_id").alias("source_id"), target.alias("target_id")
    )


def account_edges(edges: DataFrame) -> DataFrame:
    """Weighted edges between account ids, with a name of each end; edges with an unknown end are left out."""
    return edges.where("source_id is not null and target_id is not null").groupBy("source_id", "target_id", "Interaction").agg(
        F.count("*").alias("weight"), F.max("Source").alias("source_name"), F.max("Target").alias("target_name")
    )


def accounts(edges: DataFrame) -> DataFrame:
    """One row for each account of a weighted edge table: a name, what it started and received, and its partners."""
    end = lambda own, other, name, started, received: edges.select(
        F.col(own).alias("account_id"), F.col(other).alias("other"), F.col(name).alias("name"), started.alias("started"), received.alias("received")
    )
    both = end("source_id", "target_id", "source_name", F.col("weight"), F.lit(0)).union(
        end("target_id", "source_id", "target_name", F.lit(0), F.col("weight"))
    )
    # First by pair, so that an account with very many partners is added up in parts.
    pairs = both.groupBy("account_id", "other").agg(F.max("name").alias("name"), F.sum("started").alias("started"), F.sum("received").alias("received"))
    return pairs.groupBy("account_id").agg(
        F.max("name").alias("screen_name"), F.sum("started").alias("started"), F.sum("received").alias("received"),
        F.count_if(F.col("other") != F.col("account_id")).alias("partners"),
    )


def name_holders(edges: DataFrame) -> DataFrame:
    """Edges with ``source_account`` and ``target_account``, the accounts that their two names belonged to at the time.

    An end with an id belongs to that account, and shows that it held the name then. A target without one belongs to
    the account last shown with the name, in any case of letters, at or before the edge's time; of several in one second, to the smallest id.
    Edges without a time are left out.
    """
    timed = edges.where("CreatedAt is not null").withColumn("target_name", _name(F.col("Target")))
    shown = sightings(timed)
    unknown = timed.where("target_id is null and target_name is not null")
    asked = unknown.select(F.col("target_name").alias("name"), F.col("CreatedAt").alias("at")).distinct()
    held = _with_last(shown, asked)
    return timed.join(
        held.select(F.col("name").alias("target_name"), F.col("at").alias("CreatedAt"), "holder"), ["target_name", "CreatedAt"], "left"
    ).select(
        "CreatedAt", "Source", "Target", "Interaction", F.col("source_id").alias("source_account"),
        F.coalesce("target_id", "holder").alias("target_account"),
    )


def _name(name: Column) -> Column:
    """Names compare in lower case; an empty one is none."""
    return F.when(name != "", F.lower(name))


def sightings(edges: DataFrame) -> DataFrame:
    """Which accounts were shown with a name, and when: name, at, account."""
    ends = [
        edges.select(_name(F.col(name)).alias("name"), F.col("CreatedAt").alias("at"), F.col(id).alias("account"))
        for name, id in (("Source", "source_id"), ("Target", "target_id"))
    ]
    return ends[0].union(ends[1]).where("name is not null and account is not null and at is not null").distinct()


def _with_last(shown: DataFrame, asked: DataFrame) -> DataFrame:
    """For every name and time asked for, the account last shown until then.

    A popular name is not sorted as a whole: each hour is searched by itself, and falls back on the last account of
    the hours before it.
    """
    rows = shown.groupBy("name", "at").agg(F.min("account").alias("holder")).unionByName(asked, allowMissingColumns=True)
    rows = rows.groupBy("name", "at").agg(F.max("holder").alias("holder")).withColumn("hour", truncate_to(F.col("at"), BUCKET_SECONDS))
    of_hour = rows.groupBy("name", "hour").agg(F.max_by("holder", F.when(F.col("holder").isNotNull(), F.col("at"))).alias("latest"))
    before = Window.partitionBy("name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = of_hour.select("name", "hour", F.last("latest", ignorenulls=True).over(before).alias("earlier"))
    own = F.last("holder", ignorenulls=True).over(Window.partitionBy("name", "hour").orderBy("at"))
    return rows.withColumn("own", own).join(earlier, ["name", "hour"]).select("name", "at", F.coalesce("own", "earlier").alias("holder"))


def _with_next(shown: DataFrame) -> DataFrame:
    """For every name and time at which it was shown, the account shown with it next."""
    rows = shown.groupBy("name", "at").agg(F.min("account").alias("holder")).withColumn("hour", truncate_to(F.col("at"), BUCKET_SECONDS))
    first = rows.groupBy("name", "hour").agg(F.min_by("holder", "at").alias("first"))
    later = first.select("name", "hour", F.lead("first").over(Window.partitionBy("name").orderBy("hour")).alias("later"))
    own = F.lead("holder").over(Window.partitionBy("name", "hour").orderBy("at"))
    return rows.withColumn("own", own).join(later, ["name", "hour"]).select("name", "at", F.coalesce("own", "later").alias("next"))


def shared_names(edges: DataFrame, held: DataFrame) -> DataFrame:
    """Names that several accounts have been shown with, one row for each of these accounts.

    ``edges`` are those of ``edges_with_ids``, ``held`` the same ones from ``name_holders``.
    """
    shown = sightings(edges)
    spans = shown.groupBy("name", "account").agg(F.min("at").alias("first_held"), F.max("at").alias("last_held"))
    shared = spans.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    count = lambda name, account, alias: held.groupBy(_name(F.col(name)).alias("name"), F.col(account).alias("account")).agg(F.count("*").alias(alias))
    following = _with_next(shown.join(shared, "name", "left_semi"))
    return (
        spans.join(shared, "name", "left_semi")
        .join(count("Source", "source_account", "started"), ["name", "account"], "left")
        .join(count("Target", "target_account", "received"), ["name", "account"], "left")
        .join(following.select("name", F.col("at").alias("last_held"), F.col("next").alias("taken_by")), ["name", "last_held"], "left")
        .select(
            F.col("name").alias("screen_name"), F.col("account").alias("account_id"), "first_held", "last_held",
            F.coalesce("started", F.lit(0)).alias("started"), F.coalesce("received", F.lit(0)).alias("received"), "taken_by",
        )
    )
