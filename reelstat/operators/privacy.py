"""How easily users can be singled out by what is known of their ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.columns import utc_date_of_epoch
from reelstat.session import stored


def rating_facts(ratings: DataFrame) -> DataFrame:
    """``user_id, fact`` once each: a movie, its rating and the UTC month, where none of them is null."""
    known = ratings.where("movie_id is not null and rating is not null and ts is not null")
    month = F.trunc(utc_date_of_epoch(F.col("ts")), "month")
    return known.select("user_id", F.struct("movie_id", "rating", month.alias("month")).alias("fact")).distinct()


def users_with_own_pair(facts: DataFrame, counts: DataFrame, users: DataFrame) -> DataFrame:
    """Those ``users`` who have two facts that no other user has both of.

    ``counts`` tells how many users hold each fact. Pairs that two of
    ``users`` share drop out first; each pair left is looked for only among
    the holders of its rarer fact.
    """
    held = stored(facts.join(users, "user_id", "left_semi").join(counts, "fact").select("user_id", F.struct("n", "fact").alias("held")), "shared-facts")
    rare, other = held.select("user_id", F.col("held").alias("rare")), held.select("user_id", F.col("held").alias("other"))
    pairs = rare.join(other, "user_id").where(F.col("rare") < F.col("other")).select("user_id", F.col("rare.fact").alias("rare"), F.col("other.fact").alias("other"))
    lone = pairs.groupBy("rare", "other").agg(F.count("*").alias("n"), F.min("user_id").alias("user_id")).where("n = 1").drop("n")
    lone = stored(lone, "lone-pairs")
    holders = facts.select(F.col("user_id").alias("holder"), F.col("fact").alias("rare"))
    met = lone.join(holders, "rare").where("holder != user_id").select("holder", "rare", "other")
    taken = met.join(facts.select(F.col("user_id").alias("holder"), F.col("fact").alias("other")), ["holder", "other"], "left_semi")
    return lone.join(taken.select("rare", "other").distinct(), ["rare", "other"], "left_anti").select("user_id").distinct()


def privacy_risk(ratings: DataFrame) -> DataFrame:
    """Per user with a fact: ``n_facts``, ``n_unique`` of them held by nobody else, and ``facts_needed`` to single them out.

    ``facts_needed`` is 1 with a unique fact, 2 with a pair of facts that no
    other user has both of, else null.
    """
    # Tables on disk, so that joins know their sizes and can split facts that very many users share.
    facts = stored(rating_facts(ratings), "facts")
    counts = stored(facts.groupBy("fact").agg(F.count("*").alias("n"), F.min("user_id").alias("user_id")), "fact-counts")
    unique = counts.where("n = 1").groupBy("user_id").agg(F.count("*").alias("n_unique"))
    users = facts.groupBy("user_id").agg(F.count("*").alias("n_facts")).join(unique, "user_id", "left")
    users = stored(users.select("user_id", "n_facts", F.coalesce("n_unique", F.lit(0)).alias("n_unique")), "fact-users")
    paired = users_with_own_pair(facts, counts.select("fact", "n"), users.where("n_unique = 0 and n_facts > 1"))
    needed = F.when(F.col("n_unique") > 0, 1).when(F.col("paired"), 2)
    return users.join(paired.withColumn("paired", F.lit(True)), "user_id", "left").select("user_id", "n_facts", "n_unique", needed.alias("facts_needed"))
