"""Finding the outlet of a visit by its account name, where the id does not tell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import account_id


def comparable_name(name: str) -> Column:
    """A name in lower case without blanks at its ends; null if nothing is left."""
    return F.nullif(F.trim(F.lower(F.col(name))), F.lit(""))


def _nearby_keys(name: str) -> Column:
    """Hashes of a name and of what is left when one character that is no digit is dropped.

    Two names that differ by one such character, added, dropped or replaced, have a key in common.
    """
    c = F.col(name)
    rest = lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c)))
    places = F.filter(F.sequence(F.lit(1), F.length(c)), lambda i: ~F.substring(c, i, F.lit(1)).rlike("[0-9]"))
    return F.array_distinct(F.concat(F.array(F.xxhash64(c)), F.transform(places, lambda i: F.xxhash64(rest(i)))))


def known_names(visits: DataFrame, outlets: DataFrame) -> DataFrame:
    """(known_name, found) for every name that a master outlet has in the master or in any visit."""
    ids = outlets.where(F.col("customer").isNotNull())
    visited = visits.select("account", comparable_name("account_name").alias("known_name")).distinct()
    visited = visited.select("known_name", account_id("account").alias("found"))
    visited = visited.join(ids.select(F.col("customer").alias("found")), "found", "left_semi")
    named = ids.select(comparable_name("name").alias("known_name"), F.col("customer").alias("found"))
    return named.unionByName(visited).where("known_name is not null").distinct()


def match_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """For each of ``names`` (wanted) that matches: how ('same' or 'near'), with how many outlets of
    ``known`` (known_name, found), and which one if there is only one.

    Names match that are the same or, if there are none, that differ by one character and have
    the same digits.  Near names meet by keys, so no name is compared with all others.
    """
    def outlets(pairs: DataFrame, match: str) -> DataFrame:
        # Pairs are distinct, so counting rows counts outlets.
        candidates = F.count(F.lit(1))
        return pairs.groupBy("wanted").agg(
            F.lit(match).alias("match"), candidates.alias("candidates"), F.when(candidates == 1, F.min("found")).alias("found_customer")
        )

    same = outlets(names.join(known, names["wanted"] == known["known_name"]), "same")
    others = names.join(known, names["wanted"] == known["known_name"], "left_anti")
    keyed = others.select("wanted", F.explode(_nearby_keys("wanted")).alias("key"))
    known_keys = known.select("known_name").distinct().select("known_name", F.explode(_nearby_keys("known_name")).alias("key"))
    digits = lambda name: F.regexp_replace(name, "[^0-9]", "")
    met = keyed.join(known_keys, "key").select("wanted", "known_name").distinct()
    near = met.where((F.levenshtein("wanted", "known_name", 1) == 1) & (digits("wanted") == digits("known_name")))
    return same.unionByName(outlets(near.join(known, "known_name").select("wanted", "found").distinct(), "near"))


def recover_outlets(selected: DataFrame, visits: DataFrame, outlets: DataFrame) -> DataFrame:
    """Selected visits without a master outlet, with the outlet that their account name points to.

    ``match`` says how the name was found ('same', 'near' or 'none'), ``candidates`` for how many
    outlets; ``found_customer`` is null unless it is one.
    """
    ids = outlets.where(F.col("customer").isNotNull()).select("customer")
    lost = selected.join(ids, "customer", "left_anti").withColumn("wanted", comparable_name("account_name"))
    names = lost.select("wanted").where("wanted is not null").distinct()
    return lost.join(match_names(names, known_names(visits, outlets)), "wanted", "left").select(
        "visit_code", "account", "account_name", "minutes",
        F.coalesce("match", F.lit("none")).alias("match"), F.coalesce("candidates", F.lit(0)).alias("candidates"), "found_customer",
    )
