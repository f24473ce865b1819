"""Entity resolution for people registered under multiple player ids.

Two players match if they shared a team, their ages differ by at most a year, and their names are within edit
distance 1. The job avoids pairwise comparison by emitting only enough edges to produce the same connected components.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    length,
    lit,
    lower,
    overlay,
    sequence,
    sha2,
    struct,
    trim,
    when,
)

from statmart.operators.graphs import connected_components
from statmart.operators.joins import salted_join
from statmart.plans.lines import drop_null_keys, latest_per_key
from statmart.schemas import FACT, LINE_KEY, PLAYERS
from statmart.sources.scratch import materialize
from statmart.sources.tables import read_table

_NAME_GROUP_KEY = ["team_id", "name", "whole_years"]
_DIGEST_LENGTH = 64


def _get_registrations(fact: DataFrame, players: DataFrame) -> DataFrame:
    """Return one row per player and team, with the player's latest age and normalized name."""
    latest = latest_per_key(players, "player_id")
    profiles = latest.select(
        "player_id", lower(trim("player_name")).alias("name"), "age"
    )
    profiles = profiles.filter((col("name") != "") & isnotnull("age"))
    registrations = salted_join(
        drop_null_keys(fact).select(*LINE_KEY).distinct(),
        profiles,
        ["player_id"],
        sized_by=fact,
    )
    return registrations.withColumn("whole_years", floor("age"))


def _filter_match_candidates(name_groups: DataFrame) -> DataFrame:
    """Prune name groups that cannot match, before their names are exploded by character position.

    A single edit leaves the first or second half of the shorter name intact, so the halves serve as blocking keys.
    """
    blocking_key_exprs = ", ".join(
        f"xxhash64(team_id, {length_expr}, '{side}', {side}(name, int(({length_expr} + {round_up}) / 2)))"
        for length_expr in ("length(name)", "length(name) - 1")
        for round_up, side in enumerate(["left", "right"])
    )
    exploded = name_groups.withColumn(
        "half", expr(f"explode(array({blocking_key_exprs}))")
    )
    shared_keys = exploded.groupBy("half").count().filter("count > 1").select("half")
    return (
        salted_join(exploded, shared_keys, ["half"], "left_semi")
        .drop("half")
        .distinct()
    )


def _link_similar_names(name_groups: DataFrame) -> DataFrame:
    """Build edges between name groups whose names are within edit distance 1 and whose ages are within a year.

    Each name gets every blocking key (place, rest) for which inserting at most one character into `rest` at `place`
    yields the name. Two names share a key if and only if they are within edit distance 1. A block holds at most one
    name per possible character, so it fits in a window partition. Ordered by age, each group needs only one edge, to
    the oldest preceding group.
    """
    name, position = col("name"), col("place")
    deletion_variant = when(
        position <= length(name), overlay(name, lit(""), position, 1)
    )
    exploded = (
        name_groups.withColumn("place", explode(sequence(lit(1), length(name) + 1)))
        .withColumn("rest", explode(array(name, deletion_variant)))
        .filter(isnotnull("rest"))
        .withColumn(
            "rest",
            when(length("rest") < _DIGEST_LENGTH, col("rest")).otherwise(
                sha2("rest", 256)
            ),
        )
    )
    age_window = Window.partitionBy("team_id", "place", "rest").orderBy(
        "youngest", "other"
    )
    oldest_preceding = F.max(struct("oldest", "other")).over(
        age_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = exploded.withColumn("before", oldest_preceding).filter(
        col("youngest") - col("before.oldest") <= 1
    )
    return matches.select(col("before.other").alias("node"), "other")


def find_identity_clusters(fact: DataFrame, players: DataFrame) -> DataFrame:
    """Return each player who matches another, with the lowest id and the size of their connected component."""
    registrations = materialize(_get_registrations(fact, players))
    # Players with the same team, name and age in whole years all match, so the lowest id represents the group.
    name_groups = registrations.groupBy(*_NAME_GROUP_KEY).agg(
        F.min("player_id").alias("other"),
        F.min("age").alias("youngest"),
        F.max("age").alias("oldest"),
        count("*").alias("members"),
    )
    name_groups = materialize(name_groups)
    exact_matches = salted_join(
        registrations, name_groups.filter("members > 1"), _NAME_GROUP_KEY
    )
    fuzzy_matches = _link_similar_names(
        _filter_match_candidates(name_groups.drop("whole_years", "members"))
    )
    edges = exact_matches.select(col("player_id").alias("node"), "other").unionByName(
        fuzzy_matches
    )
    return connected_components(edges).toDF("player_id", "cluster_id", "cluster_size")


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with multiple player ids, who pass the uniqueness check but are double-counted in the mart."""
    return find_identity_clusters(
        read_table(spark, data_dir, FACT), read_table(spark, data_dir, PLAYERS)
    )
