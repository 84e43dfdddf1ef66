"""Listings and consistency checks of the stored squad and its shirt numbers.

Players and number rows are joined on the exact name; the number table has no
team column, so a team's numbers are those of its current players.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.operators.ordered import global_row_number
from plantilla.schema import PLAYER_FIELDS, PLAYER_SCHEMA, REPEAT_OTHER_NUMBER, REPEAT_SAME_NUMBER


def player_numbers(players: DataFrame, numbers: DataFrame, distinct: bool = True) -> DataFrame:
    """Stored players joined to their number rows: ``nombre, equipo, posicion, dorsal``."""
    n = numbers.select("jugador", "dorsal")
    if distinct:
        n = n.distinct()
    p = players.select("nombre", "equipo", "posicion")
    return p.join(n, p.nombre == n.jugador, "inner").select("nombre", "equipo", "posicion", "dorsal")


def team_roster(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Each team's players with position and number, by team, number and name."""
    pn = player_numbers(players, numbers)
    return pn.select("equipo", F.col("nombre").alias("jugador"), "posicion", "dorsal").orderBy(
        "equipo", "dorsal", "jugador"
    )


def roster_lines(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """The roster as one text line per player, numbered in display order."""
    roster = player_numbers(players, numbers).withColumnRenamed("nombre", "jugador")
    text = F.concat(
        F.lit("Equipo: "), F.col("equipo"), F.lit(", Jugador: "), F.col("jugador"),
        F.lit(", Posicion: "), F.col("posicion"), F.lit(", Dorsal: "), F.col("dorsal").cast("string"),
    )
    lines = roster.select("equipo", "dorsal", "jugador", text.alias("text"))
    return number_sorted_lines(lines, ["equipo", "dorsal", "jugador"])


def number_sorted_lines(df: DataFrame, order) -> DataFrame:
    """``(line_no, text)`` with lines numbered from 1 in ``order``."""
    return global_row_number(df, order, "line_no").select(F.col("line_no").cast("int"), "text")


def distinct_teams(players: DataFrame) -> DataFrame:
    return players.select("equipo").distinct()


def repeated_assignments(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """The audit as written: the same player and number joined more than once."""
    pn = player_numbers(players, numbers, distinct=False)
    return (
        pn.groupBy("equipo", F.col("nombre").alias("jugador"), "dorsal")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select("equipo", "jugador", "dorsal", "n")
    )


def shared_numbers(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Every stored player sharing a number with a team-mate.

    Holder counts per (team, number) are pre-aggregated and joined back, so a
    crowded team is never gathered into one window."""
    pn = player_numbers(players, numbers)
    counts = pn.groupBy("equipo", "dorsal").agg(F.countDistinct("nombre").alias("_holders"))
    shared = counts.filter(F.col("_holders") > 1).drop("_holders")
    return pn.join(shared, ["equipo", "dorsal"], "left_semi").select("dorsal", "nombre", "posicion", "equipo")


def check_numbers_audit(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """For each repeated assignment, every joined row holding that team's number."""
    pn = player_numbers(players, numbers, distinct=False)
    found = repeated_assignments(players, numbers).select("equipo", "dorsal").distinct()
    return pn.join(found, ["equipo", "dorsal"], "left_semi").select("equipo", "dorsal", "nombre", "posicion")


def orphan_numbers(players: DataFrame, numbers: DataFrame) -> DataFrame:
    n = numbers.select("jugador", "dorsal").distinct()
    return n.join(players.select(F.col("nombre").alias("jugador")), "jugador", "left_anti")


def players_without_number(players: DataFrame, numbers: DataFrame) -> DataFrame:
    held = numbers.select(F.col("jugador").alias("nombre"))
    return players.join(held, "nombre", "left_anti").select("nombre", "equipo", "posicion")


def multi_number_players(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Players with two or more distinct numbers, and those numbers ascending.

    Only players already known to hold several numbers are collected, and a
    player's numbers are at most the rows naming them."""
    pn = player_numbers(players, numbers)
    return (
        pn.groupBy("nombre", "equipo")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("dorsal")).alias("dorsales"))
        .filter(F.col("n") > 1)
    )


def store_integrity_report(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """One row per consistency check with the number of rows it finds.

    Players and numbers, each counted once with their copies, are joined a single
    time.  What a check counts is then told by the group of a team's number or by
    that of a player."""
    p = players.groupBy("nombre", "equipo").agg(F.count(F.lit(1)).alias("_players"))
    n = numbers.groupBy("jugador", "dorsal").agg(F.count(F.lit(1)).alias("_copies"))
    pairs = p.join(n, p.nombre == n.jugador, "full")
    held = F.when(F.col("_copies").isNotNull(), F.col("_players"))  # null unless both sides are there
    groups = pairs.groupingSets([["equipo", "dorsal"], ["nombre", "equipo"]], "equipo", "dorsal", "nombre").agg(
        F.grouping("nombre").alias("_of_number"),
        F.count(held).alias("_holders"),
        F.sum(held).alias("_held"),
        F.count_if(held * F.col("_copies") > 1).alias("_repeated"),
        F.count_if(F.col("_players").isNull()).alias("_orphans"),
        F.sum(F.when(F.col("_copies").isNull(), F.col("_players"))).alias("_without"),
    )
    of_number = F.col("_of_number") == 1
    shared = of_number & F.col("equipo").isNotNull() & F.col("dorsal").isNotNull() & (F.col("_holders") > 1)
    found = {
        "shared_numbers": F.sum(F.when(shared, F.col("_held"))),
        "repeated_assignments": F.sum(F.when(of_number, F.col("_repeated"))),
        "orphan_numbers": F.sum(F.when(of_number, F.col("_orphans"))),
        "players_without_number": F.sum(F.when(of_number, F.col("_without"))),
        "multi_number_players": F.count_if(~of_number & (F.col("_held") > 1)),
    }
    checks = [F.struct(F.lit(name).alias("check_name"), F.coalesce(name, F.lit(0)).cast("long").alias("found")) for name in found]
    return groups.agg(*[count.alias(name) for name, count in found.items()]).select(F.inline(F.array(*checks)))


def team_number_usage(players: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per stored team: players, distinct numbers held, highest number and how
    many held numbers are 13 or more."""
    sizes = players.groupBy("equipo").agg(F.count(F.lit(1)).alias("players"))
    held = player_numbers(players, numbers).select("equipo", "dorsal").distinct()
    usage = held.groupBy("equipo").agg(
        F.count(F.lit(1)).alias("numbers"),
        F.max("dorsal").alias("max_dorsal"),
        F.sum(F.when(F.col("dorsal") >= 13, 1).otherwise(0)).alias("overflow"),
    )
    out = sizes.join(usage, "equipo", "left")
    return out.select(
        "equipo", "players", F.coalesce("numbers", F.lit(0)).cast("long").alias("numbers"), "max_dorsal",
        F.coalesce("overflow", F.lit(0)).cast("long").alias("overflow"),
    )


def vacant_core_numbers(players: DataFrame, numbers: DataFrame, top: int = 12) -> DataFrame:
    """Per stored team, the numbers 1 to ``top`` that none of its players holds."""
    teams = players.select("equipo").distinct()
    core = teams.select("equipo", F.explode(F.sequence(F.lit(1), F.lit(top))).alias("dorsal"))
    held = player_numbers(players, numbers).select("equipo", "dorsal")
    return core.join(held, ["equipo", "dorsal"], "left_anti")


def truncated_team_collisions(players: DataFrame, width: int = 28) -> DataFrame:
    """Teams whose first ``width`` characters equal another team's."""
    teams = players.select("equipo").distinct().withColumn("shown", F.substring("equipo", 1, width))
    sharing = teams.groupBy("shown").agg(F.count(F.lit(1)).alias("teams_sharing")).filter(F.col("teams_sharing") > 1)
    return teams.join(sharing, "shown", "inner").select("equipo", "shown", "teams_sharing")


def resend_changes(typed: DataFrame, outcome: DataFrame, players: DataFrame) -> DataFrame:
    """The fields in which a record rejected as a repeat differs from the record
    held under its name: the stored player, else the row accepted earlier.  One row
    per differing field, both values as text; an unchanged repeat gives none."""
    own = [F.col(f).cast(PLAYER_SCHEMA[f].dataType).cast("string").alias(f) for f in PLAYER_FIELDS]
    judged = typed.select("arrival_id", *own).join(outcome.select("arrival_id", "reason"), "arrival_id")
    repeats = judged.filter(F.col("reason").isin(REPEAT_SAME_NUMBER, REPEAT_OTHER_NUMBER))
    held = players.select(*own).unionByName(judged.filter(F.col("reason").isNull()).select(*PLAYER_FIELDS))
    held = held.select("nombre", *[F.col(f).alias(f"_held_{f}") for f in PLAYER_FIELDS if f != "nombre"])
    fields = [
        F.struct(F.lit(f).alias("field"), F.col(f"_held_{f}").alias("held_value"), F.col(f).alias("received_value"))
        for f in PLAYER_FIELDS
        if f != "nombre"
    ]
    pairs = repeats.join(held, "nombre").select("arrival_id", "nombre", F.inline(F.array(*fields)))
    return pairs.filter(~F.col("held_value").eqNullSafe(F.col("received_value")))
