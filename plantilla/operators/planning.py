"""Squad planning: cover by position, market value by age, and where teams sign from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.operators.ordered import running_total
from plantilla.schema import OVERFLOW_START

#: Position classes by the preferred number of a position.
CLASSES = {"goalkeeper": [1], "defence": [2, 3, 4], "midfield": [5, 8, 10], "attack": [7, 9]}
AGE_BAND = 5


def with_position_class(players: DataFrame, rules: DataFrame) -> DataFrame:
    """Players whose position is a known label, ignoring case, with its ``position_class``."""
    named = F.coalesce(*[F.when(F.col("pref").isin(prefs), F.lit(name)) for name, prefs in CLASSES.items()])
    classes = rules.select(F.lower("label").alias("_label"), named.alias("position_class")).distinct()
    known = classes.filter(F.col("position_class").isNotNull())
    return players.join(known, F.lower("posicion") == F.col("_label")).drop("_label")


def position_depth_by_team(players: DataFrame, numbers: DataFrame, rules: DataFrame) -> DataFrame:
    """Per team and class: players, and the share of them with a core number.
    Every team has a row for every class, so missing cover shows as 0 players."""
    core = numbers.filter(F.col("dorsal") < OVERFLOW_START).select(F.col("jugador").alias("nombre"), F.lit(1).alias("_core")).distinct()
    found = with_position_class(players.select("nombre", "posicion", "equipo"), rules).join(core, "nombre", "left")
    counts = found.groupBy("equipo", "position_class").agg(
        F.count(F.lit(1)).alias("players"), (F.count("_core") / F.count(F.lit(1))).alias("core_share")
    )
    every = players.select("equipo").distinct().withColumn("position_class", F.explode(F.array(*[F.lit(c) for c in CLASSES])))
    joined = every.join(counts, ["equipo", "position_class"], "left")
    return joined.select("equipo", "position_class", F.coalesce("players", F.lit(0)).alias("players"), "core_share")


def exact_medians(rows: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """The exact median of ``value`` per ``group`` (not NULL), from running counts
    over its distinct values, so that no group has to fit in one task."""
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_bucket", F.floor(F.col(value) / 1000).cast("long"))
    totals = counts.groupBy(*group).agg(F.sum("_n").alias("_all"))
    upto = running_total(counts, group, [value], F.col("_n"), "_upto", carry=totals)

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("_upto") >= place, F.col(value)))

    middle = (at(F.floor((F.col("_all") + 1) / 2)) + at(F.floor(F.col("_all") / 2) + 1)) / 2
    return upto.groupBy(*group).agg(middle.cast("decimal(11,3)").alias(out))


def value_by_age_band(players: DataFrame, rules: DataFrame) -> DataFrame:
    """Players, median and highest market value per five-year age band and class.
    Players without an age form a band of their own."""
    band = F.coalesce((F.floor(F.col("edad") / AGE_BAND) * AGE_BAND).cast("int"), F.lit(-1))
    rows = with_position_class(players.select("posicion", "edad", "valor"), rules).withColumn("_band", band)
    keys = ["_band", "position_class"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("players"), F.max("valor").alias("valor_max"))
    both = counts.join(exact_medians(rows, keys, "valor", "valor_median"), keys, "left")
    return both.select(F.when(F.col("_band") >= 0, F.col("_band")).alias("age_from"), "position_class", "players", "valor_median", "valor_max")


def previous_club_to_team_flows(players: DataFrame) -> DataFrame:
    """Signings per previous club and new team, with the first and latest date."""
    signed = players.filter(F.col("equipo_anterior").isNotNull()).groupBy("equipo_anterior", "equipo")
    return signed.agg(F.count(F.lit(1)).alias("signings"), F.min("fichado").alias("first_signed"), F.max("fichado").alias("last_signed"))
