"""The players report: profiles of players signed since a date by foot and
month, by team and by shirt number, as typed tables and as fixed-width text.

The three sections differ on purpose: the number section uses a strict date
cut-off and keeps rows without a value; the foot section drops rows without a
foot.  Groups with a missing mean or maximum are dropped before numbering.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantilla.functions.rounding import rounded_max, rounded_mean
from plantilla.operators.ordered import global_row_number
from plantilla.session import materialize

MEASURES = ["qty", "prom_edad", "prom_altura", "valor_maximo"]
BY_FOOT = ["pie", "mes_fichaje"]
BY_TEAM = ["equipo"]


def _check_day(dia) -> dt.date:
    if dia is None:
        raise ValueError("the cut-off date must not be NULL")
    if isinstance(dia, str):
        return dt.date.fromisoformat(dia)
    return dia


def signed_since(players: DataFrame, dia, inclusive: bool = True) -> DataFrame:
    """Players signed on or after ``dia`` (strictly after when not inclusive)."""
    day = F.lit(_check_day(dia))
    cond = F.col("fichado") >= day if inclusive else F.col("fichado") > day
    return players.filter(cond)


def count_signed_since(players: DataFrame, dia) -> DataFrame:
    """One row, ``qty``: players signed on or after ``dia``; the report's gate."""
    return signed_since(players, dia).agg(F.count(F.lit(1)).alias("qty"))


def profile_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("qty"),
        rounded_mean("edad", 1, 0, "decimal(11,1)").alias("prom_edad"),
        rounded_mean("altura", 2, 2, "decimal(10,2)").alias("prom_altura"),
        rounded_max("valor").alias("valor_maximo"),
    ]


def _complete(df: DataFrame) -> DataFrame:
    return df.dropna(subset=["prom_edad", "prom_altura", "valor_maximo"])


def group_profile(df: DataFrame, keys: list[str], date_col: str | None = "fecha") -> DataFrame:
    """Count, earliest signing, exactly rounded mean age and height and rounded
    top value per group; groups with a missing measure are dropped."""
    aggs = profile_measures()
    if date_col:
        aggs = [F.min("fichado").alias(date_col)] + aggs
    return _complete(df.groupBy(*keys).agg(*aggs))


def number_within_group(groups: DataFrame, group: list[str], order: str, out: str = "linea") -> DataFrame:
    """Number rows from 1 within each ``group`` by ascending ``order``.

    Applied to aggregated report groups only: at most one row per month per foot.
    """
    return groups.withColumn(out, F.row_number().over(Window.partitionBy(*group).orderBy(order)).cast("int"))


def rank_by_value(groups: DataFrame, value: str, tie_break: str, out: str = "linea") -> DataFrame:
    """Number the rows of each ``dia`` from 1 by ``value`` descending, ties by
    ``tie_break`` ascending.

    The ranking is distributed: there is one group per team, which grows with
    the data, so no single task sorts them all.
    """
    ranked = global_row_number(groups, [F.col("dia"), F.col(value).desc(), F.col(tie_break).asc()], "_place")
    firsts = ranked.groupBy("dia").agg(F.min("_place").alias("_first"))
    return ranked.join(firsts, "dia").withColumn(out, (F.col("_place") - F.col("_first") + 1).cast("int")).drop("_place", "_first")


def _for_each_day(players: DataFrame, days: list[dt.date], inclusive: bool = True) -> DataFrame:
    """Players once for every cut-off date ``dia`` that their signing date meets."""
    signed = signed_since(players, min(days), inclusive)
    meets = lambda day: F.col("fichado") >= day if inclusive else F.col("fichado") > day
    return signed.withColumn("dia", F.explode(F.filter(F.array(*[F.lit(d) for d in days]), meets)))


def _profiles(players: DataFrame, days: list[dt.date], *groupings: list[str]) -> DataFrame:
    """Profiles of the players with a value, by each of ``groupings`` in one pass.
    The columns of the other groupings are NULL; ``_by`` is the place of a row's own."""
    rows = _for_each_day(players.filter(F.col("valor").isNotNull()), days)
    rows = rows.withColumn("mes_fichaje", F.date_format("fichado", "yyyy-MM"))
    own = F.coalesce(*[F.when(F.grouping(keys[0]) == 0, F.lit(place)) for place, keys in enumerate(groupings)])
    sets = rows.groupingSets([["dia", *keys] for keys in groupings], "dia", *[key for keys in groupings for key in keys])
    return _complete(sets.agg(own.alias("_by"), F.min("fichado").alias("fecha_minima_fichaje"), *profile_measures()))


def _foot_months(profiles: DataFrame) -> DataFrame:
    return number_within_group(profiles.filter(F.col("pie").isNotNull()), ["dia", "pie"], "mes_fichaje")


def _teams(profiles: DataFrame) -> DataFrame:
    return rank_by_value(profiles, "valor_maximo", "equipo")


def _numbers(players: DataFrame, numbers: DataFrame, days: list[dt.date], limit: int) -> DataFrame:
    nums = numbers.select(F.col("jugador").alias("nombre"), "dorsal").distinct().filter(F.col("dorsal") < limit)
    joined = signed_since(players, min(days), inclusive=False).join(nums, "nombre")
    groups = group_profile(_for_each_day(joined, days, inclusive=False), ["dia", "dorsal"], "fecha_minima_fichaje")
    # fewer than ``limit`` rows a day
    order = Window.partitionBy("dia").orderBy(F.col("valor_maximo").desc(), "dorsal")
    return groups.withColumn("linea", F.row_number().over(order).cast("int"))


def foot_month_stats(players: DataFrame, dia) -> DataFrame:
    """Section 1: signed on or after ``dia`` with a foot and a value, by foot and month."""
    return _foot_months(_profiles(players, [_check_day(dia)], BY_FOOT)).select("pie", "mes_fichaje", *MEASURES, "linea")


def team_stats(players: DataFrame, dia) -> DataFrame:
    """Section 2: signed on or after ``dia`` with a value, by team, ranked by top value."""
    return _teams(_profiles(players, [_check_day(dia)], BY_TEAM)).select("equipo", "fecha_minima_fichaje", *MEASURES, "linea")


def number_stats(players: DataFrame, numbers: DataFrame, dia, limit: int = 13) -> DataFrame:
    """Section 3: signed strictly after ``dia``, by shirt number below ``limit``
    across teams (rows without a value count), ranked by top value."""
    found = _numbers(players, numbers, [_check_day(dia)], limit)
    return found.select("dorsal", "fecha_minima_fichaje", *MEASURES, "linea")


def player_analysis(players: DataFrame, numbers: DataFrame, dia) -> DataFrame:
    """The three sections as one typed table; no rows when nobody was signed on
    or after ``dia``."""
    return player_analysis_series(players, numbers, [dia]).drop("dia")


def player_analysis_series(players: DataFrame, numbers: DataFrame, days: list[dt.date]) -> DataFrame:
    """``player_analysis`` for each cut-off date in ``days``, with a ``dia`` column.

    The squad is read once for the foot and the team section of all dates, and once
    for the number section."""
    days = [_check_day(d) for d in days]
    # both sections number these groups, of which there are far fewer than players
    profiles = materialize(_profiles(players, days, BY_FOOT, BY_TEAM))
    first_day = F.date_format("fecha_minima_fichaje", "yyyy-MM-dd")

    def section(number: int, groups: DataFrame, variable: str, fecha: Column) -> DataFrame:
        named = F.col(variable).cast("string").alias("variable")
        return groups.select("dia", F.lit(number).alias("seccion"), named, fecha.alias("fecha"), *MEASURES, "linea")

    return (
        section(1, _foot_months(profiles.filter("_by = 0")), "pie", F.col("mes_fichaje"))
        .unionByName(section(2, _teams(profiles.filter("_by = 1")), "equipo", first_day))
        .unionByName(section(3, _numbers(players, numbers, days, 13), "dorsal", first_day))
    )


def display_order(report: DataFrame) -> DataFrame:
    return report.orderBy("seccion", F.when(F.col("seccion") == 1, F.col("variable")), "linea")


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    days, d = [], dt.date(first.year, first.month, 1)
    while d <= last:
        days.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return days


def monthly_signings_by_team(players: DataFrame) -> DataFrame:
    """Per team and signing month: players signed and the team's running total.

    The running total is taken over the aggregated (team, month) rows, at most
    one per month per team."""
    months = (
        players.filter(F.col("fichado").isNotNull())
        .groupBy("equipo", F.date_format("fichado", "yyyy-MM").alias("mes"))
        .agg(F.count(F.lit(1)).alias("signed"))
    )
    w = Window.partitionBy("equipo").orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("running_total", F.sum("signed").over(w))


# Fixed-width text of the report.
RULE_WIDTH = 104
TITLE = "ANALISIS DE JUGADORES Y EQUIPOS"
HEADER = "Variable------------------------Fecha----------Qty-------Prom_Edad------Prom_Alt------Valor-----------#-"
CELL_WIDTHS = [28, 11, 6, 11, 10, 12, 9]


def _cell(c: Column, width: int) -> Column:
    return F.rpad(c, width, " ")


def report_lines(report: DataFrame, gate: DataFrame) -> DataFrame:
    """Fixed-width lines: six banner lines, then each section followed by a
    separator; ``(line_no, text)``.  ``gate`` is ``count_signed_since``: when its
    ``qty`` is 0 there are no lines at all, else the nine fixed lines print even
    if no group survived."""
    spark = report.sparkSession
    rule = "-" * RULE_WIDTH
    banner = [rule, "-" * 35 + TITLE + "-" * 38, rule, rule, HEADER, rule]
    label = (
        F.when(F.col("seccion") == 1, F.concat(F.lit("Pie: "), F.rpad("variable", 23, " ")))
        .when(F.col("seccion") == 2, F.rpad("variable", 28, " "))
        .otherwise(F.concat(F.lit("Dorsal: "), F.rpad("variable", 20, " ")))
    )
    cells = [label, F.col("fecha"), F.col("qty").cast("string"), F.col("prom_edad").cast("string"),
             F.col("prom_altura").cast("string"), F.col("valor_maximo").cast("string"), F.col("linea").cast("string")]
    text = F.concat_ws("    ", *[_cell(c, w) for c, w in zip(cells, CELL_WIDTHS)])
    # ordering key: (block, sub, linea); banner block 0, section s in block s
    data = report.select(
        F.col("seccion").alias("_block"),
        F.when(F.col("seccion") == 1, F.col("variable")).alias("_sub"),
        F.col("linea").alias("_pos"),
        F.lit(0).alias("_tail"),
        text.alias("text"),
    )
    fixed = [(0, None, i, 0, t) for i, t in enumerate(banner)] + [(s, None, 0, 1, rule) for s in (1, 2, 3)]
    fixed_df = spark.createDataFrame(fixed, "_block int, _sub string, _pos int, _tail int, text string")
    fixed_df = fixed_df.join(F.broadcast(gate.filter(F.col("qty") > 0).select(F.lit(1).alias("_g"))), how="left_semi")
    both = data.unionByName(fixed_df)
    return global_row_number(both, ["_block", "_tail", "_sub", "_pos"], "line_no").select(F.col("line_no").cast("int"), "text")
