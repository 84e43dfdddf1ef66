"""The players report merged from parts.

A part holds what some players add to one group of the report: counts, exact sums,
the highest value and the first signing.  Parts of different loads add up to the
same groups as all their players together, so a report can be refreshed after a
load, or told for every load of a season, without reading the squad again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantilla.functions.rounding import rounded_quotient
from plantilla.operators.report import MEASURES, _check_day, _complete, number_within_group, rank_by_value
from plantilla.schema import OVERFLOW_START
from plantilla.session import materialize

#: A group of the report; only groups of section 1 have a month.
GROUP = ["seccion", "variable", "mes"]
SUMS = ["qty", "edad_total", "edad_n", "altura_total", "altura_n"]


def contributions(rows: DataFrame, dia) -> DataFrame:
    """The parts of the players in ``rows`` (the combined table with ``load_id``) in the
    report since ``dia``, one row per load, batch and group.

    A player has a row for each number.  All rows of a name meet once, so that the player
    counts once by foot and team, and once for each number below 13."""
    day = F.lit(_check_day(dia))
    month = F.date_format("fichado", "yyyy-MM")
    group = lambda number, variable, mes: F.struct(F.lit(number).alias("seccion"), variable.cast("string").alias("variable"), mes.alias("mes"))
    none = F.lit(None).cast("string")
    details = F.struct("load_id", "batch_id", "pie", "equipo", "edad", "altura", "valor", "fichado")
    worn = F.when(F.col("nombre").isNotNull() & (F.col("dorsal") < OVERFLOW_START), F.col("dorsal"))
    players = rows.groupBy("nombre").agg(F.first(details).alias("_player"), F.collect_set(worn).alias("_worn"))
    signed = players.select("_player.*", "_worn").filter(F.col("fichado") >= day)
    valued = F.col("valor").isNotNull()
    by_foot = F.when(valued & F.col("pie").isNotNull(), group(1, F.col("pie"), month))
    by_team = F.when(valued, group(2, F.col("equipo"), none))
    by_number = F.when(F.col("fichado") > day, F.transform("_worn", lambda number: group(3, number, none)))
    groups = F.concat(F.array_compact(F.array(by_foot, by_team)), F.coalesce(by_number, F.array()))
    own = signed.withColumn("_group", F.explode(groups))
    return own.select("load_id", "batch_id", "_group.*", "edad", "altura", "valor", "fichado").groupBy("load_id", "batch_id", *GROUP).agg(
        F.count(F.lit(1)).alias("qty"),
        F.sum("edad").alias("edad_total"),
        F.count("edad").alias("edad_n"),
        F.sum("altura").alias("altura_total"),
        F.count("altura").alias("altura_n"),
        F.max("valor").alias("valor_maximo"),
        F.min("fichado").alias("first_day"),
    )


def _measured(sums: DataFrame) -> DataFrame:
    """Added-up parts as groups of the report, also those that it leaves out."""
    fecha = F.coalesce("mes", F.date_format("first_day", "yyyy-MM-dd")).alias("fecha")
    return sums.withColumns(
        {
            "prom_edad": rounded_quotient("edad_total", "edad_n", 1, "decimal(11,1)"),
            "prom_altura": rounded_quotient("altura_total", "altura_n", 2, "decimal(10,2)"),
            "valor_maximo": F.round("valor_maximo", 0).cast("bigint"),
            "fecha": fecha,
        }
    )


def merged_report(parts: DataFrame, dia) -> DataFrame:
    """``player_analysis`` since ``dia``, from the parts of all players."""
    sums = [F.sum(c).alias(c) for c in SUMS]
    groups = parts.groupBy(*GROUP).agg(*sums, F.max("valor_maximo").alias("valor_maximo"), F.min("first_day").alias("first_day"))
    groups = materialize(_complete(_measured(groups)).select("seccion", "variable", "fecha", *MEASURES))
    section = lambda number: groups.filter(F.col("seccion") == number)
    teams = rank_by_value(section(2).withColumn("dia", F.lit(_check_day(dia))), "valor_maximo", "variable").drop("dia")
    # fewer rows than there are numbers below 13
    order = Window.partitionBy("seccion").orderBy(F.col("valor_maximo").desc(), F.col("variable").cast("int"))
    numbers = section(3).withColumn("linea", F.row_number().over(order).cast("int"))
    return number_within_group(section(1), ["variable"], "fecha").unionByName(teams).unionByName(numbers)


def changes_by_batch(parts: DataFrame, stored: str) -> DataFrame:
    """What each batch changed in the report: its groups as they stand after the batch,
    with their count before it, NULL if the report lacked them.

    The parts of load ``stored`` were there before the first batch.  A group's parts are
    added up in the order of batches; it has one row for each, however many players."""
    batch = F.when(F.col("load_id") != stored, F.col("batch_id")).alias("batch_no")
    added = parts.groupBy(batch, *GROUP).agg(
        *[F.sum(c).alias(c) for c in SUMS], F.max("valor_maximo").alias("valor_maximo"), F.min("first_day").alias("first_day")
    )
    turns = Window.partitionBy(*GROUP).orderBy(F.col("batch_no").asc_nulls_first())
    so_far = turns.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = {c: F.sum(c).over(so_far) for c in SUMS}
    running |= {"valor_maximo": F.max("valor_maximo").over(so_far), "first_day": F.min("first_day").over(so_far)}
    after = _measured(added.withColumns(running))
    shown = F.when(F.col("prom_edad").isNotNull() & F.col("prom_altura").isNotNull() & F.col("valor_maximo").isNotNull(), F.col("qty"))
    after = after.withColumn("qty_before", F.lag(shown).over(turns)).filter("batch_no IS NOT NULL")
    return _complete(after).select("batch_no", "seccion", "variable", "fecha", "qty_before", *MEASURES)
