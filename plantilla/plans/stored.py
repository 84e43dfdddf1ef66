"""Jobs on the stored squad, its numbers and its exit events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.operators import audit, estimate, exits, planning, report
from plantilla.operators.allocate import next_free_numbers as _next_free
from plantilla.plans import REPORT_DAY
from plantilla.sources import tables


def _squad(spark, folder):
    return tables.squad(spark, folder)


def player_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return audit.player_numbers(*_squad(spark, folder))


def team_roster(spark: SparkSession, folder: str) -> DataFrame:
    return audit.team_roster(*_squad(spark, folder))


def roster_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audit.roster_lines(*_squad(spark, folder))


def distinct_teams(spark: SparkSession, folder: str) -> DataFrame:
    return audit.distinct_teams(_squad(spark, folder)[0])


def repeated_assignments(spark: SparkSession, folder: str) -> DataFrame:
    return audit.repeated_assignments(*_squad(spark, folder))


def shared_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return audit.shared_numbers(*_squad(spark, folder))


def check_numbers_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.check_numbers_audit(*_squad(spark, folder))


def orphan_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return audit.orphan_numbers(*_squad(spark, folder))


def players_without_number(spark: SparkSession, folder: str) -> DataFrame:
    return audit.players_without_number(*_squad(spark, folder))


def multi_number_players(spark: SparkSession, folder: str) -> DataFrame:
    return audit.multi_number_players(*_squad(spark, folder))


def store_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.store_integrity_report(*_squad(spark, folder))


def team_number_usage(spark: SparkSession, folder: str) -> DataFrame:
    return audit.team_number_usage(*_squad(spark, folder))


def vacant_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return audit.vacant_core_numbers(*_squad(spark, folder))


def truncated_team_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return audit.truncated_team_collisions(_squad(spark, folder)[0])


def next_free_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return _next_free(*_squad(spark, folder))


def squad_as_of(spark: SparkSession, folder: str, day=REPORT_DAY) -> DataFrame:
    """The squad on ``day``, after the exits effective on or before it."""
    if day is None:
        raise ValueError("the day must not be NULL")
    players, numbers = _squad(spark, folder)
    after, _ = exits.apply_squad_exits(players, numbers, tables.exits(spark, folder), day=day)
    return after.select("nombre", "equipo", "posicion")


def transfer_flows(spark: SparkSession, folder: str) -> DataFrame:
    return exits.transfer_flows(_squad(spark, folder)[0], tables.exits(spark, folder))


def duplicate_exit_events(spark: SparkSession, folder: str) -> DataFrame:
    return exits.duplicate_exit_events(tables.exits(spark, folder))


def unmatched_exits(spark: SparkSession, folder: str) -> DataFrame:
    return exits.unmatched_exits(_squad(spark, folder)[0], tables.exits(spark, folder))


def shared_numbers_after_exits(spark: SparkSession, folder: str) -> DataFrame:
    players, numbers = _squad(spark, folder)
    after, nums = exits.apply_squad_exits(players, numbers, tables.exits(spark, folder))
    return audit.shared_numbers(after, nums)


def monthly_signings_by_team(spark: SparkSession, folder: str) -> DataFrame:
    return report.monthly_signings_by_team(_squad(spark, folder)[0])


def signed_since(spark: SparkSession, folder: str, dia=REPORT_DAY) -> DataFrame:
    return report.signed_since(_squad(spark, folder)[0], dia).filter(F.col("fichado").isNotNull()).select(
        "nombre", "equipo", "fichado"
    )


def count_signed_since(spark: SparkSession, folder: str, dia=REPORT_DAY) -> DataFrame:
    return report.count_signed_since(_squad(spark, folder)[0], dia)


def group_profile(spark: SparkSession, folder: str) -> DataFrame:
    players = _squad(spark, folder)[0]
    return report.group_profile(players, ["posicion"], date_col="fecha").select(
        "posicion", "qty", "fecha", "prom_edad", "prom_altura", "valor_maximo"
    )


def foot_month_stats(spark: SparkSession, folder: str, dia=REPORT_DAY) -> DataFrame:
    return report.foot_month_stats(_squad(spark, folder)[0], dia)


def team_stats(spark: SparkSession, folder: str, dia=REPORT_DAY) -> DataFrame:
    return report.team_stats(_squad(spark, folder)[0], dia)


def number_stats(spark: SparkSession, folder: str, dia=REPORT_DAY) -> DataFrame:
    return report.number_stats(*_squad(spark, folder), dia)


def number_within_group(spark: SparkSession, folder: str, dia=REPORT_DAY) -> DataFrame:
    return report.foot_month_stats(_squad(spark, folder)[0], dia).select("pie", "mes_fichaje", "linea")


def rank_by_value(spark: SparkSession, folder: str, dia=REPORT_DAY) -> DataFrame:
    return report.team_stats(_squad(spark, folder)[0], dia).select("equipo", "valor_maximo", "linea")


def player_analysis(spark: SparkSession, folder: str, dia=REPORT_DAY) -> DataFrame:
    return report.player_analysis(*_squad(spark, folder), dia)


def render_report(spark: SparkSession, folder: str, dia=REPORT_DAY, out: str | None = None) -> DataFrame:
    """Render the report as fixed-width lines and save them as text under ``out``
    (a fresh folder of the shared folder when not given).  The part files hold the
    lines in order when read by name."""
    from plantilla.session import materialize, run_dir

    players, numbers = _squad(spark, folder)
    lines = report.report_lines(report.player_analysis(players, numbers, dia), report.count_signed_since(players, dia))
    lines = materialize(lines)
    target = out or run_dir(spark, "report-text")
    lines.orderBy("line_no").select("text").write.text(target)
    return lines


def player_analysis_series(spark: SparkSession, folder: str) -> DataFrame:
    import datetime as dt

    days = report.month_starts(dt.date(2024, 1, 1), dt.date(2025, 8, 1))
    return report.player_analysis_series(*_squad(spark, folder), days)


def approx_value_median_by_team(spark: SparkSession, folder: str) -> DataFrame:
    return estimate.approx_value_median_by_team(_squad(spark, folder)[0])


def approx_value_quartiles_by_position(spark: SparkSession, folder: str) -> DataFrame:
    return estimate.approx_value_quartiles_by_position(_squad(spark, folder)[0], tables.rules(spark, folder))


def market_value_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the value model on stored players and clean feed rows with a value,
    then estimate the value of every stored player and feed row without one."""
    from plantilla.operators import model as value_model
    from plantilla.operators.validate import coerce_types, non_positive

    rules = tables.rules(spark, folder)
    players = tables.squad(spark, folder)[0]
    typed = coerce_types(tables.raw_records(tables.feed(spark, folder)))
    typed = typed.filter(~F.col("malformed") & ~non_positive(typed) & F.col("nombre").isNotNull() & F.col("equipo").isNotNull())
    cols = ["nombre", "posicion", "edad", "altura", "pie", "valor", "equipo"]
    both = players.select(F.lit("squad").alias("source"), F.lit(None).cast("long").alias("arrival_id"), *cols).unionByName(
        typed.select(F.lit("feed").alias("source"), "arrival_id", *cols)
    )
    rows = value_model.model_rows(both, rules)
    fitted = value_model.fit_value_model(rows.filter(F.col("valor").isNotNull()))
    missing = rows.filter(F.col("valor").isNull())
    return fitted.estimate(missing).select("source", "arrival_id", "nombre", "equipo", "posicion", "edad", "altura", "valor_estimado")


def position_depth_by_team(spark: SparkSession, folder: str) -> DataFrame:
    return planning.position_depth_by_team(*_squad(spark, folder), tables.rules(spark, folder))


def value_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return planning.value_by_age_band(_squad(spark, folder)[0], tables.rules(spark, folder))


def previous_club_to_team_flows(spark: SparkSession, folder: str) -> DataFrame:
    return planning.previous_club_to_team_flows(_squad(spark, folder)[0])
