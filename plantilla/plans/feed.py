"""Jobs on the raw signing feed that need no stored state, plus the
load-derived summaries that do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.operators import audit, estimate, evaluate, feed as feed_ops, validate
from plantilla.operators.allocate import allocate, conflicting_requests as _conflicts, first_arrivals, team_numbers
from plantilla.operators.ordered import arrival_splits
from plantilla.schema import RECORD_FIELDS
from plantilla.session import materialize
from plantilla.sources import tables


def _raw(spark, folder):
    return tables.raw_records(tables.feed(spark, folder))


def _typed(spark, folder):
    return validate.coerce_types(_raw(spark, folder))


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder).select("arrival_id", *RECORD_FIELDS, "malformed")


def drop_non_positive(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed(spark, folder).filter(~F.col("malformed"))
    return validate.drop_non_positive(typed).select("arrival_id", "edad", "altura", "valor")


def classify_position(spark: SparkSession, folder: str) -> DataFrame:
    f = tables.feed(spark, folder).select("arrival_id", "posicion")
    return validate.classify_position(f, tables.rules(spark, folder)).select("arrival_id", "posicion", "label", "pref", "alt")


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_required(tables.feed(spark, folder))


def check_position_rules(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_position_rules(tables.rules(spark, folder))


def position_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    return validate.position_label_audit(tables.feed(spark, folder), tables.rules(spark, folder))


def clean_first_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that pass every row-level check, with name and team, one per name."""
    rules = tables.rules(spark, folder)
    rows = evaluate.row_reason(validate.classify_position(_typed(spark, folder), rules))
    rows = rows.filter(F.col("_pre").isNull() & F.col("equipo").isNotNull())
    return first_arrivals(rows.select("arrival_id", "nombre", "equipo", "pref", "alt"), "arrival_id")


def _number(rows: DataFrame, held: DataFrame) -> DataFrame:
    rows = materialize(rows)
    splits = arrival_splits(rows, "arrival_id")
    numbered, _ = allocate(rows, held, "arrival_id", splits)
    return numbered.select("arrival_id", "nombre", "equipo", "dorsal")


def assign_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """First load onto an empty squad."""
    rows = clean_first_arrivals(spark, folder)
    return _number(rows, spark.createDataFrame([], "equipo string, dorsal int"))


def assign_numbers_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """New names numbered on top of the numbers the stored teams hold."""
    players, numbers = tables.squad(spark, folder)
    rows = clean_first_arrivals(spark, folder).join(players.select("nombre"), "nombre", "left_anti")
    held = team_numbers(players, numbers).select("equipo", "dorsal").distinct()
    return _number(rows, held)


def conflicting_requests(spark: SparkSession, folder: str) -> DataFrame:
    players, numbers = tables.squad(spark, folder)
    return _conflicts(tables.feed(spark, folder), tables.rules(spark, folder), players, numbers)


def load_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """The per-row outcome of loading the feed onto the stored squad (no writes)."""
    players, numbers = tables.squad(spark, folder)
    return evaluate.load_outcome(_typed(spark, folder), tables.rules(spark, folder), players, numbers, keep=("batch_no",))


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.rejected_rows(load_outcome(spark, folder))


def resolve_repeated_names(spark: SparkSession, folder: str) -> DataFrame:
    out = load_outcome(spark, folder)
    return out.filter(F.col("reason").isin("repeat_same_number", "repeat_other_number")).select(
        "arrival_id", "nombre", "reason", "fatal"
    )


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.reject_reason_summary(load_outcome(spark, folder))


def resend_changes(spark: SparkSession, folder: str) -> DataFrame:
    outcome = load_outcome(spark, folder)
    return audit.resend_changes(_typed(spark, folder), outcome, tables.squad(spark, folder)[0])


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    out = load_outcome(spark, folder)
    return out.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.count(F.when(F.col("fatal"), 1)).alias("fatal"),
    )


def out_of_order_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ops.out_of_order_arrivals(tables.feed(spark, folder))


def batch_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ops.batch_arrival_summary(tables.feed(spark, folder))


def exact_resends(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ops.exact_resends(tables.feed(spark, folder))


def feed_date_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ops.feed_date_format_audit(tables.feed(spark, folder))


def name_variant_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ops.name_variant_collisions(tables.feed(spark, folder), tables.squad(spark, folder)[0])


def approx_distinct_names_per_team(spark: SparkSession, folder: str) -> DataFrame:
    return estimate.approx_distinct_names_per_team(tables.feed(spark, folder))


def approx_top_previous_clubs(spark: SparkSession, folder: str) -> DataFrame:
    return estimate.top_previous_clubs(tables.feed(spark, folder))


def late_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ops.late_delivery_lag(tables.feed(spark, folder))
