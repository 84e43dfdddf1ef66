"""Checks on the raw signing feed: arrival order, re-sends, date spellings and
name variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from plantilla.operators.ordered import ROWS_PER_BUCKET, arrival_splits, running_max_before
from plantilla.schema import RECORD_FIELDS
from plantilla.session import materialize, ship_code


def out_of_order_arrivals(feed: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Rows stamped earlier than some row that arrived before them, and by how
    many microseconds: ``arrival_id, received_at, behind_us``."""
    rows = feed.select("arrival_id", "received_at")
    splits = arrival_splits(rows, "arrival_id", rows_per_bucket)
    with_prior = running_max_before(rows, "arrival_id", "received_at", "_prior_max", splits)
    late = with_prior.filter(F.col("received_at") < F.col("_prior_max"))
    return late.select(
        "arrival_id", "received_at", (F.unix_micros("_prior_max") - F.unix_micros("received_at")).alias("behind_us")
    )


def batch_arrival_summary(feed: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """One row per delivery batch: file, rows, receipt and arrival spans, late rows."""
    late = out_of_order_arrivals(feed, rows_per_bucket).select("arrival_id", F.lit(1).alias("_late"))
    rows = feed.select("batch_no", "source_file", "received_at", "arrival_id").join(late, "arrival_id", "left")
    return rows.groupBy("batch_no").agg(
        F.min("source_file").alias("source_file"),
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min("arrival_id").alias("first_arrival"),
        F.max("arrival_id").alias("last_arrival"),
        F.count("_late").alias("late_rows"),
    )


def _record() -> F.Column:
    return F.struct(*[F.col(c) for c in RECORD_FIELDS])


def first_copies(feed: DataFrame) -> DataFrame:
    """Each row with ``first_arrival_id``: the lowest arrival of an identical record."""
    keyed = feed.withColumn("_rec", _record())
    firsts = keyed.groupBy("_rec").agg(F.min("arrival_id").alias("first_arrival_id"))
    return keyed.join(firsts, "_rec").drop("_rec")


def exact_resends(feed: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row field for field (NULL equal to NULL)."""
    both = first_copies(feed.select("arrival_id", *RECORD_FIELDS))
    return both.filter(F.col("arrival_id") > F.col("first_arrival_id")).select("arrival_id", "first_arrival_id")


def distinct_records(feed: DataFrame) -> DataFrame:
    """The first copy of every record."""
    both = first_copies(feed.select("arrival_id", *RECORD_FIELDS))
    return both.filter(F.col("arrival_id") == F.col("first_arrival_id")).select("arrival_id", *RECORD_FIELDS)


_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_DAY_FIRST_DASH = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"
_ISO_LOOSE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _date_of(text: F.Column, sep: str, day_first: bool) -> F.Column:
    parts = F.split(text, sep)
    y, m, d = (parts[2], parts[1], parts[0]) if day_first else (parts[0], parts[1], parts[2])
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-M-d")


def feed_date_format_audit(feed: DataFrame) -> DataFrame:
    """Rows per spelling of the signing date and how many name no real date."""
    f = F.col("fichado")
    pattern = (
        F.when(f.isNull(), F.lit("null"))
        .when(f.rlike(_DAY_FIRST), F.lit("day_first"))
        .when(f.rlike(_DAY_FIRST_DASH), F.lit("day_first_dash"))
        .when(f.rlike(_ISO_LOOSE), F.lit("iso"))
        .otherwise(F.lit("other"))
    )
    parsed = (
        F.when(pattern == "day_first", _date_of(f, "/", True))
        .when(pattern == "day_first_dash", _date_of(f, "-", True))
        .when(pattern == "iso", _date_of(f, "-", False))
    )
    invalid = F.when(pattern == "null", 0).when(pattern == "other", 1).when(parsed.isNull(), 1).otherwise(0)
    classed = feed.select(pattern.alias("pattern"), invalid.alias("_invalid"))
    return classed.groupBy("pattern").agg(F.count(F.lit(1)).alias("rows"), F.sum("_invalid").cast("long").alias("invalid"))


@pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, lower case."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def name_variant_collisions(feed: DataFrame, players: DataFrame) -> DataFrame:
    """Names that differ only in case, surrounding blanks or Unicode form."""
    ship_code(feed.sparkSession)
    names = feed.select("nombre").unionByName(players.select("nombre")).filter(F.col("nombre").isNotNull()).distinct()
    keyed = names.withColumn("name_key", name_key("nombre"))
    counts = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("variants")).filter(F.col("variants") > 1)
    return keyed.join(counts, "name_key").select("nombre", "name_key", "variants")


def late_delivery_lag(feed: DataFrame) -> DataFrame:
    """Per delivery batch: the spread of its receive stamps, and the share of its
    rows received after a later batch had begun."""
    rows = feed.select("batch_no", "received_at")
    micros = F.unix_micros("received_at")
    batches = rows.groupBy("batch_no").agg(F.min(micros).alias("_begin"), F.max(micros).alias("_end"))
    # the earliest beginning among later batches is the greatest one seen backwards
    backwards = materialize(batches.withColumn("_back", -F.col("batch_no")).withColumn("_early", -F.col("_begin")))
    later = running_max_before(backwards, "_back", "_early", "_next", arrival_splits(backwards, "_back"))
    spans = later.select("batch_no", (F.col("_end") - F.col("_begin")).alias("spread_us"), (-F.col("_next")).alias("_next"))
    late = F.coalesce(micros > F.col("_next"), F.lit(False)).cast("int")
    return rows.join(spans, "batch_no").groupBy("batch_no", "spread_us").agg(F.avg(late).alias("late_share")).select("batch_no", "spread_us", "late_share")
