"""Parquet tables of a squad data folder, read with their declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = {
    "signing_feed": [
        "arrival_id", "batch_no", "received_at", "source_file", "line_no", "nombre", "posicion", "edad",
        "altura", "pie", "fichado", "equipo_anterior", "valor", "equipo",
    ],
    "feed_lines": ["file_name", "line_no", "line"],
    "squad_players": [
        "nombre", "posicion", "edad", "altura", "pie", "fichado", "equipo_anterior", "valor", "equipo",
        "batch_id", "loaded_at",
    ],
    "squad_numbers": ["jugador", "dorsal"],
    "squad_exits": ["exit_id", "nombre", "kind", "to_equipo", "effective_on", "recorded_at"],
    "position_rules": ["label", "pref", "alt"],
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` (``<folder>/<name>.parquet``), its columns in order."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    cols = COLUMNS.get(name)
    return df.select(*cols) if cols else df


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "signing_feed")


def rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "position_rules")


def squad(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Stored players and their number rows."""
    return read_table(spark, folder, "squad_players"), read_table(spark, folder, "squad_numbers")


def exits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "squad_exits")


def raw_records(feed_df: DataFrame) -> DataFrame:
    """Signing records with the nine raw text fields, for typing."""
    return feed_df.select(
        "arrival_id", "batch_no", "received_at", "source_file", "line_no",
        *[F.col(c).cast("string").alias(c) for c in COLUMNS["signing_feed"][5:]],
    )
