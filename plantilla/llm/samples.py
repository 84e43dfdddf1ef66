"""Folds and bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str | Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``.  A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def per_label_sample(rows: DataFrame, label: str, key: str, most: int, labels: int = 1000) -> DataFrame:
    """About ``most`` rows of each of the ``labels`` commonest labels, chosen by a
    hash of ``key``, with ``_weight``: how many rows of its label each stands for."""
    counts = rows.filter(F.col(label).isNotNull()).groupBy(label).count()
    shares = {r[0]: min(1.0, most / r[1]) for r in counts.orderBy(F.desc("count"), label).limit(labels).collect()}
    if not shares:
        return rows.filter("false").withColumn("_weight", F.lit(1.0))
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(label)]
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / float(1 << 30)
    return rows.withColumn("_share", share).filter(place < F.col("_share")).withColumn("_weight", 1 / F.col("_share")).drop("_share")
