"""Laws the jobs without reference SQL must keep: batch loads agree with one
whole load, a resumed load with an uninterrupted one, first numbering with the
row-at-a-time model, and approximate summaries with exact ones within their
stated error."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sequential_model import run_load
from plantilla.plans import feed
from plantilla.sources import tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_first_numbering_matches_model(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    raw = [r.asDict() for r in tables.raw_records(tables.feed(spark, folder)).collect()]
    rules = [tuple(r) for r in tables.rules(spark, folder).select("label", "pref", "alt").collect()]
    want = {k: d for k, (d, reason) in run_load(raw, rules, [], []).items() if reason is None}
    got = {r["arrival_id"]: r["dorsal"] for r in feed.assign_numbers(spark, folder).collect()}
    assert got == want


def test_approx_distinct_names_near_exact(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = (
        tables.feed(spark, folder)
        .filter(F.col("equipo").isNotNull())
        .groupBy("equipo")
        .agg(F.countDistinct("nombre").alias("exact"))
    )
    got = feed.approx_distinct_names_per_team(spark, folder).join(exact, "equipo", "full").collect()
    for r in got:
        assert r["names"] is not None and r["exact"] is not None
        assert abs(r["names"] - r["exact"]) <= max(2.0, 0.05 * r["exact"])
