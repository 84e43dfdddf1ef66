"""The distributed load evaluation against the row-at-a-time model of the
rules, on the whole test tables, with one arrival bucket and with many."""

import pytest
from pyspark.sql import functions as F

from sequential_model import run_load
from plantilla.operators import evaluate
from plantilla.operators.allocate import ACCEPTED
from plantilla.operators.evaluate import evaluate_load
from plantilla.operators.validate import coerce_types
from plantilla.schema import NULL_TEAM
from plantilla.sources import tables


def model_outcome(spark, folder):
    raw = tables.raw_records(tables.feed(spark, folder))
    feed = [r.asDict() for r in raw.collect()]
    rules = [tuple(r) for r in tables.rules(spark, folder).select("label", "pref", "alt").collect()]
    players, numbers = tables.squad(spark, folder)
    stored = [tuple(r) for r in players.select("nombre", "equipo").collect()]
    held = [tuple(r) for r in numbers.select("jugador", "dorsal").collect()]
    return run_load(feed, rules, stored, held)


@pytest.mark.parametrize("rows_per_bucket", [1 << 20, 700])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_matches_sequential_model(spark, data_root, scale, rows_per_bucket):
    folder = f"{data_root}/{scale}"
    want = model_outcome(spark, folder)
    players, numbers = tables.squad(spark, folder)
    typed = coerce_types(tables.raw_records(tables.feed(spark, folder)))
    out = evaluate_load(typed, tables.rules(spark, folder), players, numbers, rows_per_bucket=rows_per_bucket)
    got = {r["arrival_id"]: (r["dorsal"], r["reason"]) for r in out.select("arrival_id", "dorsal", "reason").collect()}
    assert len(got) == len(want)
    wrong = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
    assert not wrong[:10], f"{len(wrong)} rows differ"
    assert out.filter(F.col("fatal") != F.col("reason").isin("malformed", "null_team", "repeat_other_number")).count() == 0


def test_only_large_teams_are_cut_into_buckets(spark, monkeypatch):
    # made-up players: one team above the size of a bucket, one below it, and records without a team
    teams = ["Grande"] * 8 + ["Chico"] * 3 + [None] * 2
    rows = spark.createDataFrame(
        [(i, f"p{i}", team, 1, 12, ACCEPTED if team else NULL_TEAM) for i, team in enumerate(teams)],
        "arrival_id long, nombre string, equipo string, pref int, alt int, _status string",
    )
    holders = spark.createDataFrame([("Chico", 1, "old")], "equipo string, dorsal int, jugador string")
    cut = []
    bucketed = evaluate.with_offers
    monkeypatch.setattr(evaluate, "with_offers", lambda own, *rest: cut.append(own) or bucketed(own, *rest))
    found = evaluate.offers_by_team_size(rows, holders, "arrival_id", 5).orderBy("arrival_id").collect()
    assert [r["_offer"] for r in found] == [1, 12, 13, 14, 15, 16, 17, 18, 12, 13, 14, None, None]
    assert {r["equipo"] for own in cut for r in own.collect()} == {"Grande"}
