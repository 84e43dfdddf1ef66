"""Exit events against a one-at-a-time replay: copies removed, events taken in
order of effective day, recording time and id, each applied to the squad as
the earlier ones left it."""

import datetime as dt
from collections import Counter

import pytest

from plantilla.operators import exits
from plantilla.sources import tables

COPY_KEY = ("nombre", "kind", "to_equipo", "effective_on")


def replay(players, events, day=None):
    """players: {nombre: equipo}; events: list of dicts.  Returns the squad
    after the events and the applied transfers as (from, to) pairs."""
    firsts = {}
    for e in events:
        key = tuple(e[c] for c in COPY_KEY)
        if key not in firsts or (e["recorded_at"], e["exit_id"]) < (firsts[key]["recorded_at"], firsts[key]["exit_id"]):
            firsts[key] = e
    squad = dict(players)
    flows = []
    for e in sorted(firsts.values(), key=lambda e: (e["effective_on"], e["recorded_at"], e["exit_id"])):
        if day is not None and e["effective_on"] > day:
            continue
        name = e["nombre"]
        if name not in squad:
            continue
        if e["kind"] == "release":
            del squad[name]
        elif e["kind"] == "transfer" and e["to_equipo"] is not None:
            flows.append((squad[name], e["to_equipo"]))
            squad[name] = e["to_equipo"]
    return squad, flows


def inputs(spark, folder):
    players, numbers = tables.squad(spark, folder)
    events = tables.exits(spark, folder)
    return players, numbers, events


@pytest.mark.parametrize("day", [None, dt.date(2025, 1, 1)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_squad_after_exits(spark, data_root, scale, day):
    players, numbers, events = inputs(spark, f"{data_root}/{scale}")
    stored = {r["nombre"]: r["equipo"] for r in players.select("nombre", "equipo").collect()}
    want, _ = replay(stored, [r.asDict() for r in events.collect()], day)
    after, nums = exits.apply_squad_exits(players, numbers, events, day=day)
    assert Counter((r["nombre"], r["equipo"]) for r in after.collect()) == Counter(want.items())
    gone = set(stored) - set(want)
    assert not {r["jugador"] for r in nums.collect()} & gone


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transfer_flows(spark, data_root, scale):
    players, _, events = inputs(spark, f"{data_root}/{scale}")
    stored = {r["nombre"]: r["equipo"] for r in players.select("nombre", "equipo").collect()}
    _, flows = replay(stored, [r.asDict() for r in events.collect()])
    got = {(r["from_equipo"], r["to_equipo"]): r["transfers"] for r in exits.transfer_flows(players, events).collect()}
    assert got == dict(Counter(flows))


def test_one_player_with_many_transfers(spark):
    # made up for the test: one player moves 60 times, each move recorded
    # twice, and is released after move 40; a second player moves once
    base = dt.datetime(2025, 3, 1, 9, 0, 0)
    events = []
    for i in range(60):
        day = dt.date(2025, 1, 1) + dt.timedelta(days=i)
        for copy in range(2):
            events.append((len(events) + 1, "hot", "transfer", f"T{i % 7}", day, base + dt.timedelta(days=i, minutes=copy)))
    events.append((len(events) + 1, "hot", "release", None, dt.date(2025, 2, 10) + dt.timedelta(days=0), base))
    events.append((len(events) + 1, "cold", "transfer", "T3", dt.date(2025, 1, 5), base))
    schema = "exit_id long, nombre string, kind string, to_equipo string, effective_on date, recorded_at timestamp"
    ev = spark.createDataFrame(events, schema).repartition(5)
    players = spark.createDataFrame([("hot", "Home"), ("cold", "Away")], "nombre string, equipo string")
    want_squad, want_flows = replay({"hot": "Home", "cold": "Away"}, [dict(zip(ev.columns, e)) for e in events])
    got = {(r["from_equipo"], r["to_equipo"]): r["transfers"] for r in exits.transfer_flows(players, ev).collect()}
    assert got == dict(Counter(want_flows))
    assert sum(got.values()) == 41
    numbers = spark.createDataFrame([("hot", 7), ("cold", 9)], "jugador string, dorsal int")
    after, nums = exits.apply_squad_exits(players, numbers, ev)
    assert {(r["nombre"], r["equipo"]) for r in after.collect()} == set(want_squad.items()) == {("cold", "T3")}
    assert [r["jugador"] for r in nums.collect()] == ["cold"]
