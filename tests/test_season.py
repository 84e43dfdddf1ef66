"""The season's jobs against a replay of one event and one record at a time."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from plantilla.operators.validate import coerce_types
from plantilla.plans import feed
from plantilla.sources import tables
from sequential_model import run_load

at = lambda scale: pytest.mark.parametrize("replayed", [scale], indirect=True)


def first_copies(events):
    firsts = {}
    for e in sorted(events, key=lambda e: (e["recorded_at"], e["exit_id"])):
        firsts.setdefault((e["nombre"], e["kind"], e["to_equipo"], e["effective_on"]), e)
    return sorted(firsts.values(), key=lambda e: (e["effective_on"], e["recorded_at"], e["exit_id"]))


class Replay:
    """The squad as plain dictionaries, changed by one event or record at a time."""

    def __init__(self, spark, folder):
        players, numbers = tables.squad(spark, folder)
        self.players = {r["nombre"]: r.asDict() for r in players.collect()}
        self.team = {n: p["equipo"] for n, p in self.players.items()}
        self.numbers = defaultdict(set)
        for r in numbers.collect():
            if r["jugador"] in self.team:
                self.numbers[r["jugador"]].add(r["dorsal"])
        self.events = first_copies([r.asDict() for r in tables.exits(spark, folder).collect()])
        self.rules = [tuple(r) for r in tables.rules(spark, folder).select("label", "pref", "alt").collect()]
        self.counts, self.freed, self.moved = defaultdict(Counter), [], {}
        self.times, self.open = [], {(n, d): None for n, own in self.numbers.items() for d in own}

    def end(self, event, team):
        """Close the times of a player who leaves ``team``; a transfer opens new ones."""
        for d in self.numbers[event["nombre"]]:
            since = self.open.pop((event["nombre"], d))
            self.times.append((event["nombre"], team, d, since, event["effective_on"], event["kind"]))
            if event["kind"] == "transfer":
                self.open[event["nombre"], d] = event["effective_on"]

    def held(self, team, number):
        return [n for n, t in self.team.items() if t == team and number in self.numbers[n]]

    def leave(self, event):
        name, to = event["nombre"], event["to_equipo"]
        if name not in self.team or (event["kind"] == "transfer" and to is None):
            return
        old, own = self.team[name], set(self.numbers[name])
        if old != to:
            self.end(event, old)
        if event["kind"] == "release":
            del self.team[name], self.numbers[name]
            self.counts[old]["released"] += 1
        else:
            self.team[name] = to
            self.moved[name] = (event["effective_on"], event["recorded_at"], event["exit_id"])
            self.counts[old]["transfers_out"] += 1
            self.counts[to]["transfers_in"] += 1
        self.freed += [(old, d, event["effective_on"]) for d in own if not self.held(old, d)]

    def sign(self, record, day):
        """The load's rules for one record on the squad as it stands."""
        met = [(n, t) for n, t in self.team.items() if t == record["equipo"] or n == record["nombre"]]
        pairs = [(n, d) for n, _ in met for d in self.numbers[n]]
        number, reason = run_load([record], self.rules, met, pairs)[record["arrival_id"]]
        if reason is None:
            self.team[record["nombre"]] = record["equipo"]
            self.numbers[record["nombre"]] = {number}
            self.open[record["nombre"], number] = day
            self.counts[record["equipo"]]["signed"] += 1
        return number, reason


@pytest.fixture(scope="module")
def replayed(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    squad = Replay(spark, folder)
    before, waiting, latest, outcome, given = Counter(squad.team.values()), list(squad.events), None, {}, Counter()
    for r in tables.raw_records(tables.feed(spark, folder)).orderBy("arrival_id").collect():
        latest = max(latest or r["received_at"], r["received_at"])
        day = latest.date()
        while waiting and waiting[0]["effective_on"] <= day:
            squad.leave(waiting.pop(0))
        number, reason = outcome[r["arrival_id"]] = squad.sign(r.asDict(), day)
        if reason is None and any(t == r["equipo"] and d == number and e.strftime("%Y%m") == day.strftime("%Y%m") for t, d, e in squad.freed):
            given[r["equipo"], day.strftime("%Y-%m")] += 1
    for event in waiting:
        squad.leave(event)
    return squad, before, outcome, given, folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_of_resent_players(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    names = ["posicion", "edad", "altura", "pie", "fichado", "equipo_anterior", "valor", "equipo"]
    text = lambda v: None if v is None else v.isoformat() if isinstance(v, dt.date) else str(v)
    held = {r["nombre"]: r for r in tables.squad(spark, folder)[0].collect()}
    reasons = {r["arrival_id"]: r["reason"] for r in feed.load_outcome(spark, folder).collect()}
    want = set()
    for r in coerce_types(tables.raw_records(tables.feed(spark, folder))).orderBy("arrival_id").collect():
        if reasons[r["arrival_id"]] is None:
            held[r["nombre"]] = r
        elif reasons[r["arrival_id"]].startswith("repeat"):
            old = held[r["nombre"]]
            want |= {(r["arrival_id"], r["nombre"], f, text(old[f]), text(r[f])) for f in names if old[f] != r[f]}
    rows = feed.resend_changes(spark, folder).collect()
    assert want and {tuple(r) for r in rows} == want and len(rows) == len(want)
