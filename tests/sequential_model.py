"""A row-at-a-time model of the load rules, used as a brute-force check of the
distributed evaluation on small inputs."""

from __future__ import annotations

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

LIMITS = {"nombre": 50, "posicion": 20, "pie": 15, "equipo_anterior": 50, "equipo": 50}
FATAL = {"malformed", "null_team", "repeat_other_number"}


def _int(s):
    if s is None:
        return None, False
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None, True
    v = int(s)
    if not -(2**31) <= v < 2**31:
        return None, True
    return v, False


def _dec(s):
    if s is None:
        return None, False
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s):
        return None, True
    try:
        v = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    if abs(v) >= 100000000:
        return None, True
    return v, False


def _date(s):
    if s is None:
        return None, False
    for sep in ("/", "-", "."):
        m = re.fullmatch(r"([0-9]{1,2})%s([0-9]{1,2})%s([0-9]{4})" % (re.escape(sep), re.escape(sep)), s)
        if m:
            try:
                return date(int(m[3]), int(m[2]), int(m[1])), False
            except ValueError:
                return None, True
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", s)
    if m:
        try:
            return date(int(m[1]), int(m[2]), int(m[3])), False
        except ValueError:
            return None, True
    return None, True


def coerce(rec):
    out, bad = {}, False
    for c in ("edad",):
        out[c], b = _int(rec[c])
        bad |= b
    for c in ("altura", "valor"):
        out[c], b = _dec(rec[c])
        bad |= b
    out["fichado"], b = _date(rec["fichado"])
    bad |= b
    for c, n in LIMITS.items():
        v = rec[c]
        if v is not None and len(v.rstrip(" ")) > n:
            out[c] = None
            bad = True
        else:
            out[c] = v
    return out, bad


def run_load(feed, rules, players, numbers, start=13):
    """feed: list of dicts with arrival_id and the raw fields, any order.
    rules: list of (label, pref, alt); players: list of (nombre, equipo);
    numbers: list of (jugador, dorsal).  Returns {arrival_id: (dorsal, reason)}."""
    by_label = {l.lower(): (p, a) for l, p, a in rules}
    team_of = dict(players)
    holds = {}  # name -> set of numbers
    for j, d in set(numbers):
        if j in team_of:
            holds.setdefault(j, set()).add(d)
    team_held = {}  # team -> {number: set(names)}
    for j, ds in holds.items():
        for d in ds:
            team_held.setdefault(team_of[j], {}).setdefault(d, set()).add(j)
    out = {}
    for rec in sorted(feed, key=lambda r: r["arrival_id"]):
        t, bad = coerce(rec)
        aid = rec["arrival_id"]
        if bad:
            out[aid] = (None, "malformed")
            continue
        if any(t[c] is not None and t[c] <= 0 for c in ("edad", "altura", "valor")):
            out[aid] = (None, "non_positive")
            continue
        pos = t["posicion"]
        if pos is None or pos.lower() not in by_label:
            out[aid] = (None, "unknown_position")
            continue
        name, team = t["nombre"], t["equipo"]
        if name is None:
            out[aid] = (None, "null_name")
            continue
        pref, alt = by_label[pos.lower()]
        held = team_held.get(team, {}) if team is not None else {}

        def taken(d, ignore=None):
            return any(h != ignore for h in held.get(d, ()))

        def offer(ignore):
            if not taken(pref, ignore):
                return pref
            if alt is not None and not taken(alt, ignore):
                return alt
            d = start
            while d in held and held[d]:
                d += 1
            return d

        if name in team_of:
            o = offer(name)
            out[aid] = (None, "repeat_same_number" if o in holds.get(name, set()) else "repeat_other_number")
            continue
        if team is None:
            out[aid] = (None, "null_team")
            continue
        d = offer(None)
        team_of[name] = team
        holds[name] = {d}
        team_held.setdefault(team, {}).setdefault(d, set()).add(name)
        out[aid] = (d, None)
    return out
