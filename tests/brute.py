"""Plain-Python restatements of the contract, used as brute-force expectations."""

from __future__ import annotations

import datetime
import json
import re

TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)")
NAMES = ("signup", "login", "feature_use", "purchase", "logout")
PLATFORMS = ("web", "ios", "android")
UTC = datetime.timezone.utc


def parse_ts(text):
    if text is None or not TIME_RE.fullmatch(text):
        return None
    try:
        base = datetime.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    zone = text[19:]
    if zone == "Z":
        off = 0
    else:
        off = (1 if zone[0] == "+" else -1) * (int(zone[1:3]) * 60 + (int(zone[3:5]) if len(zone) > 3 else 0))
        if abs(off) > 18 * 60:
            return None
    return base - datetime.timedelta(minutes=off)


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def canonical(text):
    if text is None or not re.match(r"^[ \t\n\r]*\{", text):
        return None
    try:
        obj = json.loads(text, object_pairs_hook=_no_repeats)
    except ValueError:
        return None
    return json.dumps(obj, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def norm(s):
    return None if s is None else s.strip(" ").lower()


def valid_rows(raw_rows):
    """Clean-shaped tuples of the valid raw rows (dicts with envelope keys)."""
    out = []
    for r in raw_rows:
        name, plat, ts = norm(r["event_name"]), norm(r["platform"]), parse_ts(r["event_time"])
        if r["event_id"] is None or r["event_id"].strip(" ") == "":
            continue
        if ts is None or r["user_id"] is None:
            continue
        if r["session_id"] is None or r["session_id"].strip(" ") == "":
            continue
        if r["schema_version"] != 1 or name not in NAMES or plat not in PLATFORMS:
            continue
        out.append(
            (r["event_id"], name, r["event_time"], ts, ts.date(), r["user_id"], r["session_id"], plat, 1,
             canonical(r["properties"]))
        )
    return out


def _rank(t):
    return tuple((x is None, x) for x in (t[3], t[1], t[2], t[4], t[5], t[6], t[7], t[8], t[9]))


def survivors(rows):
    best = {}
    for t in rows:
        if t[0] not in best or _rank(t) < _rank(best[t[0]]):
            best[t[0]] = t
    return best


def naive_utc(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    return v
