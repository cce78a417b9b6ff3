"""Brute-force references in plain Python for queries SQL cannot state simply.

They read the Parquet tables with pyarrow and walk the rows one by one, so
they share no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
import struct
from collections import defaultdict

import pyarrow.parquet as pq

FIELDS = ["name", "origin", "destination", "time", "link", "position", "spacing", "speed"]
TEXT = {"name", "origin", "destination", "link"}
NUMBERS = {"position", "spacing", "speed"}
_TIME = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$")


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _reject_constant(token):
    raise ValueError(token)


def parse_object(value):
    """The JSON object in a payload, or None when null, unparsable or not an object."""
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"), parse_constant=_reject_constant)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def parse_time(text):
    m = _TIME.match(text) if isinstance(text, str) else None
    if not m:
        return None
    d, mo, y, h, mi, s = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def decode(value) -> dict:
    """Decode one payload by the wire rules: wrong types become null, numbers in text fields their text."""
    obj = parse_object(value)
    out = dict.fromkeys(FIELDS)
    if obj is None:
        return out
    for k in FIELDS:
        v = obj.get(k)
        if v is None:
            continue
        if k == "time":
            out[k] = parse_time(v) if isinstance(v, str) else None
        elif k in TEXT:
            if isinstance(v, str):
                out[k] = v
            elif isinstance(v, bool):
                out[k] = "true" if v else "false"
            elif isinstance(v, (int, float)):
                out[k] = str(v)
        elif isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v):
            out[k] = f32(float(v))
    return out


def distinct_records(folder: str) -> list[dict]:
    seen, out = set(), []
    for r in rows(folder, "position_messages"):
        key = (r["topic"], r["partition"], r["offset"])
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def undecodable(folder: str) -> list[tuple]:
    out = []
    for r in distinct_records(folder):
        d = decode(r["value"])
        if all(v is None for v in d.values()):
            text = None if r["value"] is None else r["value"].decode("utf-8", errors="replace")
            reason = "null_value" if r["value"] is None else ("unparsable" if parse_object(r["value"]) is None else "no_fields")
            out.append((r["partition"], r["offset"], text, reason))
    return out


def field_type_errors(folder: str) -> list[tuple]:
    counts = defaultdict(int)
    for r in distinct_records(folder):
        obj = parse_object(r["value"])
        if obj is None:
            continue
        for k in FIELDS:
            if k not in obj or obj[k] is None:
                continue
            v = obj[k]
            if k == "time":
                bad = not (isinstance(v, str) and parse_time(v) is not None)
            elif k in TEXT:
                bad = isinstance(v, (dict, list))
            else:
                bad = not (isinstance(v, (int, float)) and not isinstance(v, bool))
            counts[k] += bad
    return [(k, n) for k, n in counts.items() if n]


def late_messages(folder: str, lateness: int = 10) -> list[tuple]:
    recs = sorted(distinct_records(folder), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    newest, out = None, []
    for r in recs:
        t = decode(r["value"])["time"]
        if t is not None:
            t = t.replace(tzinfo=dt.timezone.utc)
            if newest is not None and t < newest - dt.timedelta(seconds=lateness):
                out.append((r["partition"], r["offset"], t, r["timestamp"], int((newest - t).total_seconds())))
            newest = t if newest is None else max(newest, t)
    return out


def stuck_vehicles(folder: str, max_speed: float = 1.0, min_seconds: int = 60) -> list[tuple]:
    slow = defaultdict(set)
    for r in rows(folder, "position_messages"):
        d = decode(r["value"])
        if d["name"] is not None and d["link"] is not None and d["time"] is not None and d["speed"] is not None:
            if 0 <= d["speed"] < max_speed:
                slow[(d["name"], d["link"])].add(d["time"])
    out = []
    for (name, link), times in slow.items():
        ts = sorted(times)
        start = prev = ts[0]
        n = 1
        for t in ts[1:] + [None]:
            if t is not None and (t - prev).total_seconds() == 5:
                prev, n = t, n + 1
                continue
            if (prev - start).total_seconds() >= min_seconds:
                out.append((name, link, start, prev, n))
            if t is not None:
                start = prev = t
                n = 1
    return out
