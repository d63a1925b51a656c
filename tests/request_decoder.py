"""Plain-Python statement of how a scoring request is decoded, used to check the Spark job."""

from __future__ import annotations

import json
import re

FEATURES = ["month", "day", "day_of_week", "lag_1", "lag_2", "lag_3", "lag_4", "lag_5",
            "rolling_mean"]
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _is_num(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _no_dup_pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def decode_json(body: str):
    """(problem, rows) of a JSON body."""
    try:
        doc = json.loads(body, object_pairs_hook=_no_dup_pairs)
    except ValueError:
        return "malformed", None
    names = sorted(FEATURES)
    if isinstance(doc, list) and doc:
        if all(isinstance(e, dict) for e in doc):
            if any(sorted(e) != names for e in doc):
                return "features", None
            if not all(_is_num(v) for e in doc for v in e.values()):
                return "features", None
            return None, [[float(e[f]) for f in FEATURES] for e in doc]
        if all(isinstance(e, list) for e in doc):
            if len({len(e) for e in doc}) != 1:
                return "malformed", None
            if len(doc[0]) != 9 or not all(_is_num(v) for e in doc for v in e):
                return "features", None
            return None, [[float(v) for v in e] for e in doc]
        return "malformed", None
    if isinstance(doc, dict) and doc:
        cols = list(doc.values())
        if all(isinstance(c, list) for c in cols):
            if len({len(c) for c in cols}) != 1 or len(cols[0]) == 0:
                return "malformed", None
            n = len(cols[0])
            if sorted(doc) != names or not all(_is_num(v) for c in cols for v in c):
                return "features", None
            return None, [[float(doc[f][i]) for f in FEATURES] for i in range(n)]
        if all(isinstance(c, dict) for c in cols):
            sizes = {len(c) for c in cols}
            if len(sizes) != 1 or 0 in sizes:
                return "malformed", None
            n = sizes.pop()
            if any(sorted(c) != sorted(str(i) for i in range(n)) for c in cols):
                return "malformed", None
            if sorted(doc) != names or not all(_is_num(v) for c in cols for v in c.values()):
                return "features", None
            return None, [[float(doc[f][str(i)]) for f in FEATURES] for i in range(n)]
        return "malformed", None
    return "malformed", None


def decode_csv(body: str):
    lines = body.split("\n")
    if len(lines) < 2:
        return "malformed", None
    header = lines[0].split(",")
    data = [line.split(",") for line in lines[1:]]
    if any(len(f) != len(header) for f in data):
        return "malformed", None
    if sorted(header) != sorted(FEATURES):
        return "features", None
    if not all(NUMBER.match(x.strip()) for f in data for x in f):
        return "features", None
    at = [header.index(f) for f in FEATURES]
    return None, [[float(f[i].strip()) for i in at] for f in data]


def classify(content_type, accept, body):
    """(reason, kind, rows) under the combined JSON and CSV service."""
    kind = {"application/json": "json", "text/csv": "csv"}.get(content_type)
    if kind is None:
        return "content_type", None, None
    if body is None or body == "":
        return "empty_body", kind, None
    problem, rows = decode_json(body) if kind == "json" else decode_csv(body)
    if problem:
        return problem, kind, None
    if kind == "json" and accept != "application/json":
        return "accept", kind, rows
    return None, kind, rows
