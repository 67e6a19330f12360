"""A plain-Python statement of how a raw report is classified, for brute-force comparison.

It parses each body with the standard json module (keeping member order and
repeated keys) and applies the documented rules one record at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

MALFORMED, MISSING, BAD_COORDS, BAD_TS = "malformed", "missing_field", "bad_coordinates", "bad_timestamp"
REQUIRED = ["bike_in_station", "DeviceName", "porcBattery", "Address", "datePosition", "lastUpdate"]
_POS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}")
_UPD = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}")


class Malformed(Exception):
    pass


def _reject_constant(name):
    raise Malformed(name)


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, list) and v and isinstance(v[0], tuple):
        return json.dumps(dict(v), separators=(",", ":"))
    return json.dumps(v, separators=(",", ":"))


def _trunc32(v):
    if v is None:
        return None
    if isinstance(v, float) and (math.isinf(v) or math.isnan(v)):
        return None
    t = int(v)
    return t if -(2**31) <= t <= 2**31 - 1 else None


def position_time(s):
    if s is None or not _POS.fullmatch(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def update_time(s):
    if s is None or not _UPD.fullmatch(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S.%f")
    except ValueError:
        return None


def classify(value: bytes | None) -> dict:
    """Fields and the two error codes of one raw body."""
    out = {"document_error": None, "typed_error": None}
    if value is None:
        return {**out, "document_error": MALFORMED, "typed_error": MALFORMED, "malformed": True}
    text = value.decode("utf-8", "replace")
    try:
        pairs = json.loads(text, object_pairs_hook=lambda p: p, parse_constant=_reject_constant)
        if not (isinstance(pairs, list) and (not pairs or isinstance(pairs[0], tuple))) or text.strip()[:1] != "{":
            raise Malformed("not an object")
        fields = {}
        for k, v in pairs:
            if k in ("bike_in_station", "porcBattery") and not (v is None or _is_number(v)):
                raise Malformed(k)
            if k == "geometry" and v is not None:
                if not (isinstance(v, list) and (not v or isinstance(v[0], tuple))):
                    raise Malformed(k)
                coords = None
                for gk, gv in v:
                    if gk == "coordinates":
                        if gv is not None and not isinstance(gv, list):
                            raise Malformed(gk)
                        if gv is not None and any(not (e is None or _is_number(e)) for e in gv):
                            raise Malformed(gk)
                        if isinstance(gv, list) and gv and isinstance(gv[0], tuple):
                            raise Malformed(gk)
                        coords = gv
                v = {"coordinates": coords}
            fields[k] = v
    except (ValueError, Malformed, RecursionError):
        return {**out, "document_error": MALFORMED, "typed_error": MALFORMED, "malformed": True}
    keys = {k for k, _ in pairs}
    coords = (fields.get("geometry") or {}).get("coordinates")
    rec = {
        "malformed": False,
        "bikeInStation": _trunc32(fields.get("bike_in_station")),
        "bikeNum": _as_text(fields.get("DeviceName")),
        "battery": _trunc32(fields.get("porcBattery")),
        "coordX": float(coords[0]) if coords and len(coords) > 0 and coords[0] is not None else None,
        "coordY": float(coords[1]) if coords and len(coords) > 1 and coords[1] is not None else None,
        "address": _as_text(fields.get("Address")),
        "datePosition": _as_text(fields.get("datePosition")),
        "lastUpdate": _as_text(fields.get("lastUpdate")),
    }
    missing = rec["bikeInStation"] is None or rec["battery"] is None or any(k not in keys for k in REQUIRED)
    bad_coords = rec["coordX"] is None or rec["coordY"] is None
    bad_ts = position_time(rec["datePosition"]) is None or update_time(rec["lastUpdate"]) is None
    doc = MISSING if (missing or rec["address"] is None) else BAD_COORDS if bad_coords else None
    typ = MISSING if missing else BAD_COORDS if bad_coords else BAD_TS if bad_ts else None
    return {**out, **rec, "document_error": doc, "typed_error": typ}
