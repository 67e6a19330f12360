"""The stage topic scan and per-day statistics against brute-force versions."""

import datetime as dt
import json
import os

import pandas as pd
import pytest

from fleetstream.plans import batch
from tests.plain_rules import classify

STAGE_TEXT = ["bikeNum", "address", "datePosition", "lastUpdate"]


def _stage_plain(value):
    """Fields of one stage body as the indexer reads it, or None when it is not one JSON object."""
    if value is None:
        return None
    text = bytes(value).decode("utf-8", "replace")
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def text_of(v):
        return v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))

    def num(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    loc = obj.get("location")
    battery = obj.get("battery")
    return {
        **{k: text_of(obj.get(k)) for k in STAGE_TEXT},
        "battery": battery if isinstance(battery, int) and not isinstance(battery, bool) else None,
        "coordX": num(obj.get("coordX")),
        "coordY": num(obj.get("coordY")),
        "lat": num(loc.get("lat")) if isinstance(loc, dict) else None,
        "lon": num(loc.get("lon")) if isinstance(loc, dict) else None,
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stage_scan_matches_plain_rules(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    raw = pd.read_parquet(os.path.join(path, "stage_messages.parquet"))
    expected = {(int(p), int(o)): (v, _stage_plain(v)) for p, o, v in zip(raw.partition, raw.offset, raw.value)}
    rows = batch.stage_scan(spark, path).collect()
    assert len(rows) == len(raw)
    bad = []
    for r in rows:
        value, exp = expected[(r.partition, r.offset)]
        if exp is None:
            text = None if value is None else bytes(value).decode("utf-8", "replace")
            if not (r.parse_failure and r.bikeNum is None and r.message == text):
                bad.append((r.offset, "failure"))
            continue
        got = {
            **{k: r[k] for k in STAGE_TEXT},
            "battery": r.battery,
            "coordX": r.coordX,
            "coordY": r.coordY,
            "lat": r.location.lat if r.location else None,
            "lon": r.location.lon if r.location else None,
        }
        if r.parse_failure or r.message is not None or got != exp:
            bad.append((r.offset, got, exp))
    assert not bad, bad[:3]
    foreign = {(r.partition, r.offset) for r in batch.stage_foreign_records(spark, path).collect()}
    assert foreign == {k for k, (_, e) in expected.items() if e is None}


@pytest.fixture(scope="module")
def classified(sf001):
    raw = pd.read_parquet(os.path.join(sf001, "raw_reports.parquet"))
    rows = []
    for p, o, v, ts in zip(raw.partition, raw.offset, raw.value, raw.timestamp):
        j = classify(None if v is None else bytes(v))
        rows.append({"partition": p, "offset": o, "timestamp": ts, "null_body": v is None, **j})
    return pd.DataFrame(rows)


def test_hourly_volume(spark, sf001, classified):
    got = {r.hour.replace(tzinfo=None) if r.hour.tzinfo else r.hour: (r.messages, r.null_bodies, r.document_ok, r.typed_ok)
           for r in batch.hourly_report_volume(spark, sf001).collect()}
    hours = classified.timestamp.dt.tz_convert("UTC").dt.floor("h").dt.tz_localize(None)
    exp = {}
    for h, g in classified.groupby(hours):
        exp[h.to_pydatetime()] = (len(g), int(g.null_body.sum()), int(g.document_error.isna().sum()), int(g.typed_error.isna().sum()))
    assert got == exp


def test_reject_reasons(spark, sf001, classified):
    got = {(r.day, r.path, r.error): (r.n, round(r.share, 12)) for r in batch.reject_reasons(spark, sf001).collect()}
    days = classified.timestamp.dt.tz_convert("UTC").dt.date
    exp = {}
    for day, g in classified.groupby(days):
        for path in ("document", "typed"):
            for err, n in g[f"{path}_error"].value_counts().items():
                exp[(day, path, err)] = (n, round(n / len(g), 12))
    assert got == exp


def test_per_day_and_per_bike(spark, sf001):
    typed = batch.typed(spark, sf001).toPandas()
    typed = typed.assign(day=typed.timestamp.dt.tz_convert("UTC").dt.date if typed.timestamp.dt.tz is not None else typed.timestamp.dt.date)
    got = {r.day: (r.n_reports, r.n_docked, r.docked_share) for r in batch.docked_share_by_day(spark, sf001).collect()}
    exp = {d: (len(g), int((g.bikeInStation == 1).sum()), (g.bikeInStation == 1).sum() / len(g)) for d, g in typed.groupby("day")}
    assert got == exp
    active = {r.day: (r.n_bikes, r.n_reports) for r in batch.active_bikes_per_day(spark, sf001).collect()}
    assert active == {d: (g.bikeNum.dropna().nunique(), len(g)) for d, g in typed.groupby("day")}
    per_bike = {r.bikeNum: (r.n_reports, r.n_docked, r.first_position, r.last_position, r.min_battery, r.max_battery)
                for r in batch.reports_per_bike(spark, sf001).collect()}
    exp_bike = {
        b: (len(g), int((g.bikeInStation == 1).sum()), g.datePosition.min().to_pydatetime(), g.datePosition.max().to_pydatetime(),
            int(g.battery.min()), int(g.battery.max()))
        for b, g in typed[typed.bikeNum.notna()].groupby("bikeNum")
    }
    assert per_bike == exp_bike
    assert all(isinstance(k, dt.date) for k in got)
