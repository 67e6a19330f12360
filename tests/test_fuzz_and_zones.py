"""Generated reports classified by Spark and by the plain-Python rules; zone independence."""

import datetime as dt
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.functions import encode, times
from fleetstream.operators import reports
from tests.plain_rules import classify

KEYS = ["bike_in_station", "DeviceName", "porcBattery", "geometry", "Address", "datePosition", "lastUpdate", "Speed", "qrcode"]
TIMES = [
    "2026-01-05T01:02:03", "2026-01-05T01:02:03.123456", "2026-01-05T01:02:03.123", "2026-02-30T01:02:03",
    "2026-01-05T24:00:00", "2026-01-05 01:02:03", "2026-01-05", "2026-01-05T01:02:03Z", "2026-1-5T01:02:03",
    "2026-01-05T01:02:03.1234567", "2024-02-29T23:59:59.000001", "x",
]


VALID_TIMES = {"datePosition": "2026-01-05T01:02:03", "lastUpdate": "2026-01-05T01:02:09.123456"}


def random_value(rng, key):
    roll = rng.random()
    if roll < 0.03:
        return None
    if key in VALID_TIMES and roll < 0.6:
        return VALID_TIMES[key]
    if key == "geometry" and roll < 0.6:
        return {"type": "Point", "coordinates": [rng.uniform(-4, -3), rng.uniform(40, 41)]}
    if key in ("bike_in_station", "porcBattery") and roll < 0.6:
        return rng.randint(0, 100)
    if key == "geometry":
        n = rng.choice([0, 1, 2, 2, 2, 3])
        coords = [rng.choice([rng.uniform(-180, 180), None, 12, "1"]) if rng.random() < 0.1 else rng.uniform(-10, 50) for _ in range(n)]
        return rng.choice([{"type": "Point", "coordinates": coords}, {"coordinates": coords}, {"type": "Point"}, "pt", [1, 2]]) if rng.random() < 0.2 else {"type": "Point", "coordinates": coords}
    if key in ("datePosition", "lastUpdate"):
        return rng.choice(TIMES) if rng.random() < 0.9 else rng.choice([12, True, {"a": 1}])
    if key in ("bike_in_station", "porcBattery"):
        return rng.choice([0, 1, 87, 87.9, -1.5, 180, 5_000_000_000, -3e9, 1e308, "87", True, [1]]) if rng.random() < 0.4 else rng.randint(0, 100)
    return rng.choice(["0042", "12", " 12", "Calle, 1", "a\\b\"c", "é, ñ", 12, 1.5, True, {"x": [1, None]}, ""])


def random_body(rng):
    keys = [k for k in KEYS if rng.random() < 0.97]
    if rng.random() < 0.05:
        keys.append(rng.choice(["devicename", "ADDRESS", "extra"]))
    rng.shuffle(keys)
    members = [(k, random_value(rng, k)) for k in keys]
    if rng.random() < 0.05:
        members.append((rng.choice(["porcBattery", "DeviceName", "geometry"]), random_value(rng, "porcBattery")))
    text = "{" + ",".join(json.dumps(k) + ":" + json.dumps(v, ensure_ascii=False) for k, v in members) + "}"
    roll = rng.random()
    if roll < 0.01:
        text = text[: rng.randint(0, len(text))]
    elif roll < 0.015:
        text = "[" + text + "]"
    elif roll < 0.02:
        text = text.replace('"', "'", 2)
    return text.encode("utf-8")


def test_generated_reports_agree(spark):
    rng = random.Random(20260105)
    bodies = [random_body(rng) for _ in range(3000)]
    rows = [(None, b, "positions.raw", 0, i, dt.datetime(2026, 1, 5)) for i, b in enumerate(bodies)]
    checked = reports.check_reports(spark.createDataFrame(rows, schemas.ENVELOPE))
    got = {r.offset: (r.document_error, r.typed_error, r.battery, r.bikeNum, r.address) for r in checked.collect()}
    bad = []
    for i, b in enumerate(bodies):
        e = classify(b)
        exp = (e["document_error"], e["typed_error"])
        if got[i][:2] != exp:
            bad.append((b, got[i][:2], exp))
        elif not e["malformed"] and (got[i][2], got[i][4]) != (e["battery"], e["address"]):
            bad.append((b, got[i], e))
    assert not bad, bad[:3]


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 1),
            st.one_of(st.none(), st.text(max_size=8)),
            st.integers(-(2**31), 2**31 - 1),
            st.floats(-180, 180),
            st.floats(-90, 90),
            st.one_of(st.none(), st.text(max_size=20)),
            st.datetimes(dt.datetime(1900, 1, 1), dt.datetime(2100, 1, 1)),
            st.datetimes(dt.datetime(1900, 1, 1), dt.datetime(2100, 1, 1)),
        ),
        min_size=1,
        max_size=5,
    )
)
def test_typed_json_round_trip(spark, rows):
    df = spark.createDataFrame(rows, schemas.TYPED_RECORD)
    back = df.select(encode.decode_typed_json(encode.typed_json()).alias("r")).select("r.*")
    assert back.collect() == df.collect()


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/Los_Angeles", "Pacific/Chatham"])
def test_days_and_hours_ignore_session_zone(spark, zone):
    instants = [dt.datetime(2026, 1, 5, 23, 59, 59, 999999, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 6, 0, 0, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 29, 1, 30, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = df.select(
            encode.index_name(F.col("ts")).alias("name"),
            times.utc_day(F.col("ts")).alias("day"),
            F.unix_micros(times.utc_hour(F.col("ts"))).alias("hour"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.name for r in got] == ["fleet-data-2026.01.05", "fleet-data-2026.01.06", "fleet-data-2026.03.29"]
    assert [r.day for r in got] == [dt.date(2026, 1, 5), dt.date(2026, 1, 6), dt.date(2026, 3, 29)]
    expected_hours = [int(t.replace(minute=0, second=0, microsecond=0).timestamp() * 1_000_000) for t in instants]
    assert [r.hour for r in got] == expected_hours
