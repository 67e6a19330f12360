"""Position history, re-admitted reports, the fleet by hour, trip forecasts and the field profile against plain-Python versions."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.operators import demand, history, reports
from fleetstream.operators.tiles import with_tile
from fleetstream.plans import batch, streams
from fleetstream.sources import read_table, table_path
from fleetstream.streaming import cleanup, jobs, runner
from fleetstream.streaming.jobs import Outputs, Topic
from tests.helpers import rows_as_set
from tests.plain_rules import classify, position_time, update_time

HOUR = dt.timedelta(hours=1)
RECENCY = ["datePosition", "lastUpdate", "offset", "partition"]


@pytest.mark.parametrize("name, zoom, max_age", [("sf0.01", 14, 86_400), ("odd", 10, 5_400), ("sf0.01", 12, 10**8)])
def test_hourly_fleet(spark, data_dir, name, zoom, max_age):
    typed = batch.typed(spark, f"{data_dir}/{name}")
    by_bike = defaultdict(list)
    for r in with_tile(typed.where("bikeNum is not null"), zoom).collect():
        by_bike[r.bikeNum].append(r)
    newest = max(r.datePosition for own in by_bike.values() for r in own)
    bikes, docked = Counter(), Counter()
    for own in by_bike.values():
        own.sort(key=lambda r: [r[c] for c in RECENCY])
        for r, following in zip(own, [*own[1:], None]):
            hour = r.datePosition.replace(minute=0, second=0, microsecond=0)
            hour += HOUR if hour < r.datePosition else dt.timedelta(0)
            while hour <= newest and hour - r.datePosition <= dt.timedelta(seconds=max_age) and (following is None or hour < following.datePosition):
                if r.x is not None:
                    bikes[hour, r.x, r.y] += 1
                    docked[hour, r.x, r.y] += r.bikeInStation == 1
                hour += HOUR
    got = demand.hourly_fleet(typed, zoom, max_age).collect()
    assert {(r.hour, r.x, r.y): (r.n_bikes, r.n_docked) for r in got} == {k: (n, docked[k]) for k, n in bikes.items()}
    assert len(got) == len(bikes) > 100


@pytest.mark.parametrize("name, zoom", [("sf0.01", 14), ("sf0.01", 12), ("sf0.1", 14), ("odd", 14)])
def test_forecast_is_no_worse_than_the_mean_of_each_hour(spark, data_dir, name, zoom):
    start = dt.datetime(2026, 1, 26)
    trips = batch.bike_trips(spark, f"{data_dir}/{name}").cache()
    seen = Counter()
    for r in with_tile(trips, zoom, "start_x", "start_y").where("x is not null").collect():
        seen[r.x, r.y, (r.start_time - start) // HOUR] += 1
    trips.unpersist()
    tiles = {(x, y) for x, y, h in seen if -504 <= h < 0}
    mean = Counter()
    for (x, y, h), n in seen.items():
        if -504 <= h < 0:
            mean[x, y, h % 24] += n / 21
    got = demand.trip_demand(trips, str(start), zoom).collect()
    assert {(r.x, r.y, (r.hour - start) // HOUR) for r in got} == {(x, y, h) for x, y in tiles for h in range(168)} and len(got) == 168 * len(tiles)
    assert all(r.actual == seen[r.x, r.y, (r.hour - start) // HOUR] and 0 <= r.forecast < 1e9 for r in got)
    error = lambda forecast: sum((forecast(r) - r.actual) ** 2 for r in got)
    assert error(lambda r: r.forecast) <= error(lambda r: mean[r.x, r.y, r.hour.hour])


def test_forecast_without_history(spark, data_dir):
    trips = batch.bike_trips(spark, f"{data_dir}/sf0.01")
    assert demand.trip_demand(trips, "2025-01-01 00:00:00").count() == 0


def json_kind(v):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", list: "array", tuple: "object"}
    return kinds[type(v)]


def plain_profile(rows):
    found, objects = defaultdict(list), 0
    for value, timestamp in rows:
        try:
            text = (value or b"").decode("utf-8", "replace")
            pairs = json.loads(text, object_pairs_hook=tuple, parse_constant=lambda c: 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        if text.strip()[:1] != "{":
            continue
        objects += 1
        for member in {(name, json_kind(v)) for name, v in pairs}:
            found[member].append(timestamp)
    return {(*k, len(t), len(t) / objects, min(t), max(t)) for k, t in found.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_field_profile(spark, data_dir, name):
    rows = [(r.value, r.timestamp) for r in spark.read.parquet(table_path(f"{data_dir}/{name}", "raw_reports")).select("value", "timestamp").collect()]
    assert {tuple(r) for r in batch.feed_schema_profile(spark, f"{data_dir}/{name}").collect()} == plain_profile(rows)


def test_field_profile_of_odd_members(spark):
    # Made-up bodies, some deliberately corrupted.
    bodies = ['{"a":1,"a":"x","a":2}', '{"\\u0061":null,"A":true," a":[{}],"":{}}', '{"a":1.5e3,"b":{"c":[1,{"d":null}]}}', "{}", "[]", '{"a":1} {"b":2}', "{'a':1}", '{"a":NaN}', '{"a":01}', None, '{"é\\n":"\\ud83d\\ude00"}']
    at = dt.datetime(2026, 1, 5)
    rows = [(None, b if b is None else b.encode(), "t", 0, i, at + i * HOUR) for i, b in enumerate(bodies)]
    got = reports.field_profile(spark.createDataFrame(rows, schemas.ENVELOPE))
    assert {tuple(r) for r in got.collect()} == plain_profile([(r[1], r[5]) for r in rows])
    assert reports.field_profile(spark.createDataFrame([], schemas.ENVELOPE)).count() == 0


def wider(text, digits):
    m = re.fullmatch(r"([0-9-]{10}T[0-9:]{8})(?:\.([0-9]{1,9}))?", text or "")
    return m and (position_time(m[1]) if digits == 0 else update_time(f"{m[1]}.{(m[2] or '')[:6]:0<6}"))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_readmitted_reports(spark, data_dir, scratch, name):
    """Also if the run is cut off after it has written the typed table."""
    raw = spark.read.parquet(table_path(f"{data_dir}/{name}", "raw_reports"))
    want = Counter()
    for r in raw.collect():
        c = classify(r.value)
        if c["typed_error"] == "bad_timestamp" and (a := wider(c["datePosition"], 0)) and (b := wider(c["lastUpdate"], 6)):
            want[r.partition, r.offset, r.timestamp, c["bikeNum"], c["battery"], a, b] += 1
    paths = [f"{scratch}/{p}" for p in ("quarantine", "typed", "journal")]
    outputs = Outputs(quarantine=paths[0], preview_rows=0)
    runner.run_until_done(jobs.typed_job(spark, Topic(path=table_path(f"{data_dir}/{name}", "raw_reports")), Topic(path=f"{scratch}/out"), f"{scratch}/cp", on_error="quarantine", outputs=outputs, trigger=None))
    held = lambda: read_table(spark, paths[0], schemas.QUARANTINE)
    before = held().count()
    swap = cleanup.sinks.PartitionSwap.replace
    try:
        cleanup.sinks.PartitionSwap.replace = lambda *a: 1 / 0
        with pytest.raises(ZeroDivisionError):
            cleanup.readmit_quarantined(spark, *paths)
    finally:
        cleanup.sinks.PartitionSwap.replace = swap
    assert cleanup.readmit_quarantined(spark, *paths) == sum(want.values()) > 0
    for _ in range(2):
        got = read_table(spark, paths[1], schemas.TYPED_TABLE).select("partition", "offset", "timestamp", "bikeNum", "battery", "datePosition", "lastUpdate")
        assert Counter(map(tuple, got.collect())) == want
        assert held().count() == before - sum(want.values())
        assert cleanup.readmit_quarantined(spark, *paths) == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_history_takes_the_first_source(spark, data_dir, scratch, name):
    folder = f"{data_dir}/{name}"
    typed, documents = batch.typed(spark, folder), batch.documents(spark, folder)
    best = {}

    def offer(bike, position, update, precedence, row):
        if bike is not None and (best.get((bike, position, update)) is None or precedence < best[bike, position, update][0]):
            best[bike, position, update] = (precedence, row)

    clean = lambda a: a and a.replace(",", " ")
    for r in typed.collect():
        offer(r.bikeNum, r.datePosition, r.lastUpdate, (0, r.timestamp, r.partition, r.offset), ("raw", r.bikeInStation, r.battery, r.coordX, r.coordY, clean(r.address)))
    for r in documents.where("tags is null").collect():
        position, update = position_time(r.datePosition), update_time(r.lastUpdate)
        if position and update:
            offer(r.bikeNum, position, update, (1, r.ingest_ts, r.doc_id), ("index", None, r.battery, r.coordX, r.coordY, clean(r.address)))
    want = sorted(((*k, k[1].date(), *row) for k, (_, row) in best.items()), key=repr)
    got = streams.position_history_job(spark, folder)
    assert got.columns == history.COLUMNS
    assert sorted(map(tuple, got.collect()), key=repr) == want

    # In any order of arrival, in parts, and twice; a late report rewrites its own day only.
    table, journal = f"{scratch}/history", f"{scratch}/journal"
    raw, index = history.from_raw(typed), history.from_index(documents)
    for rows in (raw.where("day < '2026-01-20'"), index, raw, index):
        cleanup.update_history(spark, table, rows, journal)
    assert rows_as_set(read_table(spark, table, history.HISTORY).select(*history.COLUMNS)) == rows_as_set(got)
    files = lambda: {f"{d}/{f}" for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
    before, late = files(), raw.where("day = '2026-01-14'").limit(1).withColumn("bikeNum", F.lit("late"))
    cleanup.update_history(spark, table, late, journal)
    assert {f for f in before ^ files()} and all("day=2026-01-14" in f for f in before ^ files())
