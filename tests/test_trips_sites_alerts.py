"""Trips, docking sites, silence alerts and index clean-up against plain-Python versions."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.operators import reports
from fleetstream.operators.sites import dock_sites, linked_tiles
from fleetstream.operators.trips import bike_trips
from fleetstream.plans import batch, streams
from fleetstream.sources import read_table, table_path
from fleetstream.streaming import cleanup, jobs, runner
from fleetstream.streaming.jobs import Topic
from tests.test_map_and_stats import haversine

RECENCY = ["datePosition", "lastUpdate", "offset", "partition"]
TYPED = "bikeNum string, datePosition timestamp_ntz, lastUpdate timestamp_ntz, offset long, partition int, bikeInStation int, coordX double, coordY double"


@pytest.fixture(scope="module")
def typed(spark, data_dir):
    frames = {name: batch.typed(spark, f"{data_dir}/{name}").cache() for name in ("sf0.01", "odd")}
    yield frames
    for df in frames.values():
        df.unpersist()


def plain_trips(rows):
    out = []
    by_bike = defaultdict(list)
    for r in rows:
        if r["bikeNum"] is not None:
            by_bike[r["bikeNum"]].append(r)
    for bike, own in by_bike.items():
        own.sort(key=lambda r: [r[c] for c in RECENCY])
        start = None
        for i, r in enumerate(own):
            if r["bikeInStation"] == 1:
                if start is not None and i - start > 1:
                    a, run = own[start], own[start : i + 1]
                    meters = sum(haversine(p["coordY"], p["coordX"], q["coordY"], q["coordX"]) for p, q in zip(run, run[1:]))
                    out.append((bike, a["partition"], a["offset"], a["datePosition"], r["datePosition"], a["coordX"], a["coordY"], r["coordX"], r["coordY"], len(run) - 2, meters))
                start = i
    return out


@pytest.mark.parametrize("name, target_rows", [("sf0.01", 1_000_000), ("sf0.01", 50), ("odd", 3)])
def test_trips(typed, name, target_rows):
    """Also where a bike's reports, and its trips, span many buckets."""
    want = sorted(plain_trips(typed[name].collect()), key=repr)
    got = sorted(map(tuple, bike_trips(typed[name], target_rows).collect()), key=repr)
    assert [r[:-1] for r in got] == [r[:-1] for r in want] and len(got) > 50
    assert all(a[-1] == pytest.approx(b[-1], abs=1e-3) for a, b in zip(got, want, strict=True))


def test_trip_edges(spark):
    at = dt.datetime(2026, 1, 5)
    row = lambda bike, n, docked: (bike, at + dt.timedelta(minutes=n), at, n, 0, docked, 0.01 * n, 40.0)
    reports_ = [row("a", n, d) for n, d in enumerate([0, 0, 1, 1, 0, 2, 0, 1, 0, 1, 0])] + [row("b", n, 0) for n in range(3)] + [row(None, n, n % 2) for n in range(9)]
    got = bike_trips(spark.createDataFrame(reports_, TYPED), 2).orderBy("start_offset").collect()
    assert [(r.bikeNum, r.start_offset, r.n_reports) for r in got] == [("a", 3, 3), ("a", 7, 1)]
    assert bike_trips(spark.createDataFrame([], TYPED)).collect() == []


def plain_regions(tiles):
    left, out = set(tiles), {}
    while left:
        todo, region = [left.pop()], []
        while todo:
            x, y = todo.pop()
            region.append((x, y))
            near = {(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)} & left
            left -= near
            todo += near
        first = min(region, key=lambda t: (t[1], t[0]))
        out |= dict.fromkeys(region, first)
    return out


def test_linked_tiles(spark):
    rng = random.Random(1)
    chain = [(1000 - i, 600 + abs(i % 40 - 20)) for i in range(400)]
    scattered = [(rng.randrange(60), rng.randrange(60)) for _ in range(1100)]
    edges = [(0, 300), (262143, 300), (262142, 301)]
    tiles = sorted({*chain, *scattered, *edges})
    got = {(r.x, r.y): (r.region & 0xFFFFFFFF, r.region >> 32) for r in linked_tiles(spark.createDataFrame(tiles, "x int, y int")).collect()}
    want = plain_regions(tiles)
    assert got == want
    assert len({want[t] for t in chain}) == 1 and want[(0, 300)] != want[(262143, 300)]


@pytest.mark.parametrize("name, zoom, min_bikes", [("sf0.01", 18, 2), ("sf0.01", 15, 3), ("odd", 16, 1)])
def test_dock_sites(typed, name, zoom, min_bikes):
    from fleetstream.operators.tiles import with_tile

    tiles = defaultdict(list)
    for r in with_tile(typed[name].where("bikeInStation = 1 and bikeNum is not null"), zoom).where("x is not null").collect():
        tiles[r.x, r.y].append(r)
    busy = {t: rows for t, rows in tiles.items() if len({r.bikeNum for r in rows}) >= min_bikes}
    sites = defaultdict(list)
    for tile, site in plain_regions(busy).items():
        sites[site].append(tile)
    want = {}
    for site, members in sites.items():
        rows = [r for t in members for r in busy[t]]
        mean = lambda c: sum(r[c] for r in rows) / len(rows)
        want[site] = (len(members), len({r.bikeNum for r in rows}), len(rows), pytest.approx(mean("coordX")), pytest.approx(mean("coordY")))
    got = dock_sites(typed[name], zoom, min_bikes).collect()
    assert len(got) == len(want) > 0
    assert {(r.x, r.y): (r.n_tiles, r.n_bikes, r.n_reports, r.lon, r.lat) for r in got} == want


def plain_alerts(rows, limit):
    """rows: (bikeNum or None, time)."""
    by_bike, newest = defaultdict(list), max((t for _, t in rows), default=None)
    for bike, t in rows:
        if bike is not None:
            by_bike[bike].append(t)
    out, limit = set(), dt.timedelta(seconds=limit)
    for bike, times in by_bike.items():
        times.sort()
        out |= {(bike, a, b) for a, b in zip(times, times[1:]) if b - a > limit}
        if newest - times[-1] > limit:
            out.add((bike, times[-1], None))
    return out


def heard(checked):
    return [(r.bikeNum if r.typed_error is None else None, r.timestamp) for r in checked.select("bikeNum", "typed_error", "timestamp").collect()]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_silence_alerts_over_the_whole_topic(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    for limit in (86_400, 7_200):
        want = plain_alerts(heard(batch.checked(spark, folder)), limit)
        assert {tuple(r) for r in streams.silence_alerts(spark, folder, limit).collect()} == want and want


def content(r):
    place = (r.location.lat, r.location.lon) if r.location else (None, None)
    return (r.bikeNum, r.battery, *place, r.coordX, r.coordY, r.address, r.datePosition, r.lastUpdate)


def plain_clean(docs):
    kept, seen = [], set()
    for r in sorted(docs, key=lambda r: (r.ingest_ts, r.partition, r.offset)):
        if r.tags is not None or content(r) not in seen:
            kept.append(r)
        if r.tags is None:
            seen.add(content(r))
    return sorted((r.partition, r.offset) for r in kept)


def test_clean_append_and_clean_again(spark, data_dir, scratch):
    stage = spark.read.parquet(table_path(f"{data_dir}/sf0.01", "stage_messages"))
    ids = lambda df: sorted(tuple(r) for r in df.select("partition", "offset").collect())
    documents = lambda: read_table(spark, f"{scratch}/index", schemas.INDEX_DOCUMENT)
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/index") for f in names if f.endswith(".parquet")}
    # The second piece repeats documents of the first under new offsets, a month later: its days only hold copies.
    later = stage.where("offset < 500 and offset % 2 = 0 and key is null").withColumn("offset", F.col("offset") + 10**9).withColumn("timestamp", F.expr("timestamp + interval 60 days"))
    for n, piece in enumerate([stage.where("offset % 2 = 0"), later, stage.where("offset % 2 = 1")]):
        piece.coalesce(1).write.parquet(f"{scratch}/in/{n}")
        runner.run_until_done(jobs.stage_index_job(spark, Topic(path=f"{scratch}/in/*"), f"{scratch}/index", f"{scratch}/cp", echo=False, trigger=None))
        before, files_before = documents().collect(), files()
        removed = cleanup.clean_index(spark, f"{scratch}/index", f"{scratch}/journal")
        assert ids(documents()) == plain_clean(before)
        assert removed == len(before) - documents().count()
        if n == 1:
            assert removed > 200 and documents().where("ingest_ts > '2026-02-20'").isEmpty()
            days = lambda fs: {f for f in fs if "2026.01" in f}
            assert days(files()) == days(files_before)  # days that lose nothing keep their files
        after = files()
        assert cleanup.clean_index(spark, f"{scratch}/index", f"{scratch}/journal") == 0 and files() == after


def test_a_cut_off_clean_up_is_finished(spark, data_dir, scratch, monkeypatch):
    stage = Topic(path=table_path(f"{data_dir}/sf0.01", "stage_messages"))
    runner.run_until_done(jobs.stage_index_job(spark, stage, f"{scratch}/index", f"{scratch}/cp", echo=False, trigger=None))
    want = plain_clean(read_table(spark, f"{scratch}/index", schemas.INDEX_DOCUMENT).collect())

    def lost(rows, touched, table, by):
        """Stops after a folder was emptied for its replacement."""
        rows.limit(0).drop(*by).write.mode("overwrite").parquet("/".join([table, *(f"{c}={touched.first()[c]}" for c in by)]))
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(cleanup.sinks, "replace_partitions", lost)
        with pytest.raises(RuntimeError):
            cleanup.clean_index(spark, f"{scratch}/index", f"{scratch}/journal")
    cleanup.clean_index(spark, f"{scratch}/index", f"{scratch}/journal")
    assert sorted(tuple(r) for r in read_table(spark, f"{scratch}/index", "partition int, offset long").collect()) == want
