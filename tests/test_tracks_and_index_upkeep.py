"""Clean tracks, open trips, and repairing and rolling up the index, against plain-Python versions."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.operators import reports, tracks, trips
from fleetstream.plans import batch, streams
from fleetstream.sources import read_table, read_topic, table_path
from fleetstream.streaming import cleanup, jobs, runner, sinks
from fleetstream.streaming.jobs import Topic
from tests.helpers import rows_as_set
from tests.test_map_and_stats import haversine

RECENCY = ["datePosition", "lastUpdate", "offset", "partition"]


def tile(lon, lat, zoom):
    if lon is None or lat is None or not (-180 <= lon <= 180 and -90 <= lat <= 90):
        return None
    n, p = 2**zoom, math.radians(max(-85.0511, min(85.0511, lat)))
    x, y = (lon + 180) / 360 * n, (1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2 * n
    return tuple(max(0, min(n - 1, math.floor(v))) for v in (x, y))


def plain_tracks(rows, slack, speed):
    out, by_bike = {}, defaultdict(list)
    for r in rows:
        if r.bikeNum is not None:
            by_bike[r.bikeNum].append(r)
    meters = lambda a, b: haversine(a.coordY, a.coordX, b.coordY, b.coordX)
    far = lambda a, b: meters(a, b) > slack + speed * abs((a.datePosition - b.datePosition).total_seconds())
    for own in by_bike.values():
        own.sort(key=lambda r: [r[c] for c in RECENCY])
        last, n = None, len(own)
        for i, r in enumerate(own):
            around = (1, 2) if i == 0 else (n - 2, n - 3) if i == n - 1 else (i - 1, i + 1)
            if n < 3 or not all(far(r, own[j]) for j in around):
                out[r.partition, r.offset] = last and meters(last, r)
                last = r
    return out


@pytest.mark.parametrize("name, target_rows, slack, speed", [("sf0.01", 1_000_000, 1000, 15), ("sf0.01", 7, 50, 0.5), ("odd", 1, 200, 1), ("odd", 2, 1000, 15)])
def test_clean_tracks(spark, data_dir, name, target_rows, slack, speed):
    """Also where a bike's reports span many buckets, of one row even."""
    rows = batch.report_dedup(spark, f"{data_dir}/{name}").where("not isnan(coordX + coordY)").cache()
    want = plain_tracks(rows.collect(), slack, speed)
    got = {(r.partition, r.offset): r.meters for r in tracks.clean_tracks(rows, slack, speed, target_rows).collect()}
    assert got.keys() == want.keys() and 0 < len(got) < rows.where("bikeNum is not null").count()
    assert all((m is None) == (want[k] is None) and (m or 0) == pytest.approx(want[k] or 0, abs=1e-3) for k, m in got.items())


def test_track_edges(spark):
    at = dt.datetime(2026, 1, 5)
    typed = "partition int, offset long, bikeNum string, datePosition timestamp_ntz, lastUpdate timestamp_ntz, bikeInStation int, battery int, coordX double, coordY double"
    places = {"first": [9, 0, 0, 0], "last": [0, 0, 0, 9], "pair": [0, 9], "two": [0, 0, 9, 8, 0, 0], "none": [0, None, 0], "one": [5], None: [0, 9, 0]}
    rows = [(0, 100 * b + i, bike, at + dt.timedelta(minutes=i), at, 0, 50, None if x is None else float(x), None if x is None else 40.0) for b, (bike, xs) in enumerate(places.items()) for i, x in enumerate(xs)]
    kept = defaultdict(list)
    for r in tracks.clean_tracks(spark.createDataFrame(rows, typed)).orderBy("offset").collect():
        kept[r.bikeNum].append(r.offset % 100)
    assert kept == {"first": [1, 2, 3], "last": [0, 1, 2], "pair": [0, 1], "two": [0, 1, 4, 5], "none": [0, 1, 2], "one": [0]}
    assert tracks.clean_tracks(spark.createDataFrame([], typed)).count() == 0


def plain_open_trips(rows, min_bikes, max_zoom, min_zoom):
    left, out = [r for r in rows if tile(r.start_x, r.start_y, 0) and tile(r.end_x, r.end_y, 0)], {}
    for zoom in range(max_zoom, min_zoom - 1, -1):
        groups = defaultdict(list)
        for r in left:
            groups[r.start_time.date(), zoom, *tile(r.start_x, r.start_y, zoom), *tile(r.end_x, r.end_y, zoom)].append(r)
        left = []
        for key, group in groups.items():
            bikes = len({r.bikeNum for r in group})
            if bikes < min_bikes:
                left += group
            else:
                out[key] = (len(group), bikes, pytest.approx(sum((r.end_time - r.start_time).total_seconds() for r in group) / 60 / len(group)))
    return out


@pytest.mark.parametrize("name, min_bikes, zooms", [("sf0.01", 5, (14, 10)), ("sf0.01", 2, (16, 0)), ("odd", 2, (14, 8)), ("odd", 1, (12, 12))])
def test_open_trips(spark, data_dir, name, min_bikes, zooms):
    folder = f"{data_dir}/{name}"
    want = plain_open_trips(batch.bike_trips(spark, folder).collect(), min_bikes, *zooms)
    got = streams.open_trips_job(spark, folder, min_bikes, *zooms)
    assert got.columns == ["day", "zoom", "from_x", "from_y", "to_x", "to_y", "n_trips", "n_bikes", "mean_minutes"]
    rows = got.collect()
    assert {tuple(r)[:6]: tuple(r)[6:] for r in rows} == want and len(rows) == len(want)


def test_open_trips_of_none(spark, data_dir):
    none = batch.bike_trips(spark, f"{data_dir}/odd").limit(0)
    assert trips.open_trips(none).count() == 0


def plain_rollup(rows, old, zoom):
    groups = defaultdict(list)
    for r in rows:
        if r.index_name in old:
            at = r.location and tile(r.location.lon, r.location.lat, zoom)
            hour = r.ingest_ts.replace(minute=0, second=0, microsecond=0)
            groups[r.index_name, hour, zoom, *(at or (None, None))].append(r)
    mean = lambda values: sum(values) / len(values) if values else None
    return {
        key: (len(g), len({r.bikeNum for r in g} - {None}), pytest.approx(mean([r.battery for r in g if r.battery is not None])))
        for key, g in groups.items()
    }


@pytest.mark.parametrize("name, keep, zoom", [("sf0.01", 7, 14), ("odd", 2, 9)])
def test_index_rollup(spark, data_dir, name, keep, zoom):
    folder = f"{data_dir}/{name}"
    rows = batch.documents(spark, folder).collect()
    old = set(sorted({r.index_name for r in rows})[:-keep])
    got = streams.index_rollup_job(spark, folder, keep, zoom).collect()
    assert old and {tuple(r)[:5]: tuple(r)[5:] for r in got} == plain_rollup(rows, old, zoom)
    assert sum(r.n for r in got) == sum(r.index_name in old for r in rows)


def stage_index(spark, folder, table, checkpoint):
    runner.run_until_done(jobs.stage_index_job(spark, Topic(path=table_path(folder, "stage_messages")), table, checkpoint, echo=False, trigger=None))


@pytest.mark.parametrize("stop_at", ["counts", "first index", "never"])
def test_rollup_cut_off(spark, data_dir, scratch, monkeypatch, stop_at):
    """Stopped before or while documents are removed, then run again: nothing is lost or counted twice."""
    table, counts, journal = (f"{scratch}/{name}" for name in ("index", "counts", "journal"))
    stage_index(spark, f"{data_dir}/sf0.01", table, f"{scratch}/cp")
    documents = lambda: read_table(spark, table, schemas.INDEX_DOCUMENT)
    before = Counter(r.index_name for r in documents().select("index_name").collect())
    names = sorted(before)
    finish = cleanup._finish_roll_up

    def stopped(spark, table, counts, journal):
        pending = read_table(spark, f"{journal}/indices", "index_name string").collect()
        if pending and stop_at == "first index":
            finish(spark, table, counts, journal)
            # As if only one index had been removed: the journal still holds them all.
            spark.createDataFrame(pending).write.mode("overwrite").parquet(f"{journal}/indices")
        if pending:
            raise KeyboardInterrupt

    if stop_at != "never":
        monkeypatch.setattr(cleanup, "_finish_roll_up", stopped)
        with pytest.raises(KeyboardInterrupt):
            cleanup.roll_up_index(spark, table, counts, journal, keep=3)
        monkeypatch.setattr(cleanup, "_finish_roll_up", finish)
    for _ in range(2):
        cleanup.roll_up_index(spark, table, counts, journal, keep=3)
        rolled = read_table(spark, counts, schemas.INDEX_ROLLUP).groupBy("index_name").agg(F.sum("n")).collect()
        assert dict(map(tuple, rolled)) == {n: before[n] for n in names[:-3]}
        assert Counter(r.index_name for r in documents().select("index_name").collect()) == {n: before[n] for n in names[-3:]}
    late = documents().limit(5).withColumns({"index_name": F.lit(names[0]), "batch": F.lit("late.0")})
    late.write.mode("append").partitionBy("index_name", "batch").parquet(table)
    assert cleanup.roll_up_index(spark, table, counts, journal, keep=3) == []
    assert documents().where(F.col("index_name") == names[0]).count() == 5


def test_rollup_of_an_absent_table(spark, scratch):
    assert cleanup.roll_up_index(spark, f"{scratch}/index", f"{scratch}/counts", f"{scratch}/journal") == []


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_repaired_index(spark, data_dir, scratch, monkeypatch, name):
    """Lost documents are added to an index that another producer fills too, also after a stop."""
    folder = f"{data_dir}/{name}"
    table, journal = f"{scratch}/index", f"{scratch}/journal"
    stage_index(spark, folder, table, f"{scratch}/cp")
    raw = read_topic(spark, table_path(folder, "raw_reports"))
    kept = jobs.index_documents_from_raw(reports.check_reports(raw.where("offset % 7 != 0"))).drop("partition", "offset")
    kept.withColumn("batch", F.lit("kept.0")).write.mode("append").partitionBy("index_name", "batch").parquet(table)

    documents = lambda: read_table(spark, table, schemas.INDEX_DOCUMENT)
    before = Counter(rows_as_set(documents()))
    content = lambda r: repr(tuple(r[c] for c in schemas.STAGE_FIELDS))
    stored = {content(r) for r in documents().collect()}
    every = jobs.index_documents_from_raw(reports.check_reports(raw)).collect()
    want = {(r.partition, r.offset) for r in every if content(r) not in stored}

    replace = sinks.replace_partitions
    monkeypatch.setattr(sinks, "replace_partitions", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        cleanup.repair_index(spark, raw, table, journal)
    monkeypatch.setattr(sinks, "replace_partitions", replace)
    assert cleanup.repair_index(spark, raw, table, journal).count() == 0
    after = Counter(rows_as_set(documents()))
    added = after - before
    assert want and {(r[0], r[1]) for r in added} == want and added.total() == len(want) and not before - after
    assert {content(r) for r in every} <= {content(r) for r in documents().collect()}


def test_repair_fills_an_empty_index(spark, data_dir, scratch):
    raw = read_topic(spark, table_path(f"{data_dir}/odd", "raw_reports"))
    table = f"{scratch}/index"
    added = cleanup.repair_index(spark, raw, table, f"{scratch}/journal")
    assert rows_as_set(added) == rows_as_set(jobs.index_documents_from_raw(reports.check_reports(raw)))
    assert os.path.isdir(table) and cleanup.repair_index(spark, raw, table, f"{scratch}/journal").count() == 0
