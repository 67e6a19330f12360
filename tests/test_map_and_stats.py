"""Map data and statistics, checked against brute-force versions over the typed records."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetstream.functions import geo
from fleetstream.operators import positions, stats, tiles
from fleetstream.plans import batch
from tests.helpers import rows_as_set


@pytest.fixture(scope="module")
def typed_df(spark, sf001):
    return batch.typed(spark, sf001).cache()


@pytest.fixture(scope="module")
def typed_pd(typed_df):
    return typed_df.toPandas()


RECENCY = ["datePosition", "lastUpdate", "offset", "partition"]


def test_tile_examples(spark):
    df = spark.createDataFrame([(-3.7038, 40.4168)], "lon double, lat double")
    got = []
    for z in (0, 14, 20):
        x, y = geo.tile_xy(F.col("lon"), F.col("lat"), z)
        got.append(tuple(df.select(x, y).first()))
    assert got == [(0, 0), (8023, 6177), (513499, 395379)]


def test_tile_edges(spark):
    df = spark.createDataFrame(
        [(180.0, 0.0), (-180.0, 89.9), (0.0, -90.0), (181.0, 0.0), (0.0, 91.0), (None, 1.0), (float("nan"), 1.0)],
        "lon double, lat double",
    )
    x, y = geo.tile_xy(F.col("lon"), F.col("lat"), 1)
    assert [tuple(r) for r in df.select(x, y).collect()] == [(1, 1), (0, 0), (1, 1), (None, None), (None, None), (None, None), (None, None)]


def brute_current(pdf):
    bikes = pdf[pdf.bikeNum.notna()].sort_values(RECENCY)
    return bikes.groupby("bikeNum").tail(1)


def test_current_positions(spark, typed_df, typed_pd):
    got = positions.current_positions(typed_df)
    exp = brute_current(typed_pd)[positions.POSITION_COLUMNS]
    assert rows_as_set(got) == sorted((tuple(_n(v) for v in r) for r in exp.itertuples(index=False)), key=repr)


def _n(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def test_current_positions_ignore_arrival_order(typed_df):
    shuffled = typed_df.orderBy(F.rand(3)).repartition(7)
    assert rows_as_set(positions.current_positions(shuffled)) == rows_as_set(positions.current_positions(typed_df))


def test_positions_as_of_after_everything_is_current(typed_df):
    late = positions.positions_as_of(typed_df, "2100-01-01 00:00:00")
    assert rows_as_set(late) == rows_as_set(positions.current_positions(typed_df))


def test_positions_as_of(typed_df, typed_pd):
    as_of = dt.datetime(2026, 1, 19)
    got = positions.positions_as_of(typed_df, "2026-01-19 00:00:00")
    exp = brute_current(typed_pd[typed_pd.datePosition <= as_of])
    assert got.count() == len(exp)
    assert sorted(r.offset for r in got.collect()) == sorted(exp.offset.tolist())


def test_tile_counts_laws(typed_df):
    counts = tiles.tile_counts(typed_df, 14)
    with_tile = tiles.with_tile(typed_df, 14).filter(F.col("x").isNotNull()).count()
    assert counts.agg(F.sum("n")).first()[0] == with_tile
    density = tiles.tile_density(typed_df, 14).collect()
    assert all(r.n_bikes <= r.n_reports for r in density)


def test_tile_pyramid_levels_add_up(typed_df):
    current = positions.current_positions(typed_df)
    pyr = tiles.tile_pyramid(current).toPandas()
    totals = pyr.groupby("zoom").n.sum()
    assert totals.nunique() == 1 and len(totals) == 21
    assert len(pyr[pyr.zoom == 0]) == 1
    for z in range(20):
        child = pyr[pyr.zoom == z + 1].assign(x=lambda d: d.x // 2, y=lambda d: d.y // 2)
        rolled = child.groupby(["x", "y"]).n.sum().sort_index()
        parent = pyr[pyr.zoom == z].set_index(["x", "y"]).n.sort_index()
        assert rolled.to_dict() == parent.to_dict()
    direct = tiles.tile_counts(current, 14).toPandas().set_index(["x", "y"]).n.to_dict()
    assert pyr[pyr.zoom == 14].set_index(["x", "y"]).n.to_dict() == direct


def test_fleet_tile_counts_laws(typed_df):
    current = positions.current_positions(typed_df)
    ftc = tiles.fleet_tile_counts(current).collect()
    assert all(r.n_docked <= r.n_bikes for r in ftc)
    assert sum(r.n_bikes for r in ftc) == tiles.with_tile(current, 14).filter(F.col("x").isNotNull()).count()


def test_late_reports(typed_df, typed_pd):
    got = {(r.partition, r.offset): (r.newest_seen, r.behind_seconds) for r in positions.late_reports(typed_df).collect()}
    exp = {}
    bikes = typed_pd[typed_pd.bikeNum.notna()].sort_values(["timestamp", "partition", "offset"])
    for _, g in bikes.groupby("bikeNum"):
        best, newest = None, None
        for r in g.itertuples():
            key = (r.datePosition, r.lastUpdate)
            if best is not None and best > key:
                exp[(r.partition, r.offset)] = (newest.to_pydatetime(), int((newest - r.datePosition).total_seconds()))
            best = key if best is None or key > best else best
            newest = r.datePosition if newest is None or r.datePosition > newest else newest
    assert got == exp
    assert len(exp) > 0


def test_bucket_size_does_not_matter(typed_df):
    # A tiny target forces many buckets per bike; the results must not change.
    assert rows_as_set(positions.late_reports(typed_df, target_rows=3)) == rows_as_set(positions.late_reports(typed_df))
    assert rows_as_set(positions.bike_sessions(typed_df, 900, target_rows=3)) == rows_as_set(positions.bike_sessions(typed_df, 900))
    assert rows_as_set(positions.daily_distance(typed_df, target_rows=3), ["bikeNum", "day", "n_reports"]) == rows_as_set(
        positions.daily_distance(typed_df), ["bikeNum", "day", "n_reports"]
    )


def test_bike_sessions(typed_df, typed_pd):
    gap = 900
    got = rows_as_set(positions.bike_sessions(typed_df, gap))
    exp = []
    bikes = typed_pd[typed_pd.bikeNum.notna()].sort_values(RECENCY)
    for bike, g in bikes.groupby("bikeNum"):
        cur = None
        for r in g.itertuples():
            if cur is None or (r.datePosition - cur["last"].datePosition).total_seconds() > gap:
                if cur is not None:
                    exp.append(cur)
                cur = {"bike": bike, "first": r, "last": r, "n": 0}
            cur["last"] = r
            cur["n"] += 1
        exp.append(cur)
    exp_rows = sorted(
        (
            (s["bike"], s["first"].datePosition.to_pydatetime(), s["last"].datePosition.to_pydatetime(), s["n"],
             round(s["first"].coordX, 9), round(s["first"].coordY, 9), round(s["last"].coordX, 9), round(s["last"].coordY, 9))
            for s in exp
        ),
        key=repr,
    )
    assert got == exp_rows


def test_bike_sessions_gap_is_inclusive(spark):
    rows = [("b", dt.datetime(2026, 1, 1, 0, 0, 0), 0), ("b", dt.datetime(2026, 1, 1, 0, 15, 0), 1), ("b", dt.datetime(2026, 1, 1, 0, 30, 1), 2)]
    df = spark.createDataFrame(rows, "bikeNum string, datePosition timestamp_ntz, offset long").select(
        "bikeNum", "datePosition", F.col("datePosition").alias("lastUpdate"), "offset",
        F.lit(0).alias("partition"), F.lit(1.0).alias("coordX"), F.lit(2.0).alias("coordY"),
    )
    got = positions.bike_sessions(df, 900).orderBy("session_start").collect()
    assert [r.n_reports for r in got] == [2, 1]


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, a)))


def test_daily_distance(typed_df, typed_pd):
    got = {(r.bikeNum, r.day): (round(r.meters, 3), r.n_reports) for r in positions.daily_distance(typed_df).collect()}
    bikes = typed_pd[typed_pd.bikeNum.notna()].sort_values(RECENCY)
    bikes = bikes.assign(day=bikes.datePosition.dt.date)
    exp = {}
    for (bike, day), g in bikes.groupby(["bikeNum", "day"]):
        pts = list(zip(g.coordY, g.coordX))
        meters = sum(haversine(*a, *b) for a, b in zip(pts, pts[1:]))
        exp[(bike, day)] = (round(meters, 3), len(pts))
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][1] == exp[k][1]
        assert got[k][0] == pytest.approx(exp[k][0], rel=1e-9, abs=1e-3)


def test_report_dedup(typed_df, typed_pd):
    payload = positions.TYPED_PAYLOAD
    got = positions.deduplicate_reports(typed_df)
    exp = typed_pd.sort_values(["timestamp", "partition", "offset"]).drop_duplicates(payload, keep="first")
    assert sorted(r.offset for r in got.collect()) == sorted(exp.offset.tolist())


def test_busiest_bikes(typed_df, typed_pd):
    got = [(r.rank, r.bikeNum, r.n_reports) for r in stats.busiest_bikes(typed_df, 5).collect()]
    counts = typed_pd[typed_pd.bikeNum.notna()].groupby("bikeNum").size().reset_index(name="n")
    top = counts.sort_values(["n", "bikeNum"], ascending=[False, True]).head(5)
    assert got == [(i + 1, b, n) for i, (b, n) in enumerate(zip(top.bikeNum, top.n))]


def test_approx_distinct_within_bounds(typed_df):
    exact = {r.day: r.n_bikes for r in stats.active_bikes_per_day(typed_df).collect()}
    for r in stats.active_bikes_per_day_approx(typed_df).collect():
        e = exact[r.day]
        assert abs(r.n_bikes_est - e) <= (1 if e < 20 else 0.05 * e)
    exact_t = {(r.x, r.y): r.n_bikes for r in tiles.tile_density(typed_df).collect()}
    for r in tiles.tile_density_approx(typed_df).collect():
        e = exact_t[(r.x, r.y)]
        assert abs(r.n_bikes_est - e) <= (1 if e < 20 else 0.05 * e)


def test_age_quantiles_rank_error(typed_df, typed_pd):
    df = typed_pd.assign(
        age=(typed_pd.lastUpdate - typed_pd.datePosition).dt.total_seconds(),
        day=typed_pd.timestamp.dt.tz_convert("UTC").dt.date if typed_pd.timestamp.dt.tz is not None else typed_pd.timestamp.dt.date,
    )
    for r in stats.position_age_quantiles(typed_df).collect():
        ages = sorted(df[df.day == r.day].age.tolist())
        n = len(ages)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(ages) if abs(a - v) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_reject_reasons_shares(spark, sf001):
    rr = batch.reject_reasons(spark, sf001).toPandas()
    checked = batch.checked(spark, sf001)
    assert rr.n.sum() == checked.filter(F.col("document_error").isNotNull()).count() + checked.filter(
        F.col("typed_error").isNotNull()
    ).count()
    assert (rr.share > 0).all() and (rr.share <= 1).all()


def test_flow_counts_reconcile(spark, sf001):
    for r in batch.flow_counts(spark, sf001).collect():
        assert r.accepted + r.malformed + r.missing_field + r.bad_coordinates + r.bad_timestamp == r.received
        if r.path == "document":
            assert r.bad_timestamp == 0


def test_out_of_area_and_stale(typed_df, typed_pd):
    got = {r.offset: r.swapped for r in positions.out_of_area(typed_df, -3.9, -3.5, 40.3, 40.6).collect()}
    x, y = typed_pd.coordX, typed_pd.coordY
    outside = typed_pd[~(x.between(-3.9, -3.5) & y.between(40.3, 40.6))]
    assert set(got) == set(outside.offset)
    stale = {r.offset: r.age_seconds for r in positions.stale_reports(typed_df, 600).collect()}
    age = (typed_pd.lastUpdate - typed_pd.datePosition).dt.total_seconds().apply(math.floor)
    assert stale == dict(zip(typed_pd.offset[age > 600], age[age > 600]))


def test_low_battery_bikes(typed_df, typed_pd):
    current = positions.current_positions(typed_df)
    got = {r.bikeNum for r in tiles.low_battery_bikes(current, 30).collect()}
    cur = brute_current(typed_pd)
    assert got == set(cur[cur.battery < 30].bikeNum)


def test_tile_flows(typed_df, typed_pd):
    got = {(r.day, r.from_x, r.from_y, r.to_x, r.to_y): (r.n_moves, r.n_bikes) for r in tiles.tile_flows(typed_df, 14).collect()}
    tiled = tiles.with_tile(typed_df, 14).toPandas()
    bikes = tiled[tiled.bikeNum.notna()].sort_values(RECENCY)
    bikes = bikes.assign(day=bikes.datePosition.dt.date)
    moves = {}
    for (bike, day), g in bikes.groupby(["bikeNum", "day"]):
        pts = list(zip(g.x, g.y))
        for a, b in zip(pts, pts[1:]):
            if pd.notna(a[0]) and pd.notna(b[0]) and a != b:
                k = (day, int(a[0]), int(a[1]), int(b[0]), int(b[1]))
                n, s = moves.get(k, (0, set()))
                moves[k] = (n + 1, s | {bike})
    assert got == {k: (n, len(s)) for k, (n, s) in moves.items()}
    assert len(got) > 0


def test_station_dwell(typed_df, typed_pd):
    got = rows_as_set(positions.station_dwell(typed_df))
    bikes = typed_pd[typed_pd.bikeNum.notna()].sort_values(RECENCY)
    exp = []
    for bike, g in bikes.groupby("bikeNum"):
        span = None
        for r in g.itertuples():
            if r.bikeInStation == 1:
                if span is None:
                    span = {"first": r, "end": r.datePosition, "n": 0}
                span["end"], span["n"] = r.datePosition, span["n"] + 1
            elif span is not None:
                exp.append((bike, span))
                span = None
        if span is not None:
            exp.append((bike, span))
    exp_rows = sorted(
        ((b, s["first"].datePosition.to_pydatetime(), s["end"].to_pydatetime(), s["n"], round(s["first"].coordX, 9), round(s["first"].coordY, 9)) for b, s in exp),
        key=repr,
    )
    assert got == exp_rows and len(exp_rows) > 0
    assert rows_as_set(positions.station_dwell(typed_df, target_rows=3)) == got
