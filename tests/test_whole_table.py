"""Whole-table checks of the remaining queries against brute-force versions."""

import json
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetstream.operators import stats
from fleetstream.plans import batch
from tests.plain_rules import classify


def tile(lon, lat, zoom):
    """Web Mercator tile of a point, or None; the textbook formula in plain Python."""
    if lon is None or lat is None or math.isnan(lon) or math.isnan(lat) or not (-180 <= lon <= 180 and -90 <= lat <= 90):
        return None
    n = 2**zoom
    p = math.radians(max(-85.0511, min(85.0511, lat)))
    fx = (lon + 180) / 360 * n
    fy = (1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2 * n
    return min(max(math.floor(fx), 0), n - 1), min(max(math.floor(fy), 0), n - 1), fx, fy


@pytest.fixture(scope="module")
def raw_pd(sf001):
    return pd.read_parquet(os.path.join(sf001, "raw_reports.parquet"))


def test_map_tile_matches_formula(spark, sf001):
    typed = batch.typed(spark, sf001).select("partition", "offset", "coordX", "coordY").toPandas()
    got = {(r.partition, r.offset): (r.x, r.y) for r in batch.map_tile(spark, sf001, 14).collect()}
    for r in typed.itertuples():
        t = tile(r.coordX, r.coordY, 14)
        g = got[(r.partition, r.offset)]
        if t is None:
            assert g == (None, None)
            continue
        x, y, fx, fy = t
        near_edge = min(abs(fx - round(fx)), abs(fy - round(fy))) < 1e-6
        assert g == (x, y) or near_edge


def test_tile_density_matches_brute_force(spark, sf001):
    typed = batch.typed(spark, sf001).toPandas()
    exp = {}
    for r in typed.itertuples():
        t = tile(r.coordX, r.coordY, 14)
        if t is None:
            continue
        n, bikes = exp.get(t[:2], (0, set()))
        exp[t[:2]] = (n + 1, bikes | ({r.bikeNum} if r.bikeNum is not None else set()))
    got = {(r.x, r.y): (r.n_reports, r.n_bikes) for r in batch.tile_density_history(spark, sf001).collect()}
    assert got == {k: (n, len(b)) for k, (n, b) in exp.items()}


def _members(text):
    return json.loads(text, object_pairs_hook=lambda p: p)


def test_field_prune_whole_table(spark, sf001, raw_pd):
    unused = {"Speed", "qrcode", "Batery", "rangeEstimated"}
    got = {(r.partition, r.offset): r.body for r in batch.field_prune(spark, sf001).collect()}
    checked = 0
    for p, o, v in zip(raw_pd.partition, raw_pd.offset, raw_pd.value):
        if v is None or classify(bytes(v))["malformed"]:
            assert (p, o) not in got
            continue
        original = [(k, val) for k, val in _members(bytes(v).decode("utf-8", "replace")) if k not in unused]
        assert _members(got[(p, o)]) == original
        checked += 1
    assert checked == len(got)


def test_stage_json_whole_table(spark, sf001, raw_pd):
    got = {(r.partition, r.offset): r.json for r in batch.stage_json_encode(spark, sf001).collect()}
    n = 0
    for p, o, v in zip(raw_pd.partition, raw_pd.offset, raw_pd.value):
        e = classify(None if v is None else bytes(v))
        if e["document_error"] is not None:
            assert (p, o) not in got
            continue
        doc = json.loads(got[(p, o)])
        assert list(doc) == ["bikeNum", "battery", "location", "coordX", "coordY", "address", "datePosition", "lastUpdate"]
        assert doc == {
            "bikeNum": e["bikeNum"],
            "battery": e["battery"],
            "location": {"lat": e["coordY"], "lon": e["coordX"]},
            "coordX": e["coordX"],
            "coordY": e["coordY"],
            "address": e["address"].replace(",", " "),
            "datePosition": e["datePosition"],
            "lastUpdate": e["lastUpdate"],
        }
        assert " " not in re.sub(r'"(?:[^"\\]|\\.)*"', "", got[(p, o)])
        n += 1
    assert n == len(got)


def test_stuck_reporters_with_low_limit(spark, sf001, raw_pd):
    got = {(r.bikeNum, r.hour.replace(tzinfo=None)): (r.n, r.distinct_bodies) for r in stats.stuck_reporters(batch.checked(spark, sf001), 3).collect()}
    rows = []
    for v, ts in zip(raw_pd.value, raw_pd.timestamp):
        e = classify(None if v is None else bytes(v))
        if not e["malformed"] and e["bikeNum"] is not None:
            rows.append((e["bikeNum"], ts.tz_convert("UTC").floor("h").tz_localize(None).to_pydatetime(), bytes(v)))
    df = pd.DataFrame(rows, columns=["bike", "hour", "body"])
    exp = {(b, h): (len(g), g.body.nunique()) for (b, h), g in df.groupby(["bike", "hour"]) if len(g) > 3}
    assert got == exp and len(exp) > 0


def test_batch_preview_is_first_rows(spark, sf001):
    got = [(r.partition, r.offset, r.json) for r in batch.batch_preview(spark, sf001, 10).collect()]
    all_docs = sorted((r.partition, r.offset, r.json) for r in batch.stage_json_encode(spark, sf001).collect())
    assert sorted(got) == all_docs[:10]


def test_hotspot_clusters_laws(spark, sf001):
    current = batch.current_positions(spark, sf001)
    clusters = batch.hotspot_clusters(spark, sf001, k=5).collect()
    valid = current.filter(F.col("coordX").between(-180, 180) & F.col("coordY").between(-90, 90)).count()
    assert len(clusters) <= 5
    assert sum(c.n_bikes for c in clusters) == valid
    assert all(c.n_docked <= c.n_bikes and c.mean_distance_m <= c.max_distance_m for c in clusters)
