"""Export to a search server, moving a topic to more partitions, and merging an index's files."""

import datetime as dt
import glob
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.operators import reports
from fleetstream.plans import streams
from fleetstream.sources import bulk_files, read_table, read_topic, table_path
from fleetstream.streaming import cleanup, compaction, jobs, runner
from fleetstream.streaming.jobs import Topic
from tests.helpers import rows_as_set


def bulk_lines(path):
    for name in glob.glob(f"{path}/**/*.txt", recursive=True):
        with open(name, encoding="utf-8", newline="\n") as f:
            lines = f.read().split("\n")
        assert lines.pop() == "" and len(lines) % 2 == 0
        yield name, [json.loads(line) for line in lines]


@pytest.mark.parametrize("name, max_mb", [("sf0.01", 10), ("sf0.01", 0.05), ("odd", 0.001)])
def test_search_export(spark, data_dir, scratch, name, max_mb):
    """The rows read back equal the table; so do the files' lines, read by plain Python."""
    documents = spark.read.parquet(table_path(f"{data_dir}/{name}", "index_documents"))
    bulk_files.write_bulk_files(documents, f"{scratch}/documents", max_mb)
    on_globe = lambda p: p if p and p.lat is not None and p.lon is not None and -90 <= p.lat <= 90 and -180 <= p.lon <= 180 else None
    finite = lambda v: None if v is None or v != v or abs(v) == float("inf") else v
    want = {r.doc_id: r.asDict() | {"location": on_globe(r.location), "coordX": finite(r.coordX), "coordY": finite(r.coordY)} for r in documents.collect()}
    got = bulk_files.read_bulk_files(spark, f"{scratch}/documents").collect()
    assert {r.doc_id: r.asDict() for r in got} == want and len(got) == len(want)
    found = {}
    for file, lines in bulk_lines(f"{scratch}/documents"):
        assert os.path.getsize(file) <= max_mb * 2**20 or len(lines) == 2
        for action, fields in zip(lines[::2], lines[1::2]):
            found[action["index"]["_id"]] = action["index"]["_index"], fields.get("message"), fields.get("lastUpdate"), fields.get("battery")
    assert found == {k: (r["index_name"], r["message"], r["lastUpdate"], r["battery"]) for k, r in want.items()}


def test_exported_oddities(spark, scratch):
    """Made-up documents with numbers, places and texts that JSON or the server would refuse."""
    at = dt.datetime(2026, 1, 5, 1, 2, 3, 4, tzinfo=dt.timezone.utc)
    places = [(40.0, -3.0), (90.0, 180.0), (90.1, 0.0), (0.0, -181.0), (float("nan"), 1.0), (None, 1.0), None]
    texts = ["", 'a"b\n{"index":{}}\n', " \r\ttab", "ñ\U0001f6b2", None, "x" * 5000, "\\"]
    rows = [(f"id {i}\n", "fleet-data-2026.01.05", at, None, None, p, v, v, t, t, t, None, t) for i, (p, t, v) in enumerate(zip(places, texts, [1.5, float("nan"), float("inf"), -float("inf"), None, 0.1, 1e300]))]
    bulk_files.write_bulk_files(spark.createDataFrame(rows, schemas.SERVER_DOCUMENT), f"{scratch}/documents", 0.002)
    got = bulk_files.read_bulk_files(spark, f"{scratch}/documents").orderBy("doc_id").collect()
    assert [r.address for r in got] == texts and [r.doc_id for r in got] == [r[0] for r in rows]
    assert [r.location and tuple(r.location) for r in got] == [*places[:2], None, None, None, None, None]
    assert [r.coordX for r in got] == [1.5, None, None, None, None, 0.1, 1e300]
    (first,) = [fields for _, lines in bulk_lines(f"{scratch}/documents") for a, fields in zip(lines[::2], lines[1::2]) if a["index"]["_id"] == "id 0\n"]
    assert first["ingest_ts"] == "2026-01-05T01:02:03.000004Z"
    bulk_files.write_bulk_files(spark.createDataFrame([], schemas.SERVER_DOCUMENT), f"{scratch}/none")
    assert bulk_files.read_bulk_files(spark, f"{scratch}/none").count() == 0


def test_index_template(spark, scratch):
    bulk_files.write_index_template(spark, f"{scratch}/template")
    (line,) = spark.read.text(f"{scratch}/template").collect()
    fields = json.loads(line.value)["template"]["mappings"]["properties"]
    assert [fields[f]["type"] for f in ("location", "ingest_ts", "datePosition", "lastUpdate")] == ["geo_point", "date", "text", "text"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_repartitioned_topic(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    raw = read_topic(spark, table_path(folder, "raw_reports"))
    names = {(r.partition, r.offset): r.bikeNum for r in reports.extracted_fields(reports.check_reports(raw)).collect()}
    want = {(r.partition, r.offset): (r.value, r.timestamp) for r in raw.collect()}
    rows = streams.topic_repartition_job(spark, folder, partitions=5).collect()
    assert {(r.source_partition, r.source_offset): (r.value, r.timestamp) for r in rows} == want and len(rows) == len(want)
    assert len({(r.partition, r.offset) for r in rows}) == len(rows) and {r.partition for r in rows} == set(range(5))
    homes, order = defaultdict(set), defaultdict(list)
    for r in rows:
        device = names.get((r.source_partition, r.source_offset))
        assert r.key == (None if device is None else device.encode())
        homes[device].add(r.partition)
        order[device, r.source_partition].append((r.source_offset, r.offset))
    assert len(homes.pop(None)) > 1 and all(len(p) == 1 for p in homes.values())
    assert all([o for _, o in sorted(pairs)] == sorted(o for _, o in pairs) for (device, _), pairs in order.items() if device is not None)


def test_repartitioning_resumes(spark, data_dir, scratch):
    """Records that arrive between runs are published once, and other jobs can read the topic."""
    raw = read_topic(spark, table_path(f"{data_dir}/sf0.001", "raw_reports"))
    for part in range(3):
        raw.where(F.col("offset") % 3 == part).write.parquet(f"{scratch}/raw/{part}")
        for _ in range(2):
            runner.run_until_done(jobs.repartition_job(spark, Topic(path=f"{scratch}/raw/*"), Topic(path=f"{scratch}/topic"), f"{scratch}/cp", trigger=None))
    moved = read_topic(spark, f"{scratch}/topic")
    assert rows_as_set(moved.select("value", "timestamp")) == rows_as_set(raw.select("value", "timestamp"))
    assert reports.stage_documents(reports.check_reports(moved)).count() == reports.stage_documents(reports.check_reports(raw)).count()


class Index:
    """An index that the stage topic fills in small batches."""

    def __init__(self, spark, folder, scratch):
        self.spark, self.scratch, self.stage, self.parts = spark, scratch, read_topic(spark, table_path(folder, "stage_messages")).coalesce(1), 0
        self.table, self.cp, self.journal = (f"{scratch}/{n}" for n in ("index", "cp", "journal"))

    def arrive(self, parts, of=12):
        for _ in range(parts):
            self.stage.where(F.col("offset") % of == self.parts).write.parquet(f"{self.scratch}/stage/{self.parts:02d}")
            self.parts += 1
        source = Topic(path=f"{self.scratch}/stage/*", max_files_per_batch=1)
        runner.run_until_done(jobs.stage_index_job(self.spark, source, self.table, self.cp, echo=False, trigger=None))

    def compact(self, target_mb=128):
        return compaction.compact_index(self.spark, self.table, [self.cp], self.journal, target_mb)

    def rows(self):
        return Counter(rows_as_set(read_table(self.spark, self.table, schemas.INDEX_DOCUMENT)))

    def files(self):
        return {r.index_name: r.n_files for r in compaction.index_files(self.spark, self.table).collect()}


def test_compaction_while_the_stream_goes_on(spark, data_dir, scratch):
    index = Index(spark, f"{data_dir}/sf0.01", scratch)
    index.arrive(10)
    before = index.rows()
    assert min(index.files().values()) > 1 and index.compact() > 100
    assert index.rows() == before and set(index.files().values()) == {1}
    names = set(glob.glob(f"{index.table}/**/*.parquet", recursive=True))
    assert index.compact() == 0 and set(glob.glob(f"{index.table}/**/*.parquet", recursive=True)) == names
    index.arrive(2)
    full = index.rows()
    assert full.total() == index.stage.count() and max(index.files().values()) > 1
    index.compact()
    assert index.rows() == full and set(index.files().values()) == {1}
    assert cleanup.clean_index(spark, index.table, f"{scratch}/clean") > 0
    assert sum(index.rows().values()) < full.total()


def test_large_days_keep_their_large_files(spark, data_dir, scratch):
    index = Index(spark, f"{data_dir}/sf0.01", scratch)
    index.arrive(4, of=5)
    before, target = index.rows(), 0.005
    index.compact(target)
    files = index.files()
    assert index.rows() == before and max(files.values()) > 1 and index.compact(target) == 0
    old = set(glob.glob(f"{index.table}/**/*.parquet", recursive=True))
    index.arrive(1, of=5)
    full = index.rows()
    index.compact(target)
    assert index.rows() == full and old & set(glob.glob(f"{index.table}/**/*.parquet", recursive=True)) and index.compact(target) == 0


@pytest.mark.parametrize("moves", [0, 7])
def test_compaction_cut_off(spark, data_dir, scratch, monkeypatch, moves):
    """Stopped after some folders were exchanged; the stream goes on, and the next run finishes."""
    index = Index(spark, f"{data_dir}/odd", scratch)
    index.arrive(3, of=4)
    move, left = compaction._move, iter(range(moves))

    def stopping(*args):
        if next(left, None) is None:
            raise KeyboardInterrupt
        move(*args)

    monkeypatch.setattr(compaction, "_move", stopping)
    with pytest.raises(KeyboardInterrupt):
        index.compact()
    monkeypatch.setattr(compaction, "_move", move)
    index.arrive(1, of=4)
    index.compact()
    assert index.rows().total() == index.stage.count() and set(index.files().values()) == {1}


def test_unfinished_batches_are_left(spark, data_dir, scratch):
    """A batch that its checkpoint doesn't record as done is written again, and must not be merged before."""
    index = Index(spark, f"{data_dir}/odd", scratch)
    index.arrive(4, of=4)
    before = index.rows()
    for name in ("3", ".3.crc"):
        os.rename(f"{index.cp}/commits/{name}", f"{scratch}/{name}")
    index.compact()
    assert index.rows() == before and max(index.files().values()) == 2
    index.arrive(0)
    assert index.rows() == before
    index.compact()
    assert index.rows() == before and set(index.files().values()) == {1}


def test_nothing_to_compact(spark, scratch):
    assert compaction.compact_index(spark, f"{scratch}/index", [], f"{scratch}/journal") == 0
