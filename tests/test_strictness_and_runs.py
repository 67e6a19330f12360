import datetime as dt
import json

from fleetstream import schemas
from fleetstream.functions.prune import prune_text
from fleetstream.operators import reports, sequence
from fleetstream.plans import streams
from fleetstream.streaming import cli, sinks
from fleetstream.streaming.runner import run_until_done

REPORT = (
    '{"bike_in_station":0,"DeviceName":"0042","porcBattery":87,"geometry":{"type":"Point","coordinates":[-3.7,40.4]},'
    '"Address":"%s","datePosition":"2021-01-02T03:04:05%s","lastUpdate":"2021-01-02T03:04:09.123456"}'
)


def envelope(spark, bodies):
    t = dt.datetime(2026, 1, 5)
    return spark.createDataFrame([(None, b.encode(), "t", 0, i, t) for i, b in enumerate(bodies)], schemas.ENVELOPE)


def test_text_after_the_object_is_malformed(spark):
    # Deliberately corrupted bodies, made up for the test.
    good = REPORT % ("Calle } { 1", "")
    bad = [good + "}", good + " junk}", good + good, good + "," + good, good + " x {}"]
    got = reports.check_reports(envelope(spark, [good, good + " \n", *bad])).orderBy("offset").collect()
    assert [r.malformed for r in got] == [False, False] + [True] * len(bad)


def test_time_with_a_final_newline_is_refused(spark):
    got = reports.check_reports(envelope(spark, [REPORT % ("a", ""), REPORT % ("a", "\\n")])).orderBy("offset").collect()
    assert [r.typed_error for r in got] == [None, "bad_timestamp"]


def test_half_a_surrogate_pair_stays_an_escape():
    body = '{"Address":"\\ud83d","Speed":1}'
    assert json.loads(prune_text(body)) == {"Address": "\ud83d"}
    prune_text(body).encode()


def test_a_clean_feed_has_an_empty_quarantine(spark, scratch):
    envelope(spark, [REPORT % ("a", "")]).write.parquet(f"{scratch}/raw_reports.parquet")
    assert streams.document_quarantine(spark, scratch).count() == 0
    assert streams.typed_quarantine(spark, scratch).count() == 0


def test_a_busy_key_spans_ranges_whatever_its_times(spark):
    # 4,000 made-up reports of one bike at one time, and one from 1970.
    rows = spark.range(4000).selectExpr("'b' AS bike", "IF(id = 7, 0, 1700000000) AS at", "id AS offset")
    ranged = sequence.bucketed(rows, ["bike"], ["at", "offset"], target_rows=250)
    assert ranged.groupBy("_bucket").count().agg({"count": "max"}).first()[0] <= 250
    got = sequence.previous_in_order(rows, ["bike"], ["at", "offset"], [], target_rows=250).where("prev.offset IS NULL")
    assert [r.offset for r in got.collect()] == [7]


def test_kafka_options_pass_through():
    topic = cli.parse_topic("kafka://b:9092/raw", min_partitions=8, kafka_options=["kafka.security.protocol=SSL"])
    assert topic.options == {"kafka.security.protocol": "SSL"} and topic.min_partitions == 8


def test_previews_print_documents(spark, capsys):
    sinks.print_preview(envelope(spark, ['{"bikeNum":"1"}']), 3, "made up")
    assert '\n{"bikeNum":"1"}\n' in capsys.readouterr().out
