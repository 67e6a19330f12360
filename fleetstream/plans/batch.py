"""Batch queries over the topic and index tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.functions import encode, geo, text
from fleetstream.operators import clusters, demand, duplicates, index, positions, reports, sites, stage, stats, tiles, tracks, trips
from fleetstream.sources import read_topic, table_path
from fleetstream.streaming.sinks import print_preview

RAW = "raw_reports"
STAGE = "stage_messages"
INDEX = "index_documents"

# Service area used when none is given: the city box of the fleet.
SERVICE_AREA = {"lon_min": -3.9, "lon_max": -3.5, "lat_min": 40.3, "lat_max": 40.6}
DEFAULT_WEEK = "2026-01-26 00:00:00"
# Moments and ranges on the reports' own clock used when none is given.
DEFAULT_AS_OF = "2026-01-19 00:00:00"
DEFAULT_RANGE = ("2026-01-12 00:00:00", "2026-01-19 00:00:00")


def raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw topic table as envelope records."""
    return read_topic(spark, table_path(folder, RAW))


def stage_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The stage topic table as envelope records."""
    return read_topic(spark, table_path(folder, STAGE))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily index documents."""
    return spark.read.parquet(table_path(folder, INDEX))


def checked(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record, parsed once and classified for both paths."""
    return reports.check_reports(raw(spark, folder))


def typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed-valid raw records as typed records."""
    return reports.typed_records(checked(spark, folder))


def current(spark: SparkSession, folder: str) -> DataFrame:
    """Each bike's current position."""
    return positions.current_positions(typed(spark, folder))


# Scans and decoding


def topic_replay(spark: SparkSession, folder: str, topic: str = RAW) -> DataFrame:
    """Every retained record of a topic, unchanged, as one bounded batch."""
    return read_topic(spark, table_path(folder, topic))


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw body decoded from UTF-8, invalid sequences replaced, with a validity flag."""
    return reports.decoded_messages(raw(spark, folder))


def stage_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each stage record decoded into document fields, or tagged as a parse failure."""
    scanned = stage.scan_stage(stage_topic(spark, folder))
    return scanned.select("partition", "offset", *stage.STAGE_DOC_COLUMNS, "parse_failure", "message")


def stage_foreign_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stage records that are not stage documents, such as another producer's binary records."""
    return stage.foreign_records(stage.scan_stage(stage_topic(spark, folder)))


def index_name(spark: SparkSession, folder: str, prefix: str = "fleet-data-") -> DataFrame:
    """The daily index name of each stage record, from its UTC broker day."""
    return stage_topic(spark, folder).select(
        "partition", "offset", encode.index_name(F.col("timestamp"), prefix).alias("index_name")
    )


# Parsing, validation and reshaping


def json_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The seven read fields of each raw report, and whether it is malformed."""
    return reports.parsed_reports(checked(spark, folder))


def field_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Renamed fields with truncated integers, for reports that are JSON objects."""
    return reports.extracted_fields(checked(spark, folder))


def field_prune(spark: SparkSession, folder: str) -> DataFrame:
    """Report bodies without the four unused feed fields."""
    return reports.pruned_bodies(checked(spark, folder))


def record_validate(spark: SparkSession, folder: str) -> DataFrame:
    """The error code of each raw report on the document and typed paths."""
    return reports.validation_codes(checked(spark, folder))


def coordinates_split(spark: SparkSession, folder: str) -> DataFrame:
    """Longitude and latitude from the first two coordinates of each report."""
    return reports.extracted_fields(checked(spark, folder)).select("partition", "offset", "coordX", "coordY")


def geo_point(spark: SparkSession, folder: str) -> DataFrame:
    """The geo point {lat, lon} of each report."""
    fields = reports.extracted_fields(checked(spark, folder))
    return fields.select("partition", "offset", geo.geo_point(F.col("coordX"), F.col("coordY")).alias("location"))


def address_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's address with commas replaced by spaces."""
    fields = reports.extracted_fields(checked(spark, folder))
    return fields.select("partition", "offset", text.clean_address(F.col("address")).alias("address_clean"))


def position_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's position time parsed strictly, or null."""
    rows = checked(spark, folder).filter(~F.col("malformed"))
    return rows.select("partition", "offset", F.col("position_time"))


def update_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's update time parsed strictly with six fraction digits, or null."""
    rows = checked(spark, folder).filter(~F.col("malformed"))
    return rows.select("partition", "offset", F.col("update_time"))


def stage_document(spark: SparkSession, folder: str) -> DataFrame:
    """Document-valid reports reshaped into stage documents (the shipped job's transform)."""
    return reports.stage_documents(checked(spark, folder))


def typed_record(spark: SparkSession, folder: str) -> DataFrame:
    """Typed-valid reports as flat typed records with parsed times."""
    return typed(spark, folder)


def stage_json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Stage documents rendered as the published compact JSON."""
    return reports.stage_json_documents(checked(spark, folder))


def typed_record_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records as keyed messages: device name key, lossless JSON value."""
    return reports.typed_messages(checked(spark, folder))


def batch_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Print the first n stage documents by (partition, offset), as published JSON, and return them."""
    docs = reports.stage_json_documents(checked(spark, folder))
    print_preview(docs, n, "stage documents")
    return docs.orderBy("partition", "offset").limit(n)


def document_quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records the document path rejects, with code and original body."""
    return reports.quarantine(checked(spark, folder), "document")


def typed_quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records the typed path rejects, with code and original body."""
    return reports.quarantine(checked(spark, folder), "typed")


def flow_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Received, accepted and rejected-by-code counts per path (batch form)."""
    return stats.flow_counts(checked(spark, folder))


# Map data


def current_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each bike's latest valid report by position time; late arrivals never replace it."""
    return current(spark, folder)


def positions_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each bike's latest report with a position time no later than `as_of`."""
    return positions.positions_as_of(typed(spark, folder), as_of)


def map_tile(spark: SparkSession, folder: str, zoom: int = 14) -> DataFrame:
    """The web map tile of each typed record's point at one zoom."""
    return tiles.map_tiles(typed(spark, folder), zoom)


def tile_counts(spark: SparkSession, folder: str, source: str = "history", zoom: int = 14) -> DataFrame:
    """Points per tile over the report history or over the current fleet."""
    points = typed(spark, folder) if source == "history" else current(spark, folder)
    return tiles.tile_counts(points, zoom)


def fleet_tile_counts(spark: SparkSession, folder: str, zoom: int = 14) -> DataFrame:
    """Current bikes, docked bikes and mean battery per tile."""
    return tiles.fleet_tile_counts(current(spark, folder), zoom)


def tile_density_history(spark: SparkSession, folder: str, zoom: int = 14) -> DataFrame:
    """Reports and distinct bikes per tile over the whole history."""
    return tiles.tile_density(typed(spark, folder), zoom)


def tile_distinct_bikes_approx(spark: SparkSession, folder: str, zoom: int = 14) -> DataFrame:
    """Reports per tile and an estimate of distinct bikes (HyperLogLog++)."""
    return tiles.tile_density_approx(typed(spark, folder), zoom)


def tile_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Current bikes per tile at every zoom from 0 to 20."""
    return tiles.tile_pyramid(current(spark, folder))


def tile_counts_time_range(
    spark: SparkSession, folder: str, t0: str = DEFAULT_RANGE[0], t1: str = DEFAULT_RANGE[1], zoom: int = 14
) -> DataFrame:
    """Reports and distinct bikes per tile within a position-time range."""
    return tiles.tile_counts_between(typed(spark, folder), t0, t1, zoom)


def index_tile_counts(
    spark: SparkSession, folder: str, zoom: int = 14, first_index: str | None = None, last_index: str | None = None
) -> DataFrame:
    """Stored documents and distinct bikes per tile, over a range of daily indices."""
    return tiles.index_tile_counts(documents(spark, folder), zoom, first_index, last_index)


def index_current_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each bike's latest stored document, judged by its report times."""
    return index.index_current_positions(documents(spark, folder))


def low_battery_bikes(spark: SparkSession, folder: str, threshold: int = 20, zoom: int = 14) -> DataFrame:
    """Current bikes with a battery below `threshold`, with their tile."""
    return tiles.low_battery_bikes(current(spark, folder), threshold, zoom)


def tile_flows(spark: SparkSession, folder: str, zoom: int = 14) -> DataFrame:
    """Moves between tiles over consecutive reports, per day, as origin-destination counts."""
    return tiles.tile_flows(typed(spark, folder), zoom)


def hotspot_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """k spatial clusters of the current fleet."""
    return clusters.hotspot_clusters(current(spark, folder), k)


# Statistics


def daily_index_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, parse failures, distinct bikes and ingestion span of each daily index."""
    return index.index_sizes(documents(spark, folder))


def reports_per_bike(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reports, docked reports, position-time span and battery range per bike."""
    return stats.reports_per_bike(typed(spark, folder))


def busiest_bikes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k bikes with the most valid reports."""
    return stats.busiest_bikes(typed(spark, folder), k)


def active_bikes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bikes and reports per UTC ingestion day."""
    return stats.active_bikes_per_day(typed(spark, folder))


def active_bikes_per_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct bikes (HyperLogLog++) and exact reports per UTC day."""
    return stats.active_bikes_per_day_approx(typed(spark, folder))


def position_age_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, estimated 50th, 90th and 99th percentiles of fix age."""
    return stats.position_age_quantiles(typed(spark, folder))


def docked_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of valid reports per UTC day sent by docked bikes."""
    return stats.docked_share_by_day(typed(spark, folder))


def hourly_report_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per UTC hour, with null bodies and what each path accepts."""
    return stats.hourly_volume(checked(spark, folder))


def stuck_reporters(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Device-hours with more than `limit` records, and their distinct bodies."""
    return stats.stuck_reporters(checked(spark, folder), limit)


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected reports per UTC day, path and code, with their share of the day."""
    return stats.reject_reasons(checked(spark, folder))


# Repeats, lateness and anomalies


def repeated_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bodies found at two or more offsets, byte for byte."""
    return duplicates.repeated_bodies(raw(spark, folder))


def stage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated stage bodies and extra copies per daily index of the first copy."""
    return duplicates.stage_repeats(stage_topic(spark, folder))


def report_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One typed record per repeated payload: the first to arrive."""
    return positions.deduplicate_reports(typed(spark, folder))


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports that arrive after a newer report of the same bike."""
    return positions.late_reports(typed(spark, folder))


def stale_position_reports(spark: SparkSession, folder: str, limit_seconds: int = 600) -> DataFrame:
    """Reports whose fix is more than `limit_seconds` older than the report."""
    return positions.stale_reports(typed(spark, folder), limit_seconds)


def index_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents stored more than once under different ids."""
    return duplicates.index_duplicates(documents(spark, folder))


def out_of_area_reports(spark: SparkSession, folder: str, area: dict | None = None) -> DataFrame:
    """Valid reports outside the service area, flagging swapped coordinates."""
    return positions.out_of_area(typed(spark, folder), **(area or SERVICE_AREA))


def device_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Device names that differ only by spaces, leading zeros or a bare number."""
    return duplicates.device_name_variants(reports.extracted_fields(checked(spark, folder)))


def bike_sessions(spark: SparkSession, folder: str, gap_seconds: int = 900) -> DataFrame:
    """Activity sessions per bike, split by silent gaps longer than `gap_seconds`."""
    return positions.bike_sessions(typed(spark, folder), gap_seconds)


def station_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Spans each bike spent docked, with their start, end, report count and point."""
    return positions.station_dwell(typed(spark, folder))


def daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Metres each bike covered per report-clock day."""
    return positions.daily_distance(typed(spark, folder))


def bike_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips from one docking to the next, with start, end and distance."""
    return trips.bike_trips(typed(spark, folder))


def clean_tracks(spark: SparkSession, folder: str, slack_meters: float = 1000, max_speed: float = 15) -> DataFrame:
    """Each bike's reports without position errors, with the metres between them."""
    return tracks.clean_tracks(report_dedup(spark, folder), slack_meters, max_speed)


def dock_sites(spark: SparkSession, folder: str, zoom: int = 18, min_bikes: int = 2) -> DataFrame:
    """Docking stations, found from where bikes report being docked."""
    return sites.dock_sites(typed(spark, folder), zoom, min_bikes)


def hourly_fleet_map(spark: SparkSession, folder: str, zoom: int = 14, max_age_seconds: int = 86_400) -> DataFrame:
    """Bikes in each map tile at every full hour, for the map's time slider."""
    return demand.hourly_fleet(typed(spark, folder), zoom, max_age_seconds)


def trip_demand_forecast(spark: SparkSession, folder: str, week_start: str = DEFAULT_WEEK, zoom: int = 14) -> DataFrame:
    """Trips expected to start in each map tile and hour of a week, beside those that did."""
    return demand.trip_demand(bike_trips(spark, folder), week_start, zoom)


def feed_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that the raw feed really sends, with their JSON types and first and last use."""
    return reports.field_profile(raw(spark, folder))
