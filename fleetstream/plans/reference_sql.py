"""Reference SQL (DuckDB dialect) that states independently what some queries return.

Each statement reads the tables as views named raw_reports, stage_messages
and index_documents, and lives in `sql/<query name>.sql` beside this module.
Statements over raw reports continue the shared `sql/raw_checked.sql`, which
parses and classifies every report with DuckDB's own JSON functions;
statements over the stage topic continue `sql/stage_checked.sql`. The
test suite runs them with DuckDB and compares the results with Spark's.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def over_raw(name: str) -> str:
    """A statement over classified raw reports: the shared WITH clause, then the query."""
    return load("raw_checked") + load(name)


def over_stage(name: str) -> str:
    """A statement over decoded stage records: the shared WITH clause, then the query."""
    return load("stage_checked") + load(name)


def reference_sql() -> dict[str, str]:
    return {
        "topic_replay": load("topic_replay"),
        "raw_stream_scan": load("raw_stream_scan"),
        "index_name": load("index_name"),
        "daily_index_sizes": load("daily_index_sizes"),
        "index_tile_counts": load("index_tile_counts"),
        "index_duplicates": load("index_duplicates"),
        "index_current_positions": load("index_current_positions"),
        "repeated_reports": load("repeated_reports"),
        "stage_repeats": load("stage_repeats"),
        "record_validate": over_raw("record_validate"),
        "coordinates_split": over_raw("coordinates_split"),
        "geo_point": over_raw("geo_point"),
        "position_time_parse": over_raw("position_time_parse"),
        "update_time_parse": over_raw("update_time_parse"),
        "map_tile": over_raw("map_tile"),
        "tile_counts": over_raw("tile_counts"),
        "tile_density_history": over_raw("tile_density_history"),
        "fleet_tile_counts": over_raw("fleet_tile_counts"),
        "tile_pyramid": over_raw("tile_pyramid"),
        "tile_counts_time_range": over_raw("tile_counts_time_range"),
        "reports_per_bike": over_raw("reports_per_bike"),
        "busiest_bikes": over_raw("busiest_bikes"),
        "active_bikes_per_day": over_raw("active_bikes_per_day"),
        "docked_share_by_day": over_raw("docked_share_by_day"),
        "hourly_report_volume": over_raw("hourly_report_volume"),
        "reject_reasons": over_raw("reject_reasons"),
        "stale_position_reports": over_raw("stale_position_reports"),
        "out_of_area_reports": over_raw("out_of_area_reports"),
        "late_reports": over_raw("late_reports"),
        "document_quarantine": over_raw("document_quarantine"),
        "typed_quarantine": over_raw("typed_quarantine"),
        "flow_metrics": over_raw("flow_metrics"),
        "bike_sessions": over_raw("bike_sessions"),
        "station_dwell": over_raw("station_dwell"),
        "tile_flows": over_raw("tile_flows"),
        "index_dedup_rewrite": load("index_dedup_rewrite"),
        "device_name_variants": over_raw("device_name_variants"),
        "low_battery_bikes": over_raw("low_battery_bikes"),
        "stage_foreign_records": over_stage("stage_foreign_records"),
        "daily_index_sink": over_stage("daily_index_sink"),
        "silence_alerts": over_raw("silence_alerts"),
        "bike_trips": over_raw("bike_trips"),
    }
