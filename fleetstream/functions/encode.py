"""JSON rendering of stage documents and typed records, and index names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.functions.times import utc_day

# Null fields are written as null, never left out.
STAGE_JSON_OPTIONS = {"ignoreNullFields": "false"}
# Typed records keep microseconds: both times always carry six fraction digits.
TYPED_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def stage_json(df_cols=None) -> Column:
    """Compact JSON of the eight stage fields, in their published order."""
    cols = df_cols or [F.col(c) for c in schemas.STAGE_FIELDS]
    return F.to_json(F.struct(*cols), STAGE_JSON_OPTIONS)


def typed_json() -> Column:
    """Compact JSON of the eight typed fields with microsecond times."""
    return F.to_json(F.struct(*[F.col(c) for c in schemas.TYPED_FIELDS]), TYPED_JSON_OPTIONS)


def decode_typed_json(value: Column) -> Column:
    """Read a typed record back from its JSON text (the inverse of typed_json)."""
    return F.from_json(value, schemas.TYPED_RECORD, TYPED_JSON_OPTIONS)


def index_name(ts: Column, prefix: str = schemas.DEFAULT_INDEX_PREFIX) -> Column:
    """`prefix` plus the UTC day of a broker timestamp as yyyy.MM.dd."""
    return index_name_for_day(utc_day(ts), prefix)


def index_name_for_day(day: Column, prefix: str = schemas.DEFAULT_INDEX_PREFIX) -> Column:
    """`prefix` plus a DATE written yyyy.MM.dd."""
    return F.concat(F.lit(prefix), F.date_format(day, "yyyy.MM.dd"))
