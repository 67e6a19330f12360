"""The raw-report path: parse, extract, validate and reshape.

`check_reports` is the one place a raw body is parsed. It returns every
envelope column plus the parsed fields and an error code for each of the
two output paths, so stage documents, typed records, quarantines and all
statistics derive from one `from_json` per record and stay shuffle-free.

The parse is wrapped in `explode(array(...))`. The generator is a plan
boundary: filters on the parsed fields are evaluated after it instead of
being pushed below it with a copy of `from_json` each, and the parsed
schema is kept whole, so a wrongly typed field is always noticed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.functions import encode, geo, text, times
from fleetstream.operators.sequence import materialize

# JSON reader options: a record that breaks strict JSON is corrupt, not coerced.
RAW_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": schemas.CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}

# Top-level keys a report must carry under their exact-case names.
REQUIRED_KEYS = ["bike_in_station", "DeviceName", "porcBattery", "Address", "datePosition", "lastUpdate"]
# Of those, the text fields, where a JSON null is allowed on some path and so
# must be told apart from an absent key.
_NULLABLE_TEXT_KEYS = ["DeviceName", "Address", "datePosition", "lastUpdate"]

PARSED_FIELDS = [
    "bike_in_station",
    "DeviceName",
    "porcBattery",
    "coordinates",
    "Address",
    "datePosition",
    "lastUpdate",
]
EXTRACTED_FIELDS = [
    "bikeInStation",
    "bikeNum",
    "battery",
    "coordX",
    "coordY",
    "address",
    "datePosition",
    "lastUpdate",
]


def parse_json_once(df: DataFrame, text_col: str, schema, options, alias: str = "r") -> DataFrame:
    """Add the struct `alias` = from_json(text_col) behind a generator boundary."""
    parsed = F.from_json(F.col(text_col), schema, options)
    return df.select("*", F.explode(F.array(parsed)).alias(alias))


def is_one_object(text: Column) -> Column:
    """True when nothing but white space follows the object that a text begins with.

    Spark's JSON reader stops after the first value, so text after a complete object would
    otherwise go unnoticed. As the one element of an array, such a text is invalid or makes the array
    longer, unless it begins with a closing bracket; then it is invalid as an object's member.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    member = F.json_object_keys(F.concat(F.lit('{"":'), text, F.lit("}"))).isNotNull()
    closed = F.endswith(F.rtrim(text, F.lit(" \t\r\n")), F.lit("}"))
    return closed & F.coalesce(alone, F.lit(False)) & F.when(text.rlike(r"\}\s*\]"), member).otherwise(True)


def truncate_int(x: Column) -> Column:
    """Truncate a DOUBLE toward zero; null when outside the 32-bit range."""
    return x.try_cast("int")


def check_reports(envelope: DataFrame) -> DataFrame:
    """Parse and validate raw reports.

    Returns the envelope columns and, per record:
    `text` (the decoded body), `malformed`, the seven read fields, the
    extracted fields (`bikeInStation`, `bikeNum`, `battery`, `coordX`,
    `coordY`, `address`, `datePositionText`, `lastUpdateText`), the parsed
    times (`position_time`, `update_time`) and the two codes
    `document_error` and `typed_error` (null when valid).
    """
    decoded = envelope.withColumn("text", text.decode_utf8(F.col("value")))
    decoded = decoded.withColumn("one_object", is_one_object(F.col("text")))  # before the generator, so it runs once
    parsed = parse_json_once(decoded, "text", schemas.RAW_REPORT, RAW_JSON_OPTIONS)
    r = F.col("r")
    malformed = r.isNull() | r[schemas.CORRUPT].isNotNull() | ~F.col("one_object")

    def field(name: str) -> Column:
        return F.when(~malformed, r[name])

    # Read fields carry an `in_` prefix: column names resolve case-insensitively,
    # and `Address` would clash with the extracted `address`.
    out = parsed.select(
        *[F.col(c) for c in envelope.columns],
        F.col("text"),
        malformed.alias("malformed"),
        field("bike_in_station").alias("in_bike_in_station"),
        field("DeviceName").alias("in_DeviceName"),
        field("porcBattery").alias("in_porcBattery"),
        field("geometry")["coordinates"].alias("in_coordinates"),
        field("Address").alias("in_Address"),
        field("datePosition").alias("in_datePosition"),
        field("lastUpdate").alias("in_lastUpdate"),
    )
    # Absent and JSON-null keys both read as null; the key list is consulted
    # only for a record where one of the text fields is null.
    any_text_null = F.lit(False)
    for k in _NULLABLE_TEXT_KEYS:
        any_text_null = any_text_null | F.col(f"in_{k}").isNull()
    keys = F.when(~F.col("malformed") & any_text_null, F.json_object_keys(F.col("text")))

    def absent(k: str) -> Column:
        return F.col(f"in_{k}").isNull() & ~F.coalesce(F.array_contains(keys, F.lit(k)), F.lit(False))

    out = out.select(
        "*",
        truncate_int(F.col("in_bike_in_station")).alias("bikeInStation"),
        F.col("in_DeviceName").alias("bikeNum"),
        truncate_int(F.col("in_porcBattery")).alias("battery"),
        geo.coordinate(F.col("in_coordinates"), 0).alias("coordX"),
        geo.coordinate(F.col("in_coordinates"), 1).alias("coordY"),
        F.col("in_Address").alias("address"),
        F.col("in_datePosition").alias("datePositionText"),
        F.col("in_lastUpdate").alias("lastUpdateText"),
        times.parse_position_time(F.col("in_datePosition")).alias("position_time"),
        times.parse_update_time(F.col("in_lastUpdate")).alias("update_time"),
        absent("DeviceName").alias("_absent_device"),
        absent("Address").alias("_absent_address"),
        absent("datePosition").alias("_absent_position"),
        absent("lastUpdate").alias("_absent_update"),
    )
    missing_common = (
        F.col("bikeInStation").isNull()
        | F.col("battery").isNull()
        | F.col("_absent_device")
        | F.col("_absent_address")
        | F.col("_absent_position")
        | F.col("_absent_update")
    )
    bad_coordinates = F.col("coordX").isNull() | F.col("coordY").isNull()
    bad_timestamp = F.col("position_time").isNull() | F.col("update_time").isNull()
    document_error = (
        F.when(F.col("malformed"), F.lit(schemas.MALFORMED))
        .when(missing_common | F.col("in_Address").isNull(), F.lit(schemas.MISSING_FIELD))
        .when(bad_coordinates, F.lit(schemas.BAD_COORDINATES))
    )
    typed_error = (
        F.when(F.col("malformed"), F.lit(schemas.MALFORMED))
        .when(missing_common, F.lit(schemas.MISSING_FIELD))
        .when(bad_coordinates, F.lit(schemas.BAD_COORDINATES))
        .when(bad_timestamp, F.lit(schemas.BAD_TIMESTAMP))
    )
    return out.withColumn("document_error", document_error).withColumn("typed_error", typed_error).drop(
        "_absent_device", "_absent_address", "_absent_position", "_absent_update"
    )


def with_wider_times(checked: DataFrame) -> DataFrame:
    """Checked reports with both times read by a wider rule: no fraction of a second, or one of up to nine digits.

    Position times drop the fraction and update times keep six digits. `typed_error` is null where
    that mends a report whose times were its only fault.
    """
    part = lambda c, pattern, n: F.regexp_extract(c, pattern, n)
    wide = times.WIDE_TIME_PATTERN
    position = times.parse_position_time(part("in_datePosition", wide, 1))
    update = times.parse_update_time(F.concat(part("in_lastUpdate", wide, 1), F.lit("."), F.rpad(part("in_lastUpdate", wide, 2), 6, "0")))
    mended = (F.col("typed_error") == schemas.BAD_TIMESTAMP) & position.isNotNull() & update.isNotNull()
    return checked.withColumns({"position_time": position, "update_time": update, "typed_error": F.when(~mended, F.col("typed_error"))})


def decoded_messages(envelope: DataFrame) -> DataFrame:
    """partition, offset, text, utf8_valid for every record."""
    return envelope.select(
        "partition",
        "offset",
        text.decode_utf8(F.col("value")).alias("text"),
        text.is_utf8(F.col("value")).alias("utf8_valid"),
    )


def parsed_reports(checked: DataFrame) -> DataFrame:
    """The read schema's fields for every record, with the malformed flag."""
    return checked.select("partition", "offset", "malformed", *[F.col(f"in_{c}").alias(c) for c in PARSED_FIELDS])


def extracted_fields(checked: DataFrame) -> DataFrame:
    """Renamed fields with truncated integers, for records that are JSON objects."""
    return checked.filter(~F.col("malformed")).select(
        "partition",
        "offset",
        "bikeInStation",
        "bikeNum",
        "battery",
        "coordX",
        "coordY",
        "address",
        F.col("datePositionText").alias("datePosition"),
        F.col("lastUpdateText").alias("lastUpdate"),
    )


def validation_codes(checked: DataFrame) -> DataFrame:
    return checked.select("partition", "offset", "document_error", "typed_error")


def stage_columns(checked: DataFrame) -> list[Column]:
    """The eight stage-document columns, in order."""
    return [
        F.col("bikeNum"),
        F.col("battery"),
        geo.geo_point(F.col("coordX"), F.col("coordY")).alias("location"),
        F.col("coordX"),
        F.col("coordY"),
        text.clean_address(F.col("address")).alias("address"),
        F.col("datePositionText").alias("datePosition"),
        F.col("lastUpdateText").alias("lastUpdate"),
    ]


def stage_documents(checked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Document-valid records reshaped into stage documents.

    `keep` names envelope columns to carry along (default partition, offset).
    """
    keep = keep if keep is not None else ["partition", "offset"]
    return checked.filter(F.col("document_error").isNull()).select(*keep, *stage_columns(checked))


def typed_columns() -> list[Column]:
    return [
        F.col("bikeInStation"),
        F.col("bikeNum"),
        F.col("battery"),
        F.col("coordX"),
        F.col("coordY"),
        F.col("address"),
        F.col("position_time").alias("datePosition"),
        F.col("update_time").alias("lastUpdate"),
    ]


def typed_records(checked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed-valid records as flat typed records, carrying partition, offset, timestamp."""
    keep = keep if keep is not None else ["partition", "offset", "timestamp"]
    return checked.filter(F.col("typed_error").isNull()).select(*keep, *typed_columns())


def quarantine(checked: DataFrame, path: str) -> DataFrame:
    """Records rejected on one path ('document' or 'typed'), with code and original body."""
    err = F.col(f"{path}_error")
    return checked.filter(err.isNotNull()).select(
        "partition", "offset", "timestamp", err.alias("error"), "value"
    )


def fail_on_error(checked: DataFrame, path: str) -> DataFrame:
    """Make the query fail at the first record rejected on `path`.

    The check is a filter evaluated row by row in the same stage
    (`raise_error`), so a clean stream pays no extra pass.
    """
    err = F.col(f"{path}_error")
    message = F.concat(
        F.lit(f"record rejected on the {path} path ("),
        err,
        F.lit(") at partition "),
        F.col("partition").cast("string"),
        F.lit(", offset "),
        F.col("offset").cast("string"),
    )
    return checked.filter(F.when(err.isNotNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))


def stage_json_documents(checked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Document-valid records rendered as the published compact JSON text."""
    keep = keep if keep is not None else ["partition", "offset"]
    return stage_documents(checked, keep).select(*keep, encode.stage_json().alias("json"))


def typed_messages(checked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed-valid records as keyed messages: key = bikeNum bytes, value = JSON text."""
    keep = keep if keep is not None else ["partition", "offset"]
    return typed_records(checked, keep).select(
        *keep, text.encode_utf8(F.col("bikeNum")).alias("key"), encode.typed_json().alias("value")
    )


def field_profile(envelope: DataFrame) -> DataFrame:
    """Names and JSON types of the members that reports really have, with their share and time of use.

    Every record that is one JSON object counts, whatever its members. Names are compared exactly,
    with escapes resolved. A name that one object repeats counts once for each type.

    Members are read as variants, so nothing about them is assumed and no Python runs. A member that
    itself repeats a name inside needs `spark.sql.variant.allowDuplicateKeys`; otherwise its record
    is left out.
    """
    decoded = envelope.select("timestamp", text.decode_utf8(F.col("value")).alias("text")).where(is_one_object(F.col("text")))
    options = {k: v for k, v in RAW_JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    members = decoded.select("timestamp", F.map_entries(F.from_json("text", "map<string, variant>", options)).alias("members")).where("members is not null")
    kind = lambda v: F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    json_type = lambda v: (
        F.when(v.isNull() | (kind(v) == "VOID"), "null")
        .when(kind(v) == "OBJECT", "object").when(kind(v) == "ARRAY", "array").when(kind(v) == "STRING", "string").when(kind(v) == "BOOLEAN", "boolean")
        .otherwise("number")
    )
    used = F.array_distinct(F.transform("members", lambda m: F.struct(m["key"].alias("name"), json_type(m["value"]).alias("json_type"))))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit("").alias("json_type")))
    counted = members.select("timestamp", F.explode(F.concat(used, whole)).alias("m")).groupBy("m.name", "m.json_type").agg(
        F.count("*").alias("n_records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    counted = materialize(counted)
    objects = counted.where("name is null").select("n_records").first()
    share = F.col("n_records") / F.lit(objects[0] if objects else 1)
    return counted.where("name is not null").select("name", "json_type", "n_records", share.alias("share"), "first_seen", "last_seen")


def pruned_bodies(checked: DataFrame) -> DataFrame:
    """Bodies of JSON-object reports without the four unused feed fields.

    Spark's JSON readers either drop repeated keys or reorder members, so
    this one step uses a vectorized Pandas UDF around a small helper that
    keeps member order, repeats and number spelling.
    """
    from fleetstream.functions.prune import drop_top_level_members

    return checked.filter(~F.col("malformed")).select(
        "partition", "offset", drop_top_level_members(F.col("text")).alias("body")
    )
