-- Every raw report parsed and classified for both paths (the shared start of the raw-report
-- reference SQL). Later statements append to this WITH clause.
WITH src AS (
  SELECT "partition", "offset", "timestamp", value,
         -- Invalid UTF-8 is replaced, so every body decodes; only address text can differ from Spark's.
         coalesce(try(decode(value)), decode(value, 'replace')) AS t
  FROM raw_reports
), shaped AS (
  SELECT *,
    CASE WHEN value IS NULL OR NOT coalesce(json_valid(t), false) THEN true
         ELSE json_type(t) <> 'OBJECT' OR regexp_matches(t, '[:,\[]\s*-?(NaN|Infinity)') END AS bad_json
  FROM src
), fields AS (
  SELECT *,
    CASE WHEN NOT bad_json THEN json_keys(t) END AS keys,
    -- Last occurrence of a repeated scalar key, as raw JSON text.
    CASE WHEN NOT bad_json THEN regexp_extract(t, '.*"bike_in_station"\s*:\s*("(?:[^"\\]|\\.)*"|[^,}\s]+)', 1) END AS bis_raw,
    CASE WHEN NOT bad_json THEN regexp_extract(t, '.*"porcBattery"\s*:\s*("(?:[^"\\]|\\.)*"|[^,}\s]+)', 1) END AS bat_raw,
    CASE WHEN NOT bad_json THEN json_extract(t, '$.geometry') END AS geom
  FROM shaped
), typed_check AS (
  SELECT *,
    CASE WHEN bad_json THEN true ELSE
      (bis_raw <> '' AND bis_raw <> 'null' AND try_cast(bis_raw AS DOUBLE) IS NULL)
      OR (bat_raw <> '' AND bat_raw <> 'null' AND try_cast(bat_raw AS DOUBLE) IS NULL)
      OR coalesce(json_type(geom) NOT IN ('OBJECT', 'NULL'), false)
      OR coalesce(json_type(geom, '$.coordinates') NOT IN ('ARRAY', 'NULL'), false)
      OR coalesce(json_type(geom, '$.coordinates') = 'ARRAY'
          AND len(list_filter(CAST(json_extract(geom, '$.coordinates[*]') AS VARCHAR[]), lambda e: e <> 'null' AND try_cast(e AS DOUBLE) IS NULL)) > 0, false)
    END AS malformed
  FROM fields
), extracted AS (
  SELECT "partition", "offset", "timestamp", value, malformed,
    CASE WHEN NOT malformed THEN try_cast(trunc(try_cast(nullif(bis_raw, 'null') AS DOUBLE)) AS INTEGER) END AS bikeInStation,
    CASE WHEN NOT malformed THEN json_extract_string(t, '$.DeviceName') END AS bikeNum,
    CASE WHEN NOT malformed THEN try_cast(trunc(try_cast(nullif(bat_raw, 'null') AS DOUBLE)) AS INTEGER) END AS battery,
    CASE WHEN NOT malformed THEN try_cast(json_extract_string(geom, '$.coordinates[0]') AS DOUBLE) END AS coordX,
    CASE WHEN NOT malformed THEN try_cast(json_extract_string(geom, '$.coordinates[1]') AS DOUBLE) END AS coordY,
    CASE WHEN NOT malformed THEN json_extract_string(t, '$.Address') END AS address,
    CASE WHEN NOT malformed THEN json_extract_string(t, '$.datePosition') END AS datePositionText,
    CASE WHEN NOT malformed THEN json_extract_string(t, '$.lastUpdate') END AS lastUpdateText,
    CASE WHEN NOT malformed THEN
      NOT (list_contains(keys, 'bike_in_station') AND list_contains(keys, 'DeviceName') AND list_contains(keys, 'porcBattery')
           AND list_contains(keys, 'Address') AND list_contains(keys, 'datePosition') AND list_contains(keys, 'lastUpdate'))
    END AS key_missing
  FROM typed_check
), checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(datePositionText, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(datePositionText, '%Y-%m-%dT%H:%M:%S') END AS position_time,
    CASE WHEN regexp_full_match(lastUpdateText, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}')
         THEN try_strptime(lastUpdateText, '%Y-%m-%dT%H:%M:%S.%f') END AS update_time
  FROM extracted
), coded AS (
  SELECT *,
    CASE WHEN malformed THEN 'malformed'
         WHEN key_missing OR bikeInStation IS NULL OR battery IS NULL OR address IS NULL THEN 'missing_field'
         WHEN coordX IS NULL OR coordY IS NULL THEN 'bad_coordinates' END AS document_error,
    CASE WHEN malformed THEN 'malformed'
         WHEN key_missing OR bikeInStation IS NULL OR battery IS NULL THEN 'missing_field'
         WHEN coordX IS NULL OR coordY IS NULL THEN 'bad_coordinates'
         WHEN position_time IS NULL OR update_time IS NULL THEN 'bad_timestamp' END AS typed_error
  FROM checked
), typed AS (
  SELECT "partition", "offset", "timestamp", bikeInStation, bikeNum, battery, coordX, coordY,
         position_time AS datePosition, update_time AS lastUpdate
  FROM coded
  WHERE typed_error IS NULL
), current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bikeNum
                                 ORDER BY datePosition DESC, lastUpdate DESC, "offset" DESC, "partition" DESC) AS rn
    FROM typed WHERE bikeNum IS NOT NULL) WHERE rn = 1
)
