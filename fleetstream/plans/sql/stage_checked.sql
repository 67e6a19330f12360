-- Every stage record decoded, with whether its body is one JSON object (the shared start of the
-- stage-topic reference SQL). Later statements append to this WITH clause.
WITH stage_src AS (
  SELECT *, coalesce(try(decode(value)), decode(value, 'replace')) AS t, try(decode(value)) IS NOT NULL AS utf8_ok
  FROM stage_messages
), stage_docs AS (
  SELECT *,
    CASE WHEN value IS NULL OR NOT coalesce(json_valid(t), false) THEN true
         ELSE json_type(t) <> 'OBJECT' OR regexp_matches(t, '[:,\[]\s*-?(NaN|Infinity)') END AS parse_failure
  FROM stage_src
)
