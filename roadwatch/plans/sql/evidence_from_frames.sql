-- Per camera, every 10th frame flagged by the detection job (payload and arrays valid).
WITH m AS (SELECT topic, "partition", "offset", key::VARCHAR AS camera, coalesce((regexp_matches(value::VARCHAR, '^P6\\x0A[0-9]+ [0-9]+\\x0A255\\x0A')
      AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) > 0
      AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) > 0
      AND octet_length(value) - (9 + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1))
                                   + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2)))
          >= TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT)
           * TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) * 3), false) AS ok FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_messages)),
d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections),
j AS (SELECT m.camera, m."partition", m."offset",
             CASE WHEN m.ok AND d.class_id IS NOT NULL THEN d.class_id END AS cls
      FROM m JOIN d USING (topic, "partition", "offset")),
g AS (SELECT *, coalesce(list_contains(cls, 3) OR NOT list_contains(cls, 7) OR NOT list_contains(cls, 8), false) AS gate FROM j),
v AS (SELECT camera, "partition", "offset" FROM g
      WHERE coalesce(len(list_filter(cls, lambda x: x = 6 OR (gate AND x = 0))), 0) > 0),
n AS (SELECT *, row_number() OVER (PARTITION BY camera ORDER BY "partition", "offset") - 1 AS ordinal FROM v)
SELECT camera, "partition", "offset", ordinal FROM n WHERE ordinal % 10 = 0
