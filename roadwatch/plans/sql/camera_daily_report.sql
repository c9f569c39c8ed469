-- Messages, undecodable payloads, scored and flagged frames per camera and UTC day.
WITH m AS (SELECT topic, "partition", "offset", key::VARCHAR AS camera,
                  CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, coalesce((regexp_matches(value::VARCHAR, '^P6\\x0A[0-9]+ [0-9]+\\x0A255\\x0A')
      AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) > 0
      AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) > 0
      AND octet_length(value) - (9 + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1))
                                   + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2)))
          >= TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT)
           * TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) * 3), false) AS ok FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_messages)),
d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections),
j AS (SELECT m.*, d.topic IS NOT NULL AS scored, d.class_id, coalesce(list_contains(d.class_id, 3) OR NOT list_contains(d.class_id, 7) OR NOT list_contains(d.class_id, 8), false) AS gate
      FROM m LEFT JOIN d USING (topic, "partition", "offset"))
SELECT camera, day, count(*) AS messages, count(*) FILTER (WHERE NOT ok) AS invalid,
       count(*) FILTER (WHERE scored) AS scored,
       count(*) FILTER (WHERE scored AND coalesce(len(list_filter(class_id, lambda x: x = 6 OR (gate AND x = 0))), 0) > 0) AS flagged
FROM j GROUP BY camera, day
