-- Decodable frames without a detection row.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_messages)
SELECT "partition", "offset", key::VARCHAR AS camera, timestamp AS ts FROM m
WHERE coalesce((regexp_matches(value::VARCHAR, '^P6\\x0A[0-9]+ [0-9]+\\x0A255\\x0A')
      AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) > 0
      AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) > 0
      AND octet_length(value) - (9 + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1))
                                   + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2)))
          >= TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT)
           * TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) * 3), false)
  AND NOT EXISTS (SELECT 1 FROM frame_detections d WHERE d.topic = m.topic AND d."partition" = m."partition" AND d."offset" = m."offset")
