-- The clean frame table: identity, camera, capture time, size, validity and payload.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_messages)
SELECT "partition" * 1099511627776 + "offset" AS frame_id, "partition", "offset", key::VARCHAR AS camera,
       "offset" AS seq, timestamp AS ts,
       CASE WHEN coalesce((regexp_matches(value::VARCHAR, '^P6\\x0A[0-9]+ [0-9]+\\x0A255\\x0A') AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) > 0 AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) > 0) AND (octet_length(value) - (9 + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1)) + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2))) >= TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) * TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) * 3), false) THEN CAST(TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) AS INTEGER) END AS width,
       CASE WHEN coalesce((regexp_matches(value::VARCHAR, '^P6\\x0A[0-9]+ [0-9]+\\x0A255\\x0A') AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) > 0 AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) > 0) AND (octet_length(value) - (9 + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1)) + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2))) >= TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) * TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) * 3), false) THEN CAST(TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) AS INTEGER) END AS height,
       coalesce((regexp_matches(value::VARCHAR, '^P6\\x0A[0-9]+ [0-9]+\\x0A255\\x0A') AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) > 0 AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) > 0) AND (octet_length(value) - (9 + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1)) + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2))) >= TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) * TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) * 3), false) AS is_valid, value AS image
FROM m
