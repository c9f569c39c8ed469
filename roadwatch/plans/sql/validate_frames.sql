-- Validity of each distinct message and the first problem of a bad payload.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_messages)
SELECT "partition", "offset", coalesce((regexp_matches(value::VARCHAR, '^P6\\x0A[0-9]+ [0-9]+\\x0A255\\x0A') AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) > 0 AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) > 0) AND (octet_length(value) - (9 + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1)) + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2))) >= TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) * TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) * 3), false) AS is_valid,
       CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty'
            WHEN NOT coalesce((regexp_matches(value::VARCHAR, '^P6\\x0A[0-9]+ [0-9]+\\x0A255\\x0A') AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) > 0 AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) > 0), false) THEN 'header' WHEN NOT coalesce((octet_length(value) - (9 + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1)) + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2))) >= TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) * TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) * 3), false) THEN 'short' END AS reason
FROM m
