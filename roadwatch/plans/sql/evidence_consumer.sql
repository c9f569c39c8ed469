-- Every 10th flagged result message per key, counted before the decode check, kept when it decodes.
WITH f AS (SELECT topic, "partition", "offset", key::VARCHAR AS key,
                  unhex(substr(hex(value), 1, (octet_length(value) - 10) * 2)) AS image
           FROM result_messages WHERE coalesce(suffix(value::VARCHAR, '|violation'), false)),
n AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "partition", "offset") - 1 AS ordinal FROM f)
SELECT key, "partition", "offset", ordinal, topic || ':' || "partition" || ':' || "offset" AS frame_id,
       to_base64(image) AS frame
FROM n WHERE ordinal % 10 = 0 AND coalesce(regexp_matches(image::VARCHAR, '^P6\\x0A[0-9]+ [0-9]+\\x0A255\\x0A') AND TRY_CAST(regexp_extract(image::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) > 0 AND TRY_CAST(regexp_extract(image::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) > 0 AND octet_length(image) - (9 + length(regexp_extract(image::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1)) + length(regexp_extract(image::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2))) >= TRY_CAST(regexp_extract(image::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) * TRY_CAST(regexp_extract(image::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) * 3, false)
