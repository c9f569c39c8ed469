-- Every decodable result frame as a base64 document, flag from the trailing marker.
WITH r AS (SELECT topic, "partition", "offset", key::VARCHAR AS camera, value,
                  coalesce(suffix(value::VARCHAR, '|violation'), false) AS is_violation FROM result_messages),
s AS (SELECT *, CASE WHEN is_violation THEN unhex(substr(hex(value), 1, (octet_length(value) - 10) * 2))
                     ELSE value END AS image FROM r)
SELECT camera, "partition", "offset", topic || ':' || "partition" || ':' || "offset" AS frame_id, is_violation,
       to_base64(image) AS frame
FROM s WHERE coalesce(regexp_matches(image::VARCHAR, '^P6\\x0A[0-9]+ [0-9]+\\x0A255\\x0A') AND TRY_CAST(regexp_extract(image::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) > 0 AND TRY_CAST(regexp_extract(image::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) > 0 AND octet_length(image) - (9 + length(regexp_extract(image::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1)) + length(regexp_extract(image::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2))) >= TRY_CAST(regexp_extract(image::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) * TRY_CAST(regexp_extract(image::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) * 3, false)
