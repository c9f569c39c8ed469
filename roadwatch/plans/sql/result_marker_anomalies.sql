-- Result messages whose marker is ambiguous: inside the bytes, inside and at the end, or ending a cut frame.
WITH r AS (SELECT "partition", "offset", key, value, value::VARCHAR AS t FROM result_messages WHERE value IS NOT NULL),
m AS (SELECT *, suffix(t, '|violation') AS ends,
             (length(t) - length(replace(t, '|violation', ''))) // 10 AS n FROM r),
k AS (SELECT "partition", "offset", key::VARCHAR AS key,
             CASE WHEN n > CASE WHEN ends THEN 1 ELSE 0 END AND NOT ends THEN 'inner_only'
                  WHEN n > 1 AND ends THEN 'inner_and_end'
                  WHEN ends AND n = 1 AND NOT coalesce(regexp_matches(value::VARCHAR, '^P6\\x0A[0-9]+ [0-9]+\\x0A255\\x0A') AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) > 0 AND TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) > 0 AND octet_length(value) - 10 - (9 + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1)) + length(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2))) >= TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) * TRY_CAST(regexp_extract(value::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) * 3, false) THEN 'cut_flagged' END AS kind
      FROM m)
SELECT "partition", "offset", key, kind FROM k WHERE kind IS NOT NULL
