-- Stored evidence documents: line breaks, standard base64, and whether the bytes are a frame.
WITH d AS (SELECT doc_id, frame, replace(replace(frame, chr(13), ''), chr(10), '') AS t FROM evidence_docs),
x AS (SELECT doc_id, frame,
             regexp_full_match(t, '[A-Za-z0-9+/]*={0,2}') AND length(t) % 4 = 0 AS well_formed, t FROM d),
y AS (SELECT doc_id, frame, well_formed, CASE WHEN well_formed THEN from_base64(t) END AS b FROM x),
z AS (SELECT doc_id, frame, b, coalesce(well_formed AND coalesce(regexp_matches(b::VARCHAR, '^P6\\x0A[0-9]+ [0-9]+\\x0A255\\x0A') AND TRY_CAST(regexp_extract(b::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) > 0 AND TRY_CAST(regexp_extract(b::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) > 0 AND octet_length(b) - (9 + length(regexp_extract(b::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1)) + length(regexp_extract(b::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2))) >= TRY_CAST(regexp_extract(b::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) * TRY_CAST(regexp_extract(b::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) * 3, false), false) AS ok FROM y)
SELECT doc_id, regexp_matches(frame, '[\r\n]') AS has_breaks, ok AS decodes,
       CASE WHEN ok THEN CAST(TRY_CAST(regexp_extract(b::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 1) AS BIGINT) AS INTEGER) END AS width,
       CASE WHEN ok THEN CAST(TRY_CAST(regexp_extract(b::VARCHAR, '^P6\\x0A([0-9]+) ([0-9]+)\\x0A255\\x0A', 2) AS BIGINT) AS INTEGER) END AS height
FROM z
