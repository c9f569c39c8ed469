-- Every args.yaml line with a colon as (run, key, value); the last line of a repeated key wins.
WITH f AS (SELECT DISTINCT run, path, content FROM run_files WHERE path LIKE '%args.yaml'),
l AS (SELECT run, unnest(string_split(content, chr(10))) AS raw, generate_subscripts(string_split(content, chr(10)), 1) AS n FROM f),
kv AS (SELECT run, n, trim(split_part(line, ':', 1)) AS key, trim(substr(line, strpos(line, ':') + 1)) AS value
       FROM (SELECT run, n, regexp_replace(raw, '\r$', '') AS line FROM l) WHERE strpos(line, ':') > 0),
s AS (SELECT run, key, value FROM (SELECT *, row_number() OVER (PARTITION BY run, key ORDER BY n DESC) AS rn FROM kv) WHERE rn = 1)
SELECT run, key, value FROM s
