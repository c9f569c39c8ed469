-- Objects and images per (split, class), per split and in total.
WITH f AS (SELECT path, split_part(path, '/', 1) AS split,
                  regexp_replace(regexp_extract(path, '[^/]*$'), '\.txt$', '') AS image,
                  string_split(content, chr(10)) AS raw FROM annotation_files),
l AS (SELECT split, image, path, CAST(generate_subscripts(raw, 1) AS INTEGER) AS line_no,
             trim(regexp_replace(unnest(raw), '\r$', ''), ' ') AS line FROM f),
t AS (SELECT *, string_split(line, ' ') AS tok FROM l WHERE line <> ''),
p AS (SELECT *, len(tok) AS n,
             regexp_full_match(tok[1], '[+-]?[0-9]+')
             AND coalesce(list_aggregate(list_transform(tok[2:], lambda x: regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')), 'bool_and'), true) AS numbers_ok
      FROM t),
q AS (SELECT *, CASE WHEN NOT numbers_ok THEN 'number'
                     WHEN NOT (n = 5 OR (n >= 7 AND n % 2 = 1)) THEN 'tokens' END AS reason FROM p),
o AS (SELECT split, image, path, line_no, TRY_CAST(tok[1] AS INTEGER) AS class_id,
             CASE WHEN n = 5 THEN 'box' ELSE 'polygon' END AS kind,
             list_transform(tok[2:], lambda x: CAST(x AS DOUBLE)) AS coords FROM q WHERE reason IS NULL)
SELECT 0 AS level, split, o.class_id, n.class_name, count(*) AS objects, count(DISTINCT image) AS images
FROM o LEFT JOIN class_names n USING (class_id) GROUP BY ALL
UNION ALL
SELECT 1, split, NULL, NULL, count(*), count(DISTINCT image) FROM o GROUP BY split
UNION ALL
SELECT 2, NULL, NULL, NULL, count(*), count(DISTINCT (split, image)) FROM o HAVING count(*) > 0
