-- Files of one split whose objects also appear in another split.
WITH f AS (SELECT path, split_part(path, '/', 1) AS split,
                  array_to_string(list_filter(list_transform(string_split(content, chr(10)),
                      lambda l: trim(regexp_replace(l, '\r$', ''), ' ')), lambda l: l <> ''), chr(10)) AS nf
           FROM annotation_files),
g AS (SELECT * FROM f WHERE nf <> '')
SELECT a.split, b.split AS other, count(DISTINCT a.path) AS leaked
FROM g a JOIN g b ON a.nf = b.nf AND a.split <> b.split GROUP BY ALL
