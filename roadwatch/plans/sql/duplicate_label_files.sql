-- Groups of label files with the same objects.
WITH f AS (SELECT path, split_part(path, '/', 1) AS split,
                  array_to_string(list_filter(list_transform(string_split(content, chr(10)),
                      lambda l: trim(regexp_replace(l, '\r$', ''), ' ')), lambda l: l <> ''), chr(10)) AS nf
           FROM annotation_files),
g AS (SELECT * FROM f WHERE nf <> '')
SELECT min(path) AS first_path, list_sort(list(path)) AS paths, list_sort(list(DISTINCT split)) AS splits,
       count(DISTINCT split) > 1 AS cross_split
FROM g GROUP BY nf HAVING count(*) >= 2
