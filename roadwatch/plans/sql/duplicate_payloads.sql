-- Producer retries: same key and payload at two or more positions.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_messages WHERE octet_length(value) > 0)
SELECT key::VARCHAR AS camera, min("partition") AS "partition", min("offset") AS first_offset,
       list_sort(list("offset")) AS offsets, count(*) AS copies
FROM m GROUP BY key, value HAVING count(*) >= 2
