-- Per camera, frames flagged by only one preset or by both.
WITH m AS (SELECT topic, "partition", "offset", key::VARCHAR AS camera FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_messages)),
d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections),
j AS (SELECT m.camera, d.class_id, coalesce(list_contains(d.class_id, 3) OR NOT list_contains(d.class_id, 7) OR NOT list_contains(d.class_id, 8), false) AS gate FROM m JOIN d USING (topic, "partition", "offset")),
f AS (SELECT camera,
             coalesce(len(list_filter(class_id, lambda x: x = 6 OR (gate AND x = 0))), 0) > 0 AS a,
             coalesce(len(list_filter(class_id, lambda x: x = 6 OR (NOT gate AND x = 0))), 0) > 0 AS b FROM j)
SELECT camera, count(*) AS frames, count(*) FILTER (WHERE a AND NOT b) AS literal_only,
       count(*) FILTER (WHERE b AND NOT a) AS corrected_only, count(*) FILTER (WHERE a AND b) AS both
FROM f GROUP BY camera
