-- Five cameras with the most literal-rule flagged frames.
WITH m AS (SELECT topic, "partition", "offset", key::VARCHAR AS camera FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_messages) WHERE key IS NOT NULL),
d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections),
j AS (SELECT m.camera, d.class_id, coalesce(list_contains(d.class_id, 3) OR NOT list_contains(d.class_id, 7) OR NOT list_contains(d.class_id, 8), false) AS gate FROM m JOIN d USING (topic, "partition", "offset")),
c AS (SELECT camera, count(*) FILTER (WHERE coalesce(len(list_filter(class_id, lambda x: x = 6 OR (gate AND x = 0))), 0) > 0) AS flagged
      FROM j GROUP BY camera),
r AS (SELECT CAST(row_number() OVER (ORDER BY flagged DESC, camera ASC) AS INTEGER) AS rank, camera, flagged FROM c)
SELECT rank, camera, flagged FROM r WHERE rank <= 5
