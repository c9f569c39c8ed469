-- Scored, valid and flagged frames per camera and UTC hour of capture.
WITH m AS (SELECT topic, "partition", "offset", key::VARCHAR AS camera, timestamp FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_messages)),
d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections),
j AS (SELECT m.*, d.class_id, coalesce(list_contains(d.class_id, 3) OR NOT list_contains(d.class_id, 7) OR NOT list_contains(d.class_id, 8), false) AS gate FROM m JOIN d USING (topic, "partition", "offset"))
SELECT camera, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS hour, count(*) AS scored,
       count(class_id) AS valid,
       count(*) FILTER (WHERE coalesce(len(list_filter(class_id, lambda x: x = 6 OR (gate AND x = 0))), 0) > 0) AS flagged
FROM j GROUP BY ALL
