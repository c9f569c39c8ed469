-- Detections and frames per camera, UTC day and class.
WITH m AS (SELECT topic, "partition", "offset", key::VARCHAR AS camera, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_messages)),
d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections),
x AS (SELECT m.camera, m.day, m."partition", m."offset", unnest(d.class_id) AS class_id
      FROM m JOIN d USING (topic, "partition", "offset"))
SELECT camera, day, class_id, count(*) AS detections, count(DISTINCT ("partition", "offset")) AS frames
FROM x GROUP BY ALL
