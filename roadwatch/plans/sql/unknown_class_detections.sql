-- Detections and frames of class ids missing from the class list.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections),
x AS (SELECT "partition", "offset", unnest(class_id) AS class_id FROM d)
SELECT class_id, count(*) AS detections, count(DISTINCT ("partition", "offset")) AS frames
FROM x WHERE class_id NOT IN (SELECT class_id FROM class_names) GROUP BY class_id
