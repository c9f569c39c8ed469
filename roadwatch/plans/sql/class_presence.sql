-- Presence of each class the rule uses.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections)
SELECT "partition", "offset", list_contains(class_id, 0) AS has_0, list_contains(class_id, 3) AS has_3,
       list_contains(class_id, 6) AS has_6, list_contains(class_id, 7) AS has_7, list_contains(class_id, 8) AS has_8
FROM d
