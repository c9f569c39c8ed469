-- The scene gate as coded.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections)
SELECT "partition", "offset", coalesce(list_contains(class_id, 3) OR NOT list_contains(class_id, 7) OR NOT list_contains(class_id, 8), false) AS gate FROM d
