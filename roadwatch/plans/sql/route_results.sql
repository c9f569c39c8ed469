-- Route per frame: invalid (null arrays), flagged (literal rule) or clear.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections),
g AS (SELECT "partition", "offset", class_id, coalesce(list_contains(class_id, 3) OR NOT list_contains(class_id, 7) OR NOT list_contains(class_id, 8), false) AS gate FROM d)
SELECT "partition", "offset",
       CASE WHEN class_id IS NULL THEN 'invalid'
            WHEN len(list_filter(class_id, lambda x: x = 6 OR (gate AND x = 0))) > 0 THEN 'flagged'
            ELSE 'clear' END AS route
FROM g
