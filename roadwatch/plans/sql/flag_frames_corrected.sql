-- Corrected rule: class 0 violates only when the gate fails.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections),
g AS (SELECT "partition", "offset", class_id, coalesce(list_contains(class_id, 3) OR NOT list_contains(class_id, 7) OR NOT list_contains(class_id, 8), false) AS gate FROM d)
SELECT "partition", "offset",
       coalesce(list_filter(class_id, lambda x: x = 6 OR (NOT gate AND x = 0)), []::INTEGER[]) AS violations,
       coalesce(len(list_filter(class_id, lambda x: x = 6 OR (NOT gate AND x = 0))), 0) > 0 AS is_violation
FROM g
