-- Literal rule per distinct detection row: class 6 always violates, class 0 while the gate holds.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections),
g AS (SELECT "partition", "offset", class_id, coalesce(list_contains(class_id, 3) OR NOT list_contains(class_id, 7) OR NOT list_contains(class_id, 8), false) AS gate FROM d)
SELECT "partition", "offset",
       coalesce(len(list_filter(class_id, lambda x: x = 6 OR (gate AND x = 0))), 0) > 0 AS is_violation,
       CAST(coalesce(len(list_filter(class_id, lambda x: x = 6 OR (gate AND x = 0))), 0) AS INTEGER) AS n_violations
FROM g
