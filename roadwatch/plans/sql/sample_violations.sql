-- One global sequence of literal-rule violations, every 10th kept.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections),
g AS (SELECT "partition", "offset", class_id, coalesce(list_contains(class_id, 3) OR NOT list_contains(class_id, 7) OR NOT list_contains(class_id, 8), false) AS gate FROM d),
v AS (SELECT "partition", "offset" FROM g WHERE len(list_filter(class_id, lambda x: x = 6 OR (gate AND x = 0))) > 0),
n AS (SELECT *, row_number() OVER (ORDER BY "partition", "offset") - 1 AS ordinal FROM v)
SELECT "partition", "offset", ordinal FROM n WHERE ordinal % 10 = 0
