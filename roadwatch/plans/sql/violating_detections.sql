-- Violating class ids and their 1-based positions under the literal rule.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections),
g AS (SELECT "partition", "offset", class_id, coalesce(list_contains(class_id, 3) OR NOT list_contains(class_id, 7) OR NOT list_contains(class_id, 8), false) AS gate FROM d)
SELECT "partition", "offset",
       coalesce(list_filter(class_id, lambda x: x = 6 OR (gate AND x = 0)), []::INTEGER[]) AS violations,
       coalesce(list_filter(range(1, len(class_id) + 1),
                            lambda i: class_id[i] = 6 OR (gate AND class_id[i] = 0)), []::BIGINT[])::INTEGER[] AS violation_idx
FROM g
