-- Payload with the wire marker appended when the literal rule flags the frame.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_messages),
j AS (SELECT m."partition", m."offset", m.value, d.class_id, coalesce(list_contains(d.class_id, 3) OR NOT list_contains(d.class_id, 7) OR NOT list_contains(d.class_id, 8), false) AS gate
      FROM m JOIN (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections) d USING (topic, "partition", "offset")),
f AS (SELECT *, coalesce(len(list_filter(class_id, lambda x: x = 6 OR (gate AND x = 0))), 0) > 0 AS is_violation FROM j)
SELECT "partition", "offset", CASE WHEN is_violation THEN value || '|violation'::BLOB ELSE value END AS value, is_violation
FROM f
