-- Frames, rider frames, bare-head frames and bare heads per camera and UTC day.
WITH m AS (SELECT topic, "partition", "offset", key::VARCHAR AS camera, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_messages)),
d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections)
SELECT camera, day, count(*) AS frames, count(*) FILTER (WHERE list_contains(class_id, 7)) AS rider_frames,
       count(*) FILTER (WHERE list_contains(class_id, 4)) AS bare_head_frames,
       CAST(sum(len(list_filter(class_id, lambda x: x = 4))) AS BIGINT) AS bare_heads
FROM m JOIN d USING (topic, "partition", "offset") WHERE class_id IS NOT NULL GROUP BY ALL
