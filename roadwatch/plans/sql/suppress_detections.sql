-- Draft suppression: drop class 0 from every array position of frames that contain class 3.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections),
k AS (SELECT *, coalesce(list_contains(class_id, 3), false) AS fire FROM d)
SELECT "partition", "offset",
       list_filter(class_id, lambda x, i: NOT (fire AND class_id[i] = 0)) AS class_id,
       list_filter(confidence, lambda x, i: NOT (fire AND class_id[i] = 0)) AS confidence,
       list_filter(xyxy, lambda x, i: NOT (fire AND class_id[i] = 0)) AS xyxy,
       CAST(coalesce(len(class_id) - len(list_filter(class_id, lambda x, i: NOT (fire AND class_id[i] = 0))), 0) AS INTEGER) AS removed
FROM k
