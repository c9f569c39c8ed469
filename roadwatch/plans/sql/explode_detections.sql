-- One row per detection with its class name.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections),
x AS (SELECT "partition", "offset", unnest(range(1, len(class_id) + 1)) AS i, class_id, confidence, xyxy FROM d)
SELECT x."partition", x."offset", CAST(x.i AS INTEGER) AS det_idx, x.class_id[x.i] AS class_id, n.class_name,
       x.confidence[x.i] AS confidence, x.xyxy[x.i][1] AS x1, x.xyxy[x.i][2] AS y1, x.xyxy[x.i][3] AS x2, x.xyxy[x.i][4] AS y2
FROM x LEFT JOIN class_names n ON n.class_id = x.class_id[x.i]
