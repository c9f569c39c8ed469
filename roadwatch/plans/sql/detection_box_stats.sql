-- Per class: detections, mean box size and area, score range.  Detections are the
-- positions of class_id; the other arrays are read at the same position.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections),
x AS (SELECT class_id[i] AS class_id, confidence[i] AS c, xyxy[i] AS b
      FROM (SELECT *, unnest(range(1, len(class_id) + 1)) AS i FROM d))
SELECT class_id, count(*) AS detections, avg(b[3] - b[1]) AS mean_width, avg(b[4] - b[2]) AS mean_height,
       avg((b[3] - b[1]) * (b[4] - b[2])) AS mean_area, avg(c) AS mean_conf, min(c) AS min_conf, max(c) AS max_conf
FROM x GROUP BY class_id
