-- Per class and UTC day: detections, mean confidence, mean box area and frames holding the class.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
                  CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM frame_messages),
d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_detections),
x AS (SELECT m.day, m."partition", m."offset", d.class_id[i] AS class_id, d.confidence[i] AS c, d.xyxy[i] AS b
      FROM m JOIN d USING (topic, "partition", "offset"), unnest(range(1, len(d.class_id) + 1)) AS u(i)
      WHERE d.class_id IS NOT NULL)
SELECT class_id, day, count(*) AS detections, avg(c) AS mean_conf, avg((b[3] - b[1]) * (b[4] - b[2])) AS mean_area,
       count(DISTINCT ("partition", "offset")) AS frames
FROM x GROUP BY ALL
