-- Per camera: messages and how many arrive more than 1 min, 10 min, 1 h and 1 day behind the partition's latest capture time.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_messages),
p AS (SELECT key::VARCHAR AS camera,
             (epoch_us(max(timestamp) OVER (PARTITION BY "partition" ORDER BY "offset"
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(timestamp)) / 1e6 AS behind
      FROM m)
SELECT camera, count(*) AS messages, count(*) FILTER (WHERE behind > 60) AS late_60s,
       count(*) FILTER (WHERE behind > 600) AS late_600s, count(*) FILTER (WHERE behind > 3600) AS late_3600s,
       count(*) FILTER (WHERE behind > 86400) AS late_86400s, max(greatest(behind, 0.0)) AS max_behind_s
FROM p GROUP BY camera
