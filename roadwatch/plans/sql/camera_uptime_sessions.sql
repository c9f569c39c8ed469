-- Sessions of each camera: runs of messages without a silence over 300 seconds.
WITH m AS (SELECT key::VARCHAR AS camera, "partition", "offset", timestamp FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_messages)
           WHERE key IS NOT NULL AND key <> 'frame'::BLOB),
p AS (SELECT *, lag(timestamp) OVER (PARTITION BY camera ORDER BY timestamp, "partition", "offset") AS prev FROM m),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(timestamp) - epoch_us(prev) > 300000000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY camera ORDER BY timestamp, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS session FROM p)
SELECT camera, min(timestamp) AS "start", max(timestamp) AS "end", count(*) AS messages FROM s GROUP BY camera, session
