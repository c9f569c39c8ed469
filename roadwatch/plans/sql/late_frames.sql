-- Messages captured over a minute before an earlier-appended message of the partition.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_messages),
p AS (SELECT "partition", "offset", key::VARCHAR AS camera, timestamp AS ts,
             max(timestamp) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
      FROM m)
SELECT "partition", "offset", camera, ts, max_prior_ts,
       (epoch_us(max_prior_ts) - epoch_us(ts)) / 1e6 AS lateness_s
FROM p WHERE (epoch_us(max_prior_ts) - epoch_us(ts)) / 1e6 > 60
