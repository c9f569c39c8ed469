-- Per camera and UTC hour: frames, first and last capture time, and frames per second over that span.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") key::VARCHAR AS camera, timestamp FROM frame_messages)
SELECT camera, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS hour, count(*) AS frames,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       CASE WHEN epoch_us(max(timestamp)) > epoch_us(min(timestamp))
            THEN (count(*) - 1) / ((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6) END AS fps
FROM m GROUP BY ALL
