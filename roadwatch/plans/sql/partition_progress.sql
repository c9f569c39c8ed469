-- Messages, offsets and timestamps per topic and partition over both topics.
WITH m AS (SELECT DISTINCT topic, "partition", "offset", timestamp FROM
           (SELECT topic, "partition", "offset", timestamp FROM frame_messages
            UNION ALL SELECT topic, "partition", "offset", timestamp FROM result_messages))
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") + 1 AS end_offset, min(timestamp) AS min_ts, max(timestamp) AS max_ts
FROM m GROUP BY ALL
