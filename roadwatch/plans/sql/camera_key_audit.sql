-- Null, legacy and distinct camera keys per topic and partition.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key FROM
           (SELECT topic, "partition", "offset", key FROM frame_messages
            UNION ALL SELECT topic, "partition", "offset", key FROM result_messages))
SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE key = 'frame'::BLOB) AS legacy_keys,
       count(DISTINCT key) FILTER (WHERE key <> 'frame'::BLOB) AS cameras
FROM m GROUP BY ALL
