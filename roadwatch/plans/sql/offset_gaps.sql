-- Missing offset runs between consecutive offsets of a partition.
WITH m AS (SELECT DISTINCT "partition", "offset" FROM frame_messages),
p AS (SELECT *, lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev FROM m)
SELECT "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
