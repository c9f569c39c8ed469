-- Best epoch per run by mAP50-95 (ties to the earliest) and the run's last epoch.
WITH f AS (SELECT DISTINCT run, path, content FROM run_files WHERE path LIKE '%results.csv'),
l AS (SELECT run, list_transform(string_split(content, chr(10)), lambda x: regexp_replace(x, '\r$', '')) AS lines FROM f),
h AS (SELECT run, list_transform(string_split(lines[1], ','), lambda x: trim(x)) AS header, unnest(lines[2:]) AS line FROM l),
c AS (SELECT DISTINCT run, header, line FROM h WHERE trim(line) <> ''),
r AS (SELECT run, header, list_transform(string_split(line, ','), lambda x: trim(x)) AS cells FROM c),
e AS (SELECT DISTINCT ON (run, epoch) * FROM (
        SELECT run, TRY_CAST(cells[list_position(header, 'epoch')] AS INTEGER) AS epoch,
               CASE WHEN lower(cells[list_position(header, 'train/box_om')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'train/box_om')] AS DOUBLE) END AS train_box_om,
               CASE WHEN lower(cells[list_position(header, 'train/cls_om')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'train/cls_om')] AS DOUBLE) END AS train_cls_om,
               CASE WHEN lower(cells[list_position(header, 'train/dfl_om')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'train/dfl_om')] AS DOUBLE) END AS train_dfl_om,
               CASE WHEN lower(cells[list_position(header, 'train/box_oo')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'train/box_oo')] AS DOUBLE) END AS train_box_oo,
               CASE WHEN lower(cells[list_position(header, 'train/cls_oo')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'train/cls_oo')] AS DOUBLE) END AS train_cls_oo,
               CASE WHEN lower(cells[list_position(header, 'train/dfl_oo')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'train/dfl_oo')] AS DOUBLE) END AS train_dfl_oo,
               CASE WHEN lower(cells[list_position(header, 'metrics/precision(B)')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'metrics/precision(B)')] AS DOUBLE) END AS precision,
               CASE WHEN lower(cells[list_position(header, 'metrics/recall(B)')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'metrics/recall(B)')] AS DOUBLE) END AS recall,
               CASE WHEN lower(cells[list_position(header, 'metrics/mAP50(B)')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'metrics/mAP50(B)')] AS DOUBLE) END AS map50,
               CASE WHEN lower(cells[list_position(header, 'metrics/mAP50-95(B)')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'metrics/mAP50-95(B)')] AS DOUBLE) END AS map50_95,
               CASE WHEN lower(cells[list_position(header, 'val/box_om')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'val/box_om')] AS DOUBLE) END AS val_box_om,
               CASE WHEN lower(cells[list_position(header, 'val/cls_om')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'val/cls_om')] AS DOUBLE) END AS val_cls_om,
               CASE WHEN lower(cells[list_position(header, 'val/dfl_om')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'val/dfl_om')] AS DOUBLE) END AS val_dfl_om,
               CASE WHEN lower(cells[list_position(header, 'val/box_oo')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'val/box_oo')] AS DOUBLE) END AS val_box_oo,
               CASE WHEN lower(cells[list_position(header, 'val/cls_oo')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'val/cls_oo')] AS DOUBLE) END AS val_cls_oo,
               CASE WHEN lower(cells[list_position(header, 'val/dfl_oo')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'val/dfl_oo')] AS DOUBLE) END AS val_dfl_oo,
               CASE WHEN lower(cells[list_position(header, 'lr/pg0')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'lr/pg0')] AS DOUBLE) END AS lr_pg0,
               CASE WHEN lower(cells[list_position(header, 'lr/pg1')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'lr/pg1')] AS DOUBLE) END AS lr_pg1,
               CASE WHEN lower(cells[list_position(header, 'lr/pg2')]) IN ('nan', '+nan', '-nan') THEN NULL ELSE TRY_CAST(cells[list_position(header, 'lr/pg2')] AS DOUBLE) END AS lr_pg2
        FROM r) WHERE epoch IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY run ORDER BY map50_95 DESC, epoch ASC) AS rn FROM e WHERE map50_95 IS NOT NULL)
SELECT b.run, b.epoch, b.map50_95, b.map50, b.precision, b.recall, (SELECT max(epoch) FROM e WHERE e.run = b.run) AS last_epoch
FROM b WHERE rn = 1
