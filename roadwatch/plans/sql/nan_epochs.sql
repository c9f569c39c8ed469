-- Epoch lines with an empty, nan or non-numeric cell, naming those columns in file order.
WITH f AS (SELECT DISTINCT run, path, content FROM run_files WHERE path LIKE '%results.csv'),
l AS (SELECT run, list_transform(string_split(content, chr(10)), lambda x: regexp_replace(x, '\r$', '')) AS lines FROM f),
h AS (SELECT run, list_transform(string_split(lines[1], ','), lambda x: trim(x)) AS header, unnest(lines[2:]) AS line FROM l),
c AS (SELECT DISTINCT run, header, line FROM h WHERE trim(line) <> ''),
r AS (SELECT run, header, list_transform(string_split(line, ','), lambda x: trim(x)) AS cells FROM c),
x AS (SELECT run, TRY_CAST(cells[list_position(header, 'epoch')] AS INTEGER) AS epoch,
             list_transform(list_filter(range(1, len(header) + 1), lambda i: header[i] <> 'epoch' AND (
                 cells[i] IS NULL OR cells[i] = '' OR lower(cells[i]) IN ('nan', '+nan', '-nan')
                 OR TRY_CAST(cells[i] AS DOUBLE) IS NULL)), lambda i: header[i]) AS columns
      FROM r)
SELECT DISTINCT ON (run, epoch) run, epoch, columns FROM x WHERE epoch IS NOT NULL AND len(columns) > 0
