-- Each non-empty line of each delivered file as a list of fields, the header being line 1.
WITH cells AS (
    SELECT file_id, unnest(found) AS cell, generate_subscripts(found, 1) AS place
    FROM (SELECT file_id, regexp_extract_all(body || chr(10),
                                             '("([^"]|"")*"|[^,\r\n]*)(,|[\r\n]+)') AS found
          FROM scored_csv_files WHERE body != '')
), fields AS (
    SELECT file_id, place, regexp_replace(cell, '(,|[\r\n]+)$', '') AS field,
           1 + count(*) FILTER (cell[-1] != ',') OVER (PARTITION BY file_id ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM cells
)
SELECT file_id, line,
       list(nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '') ORDER BY place)
           AS fields
FROM fields GROUP BY ALL
