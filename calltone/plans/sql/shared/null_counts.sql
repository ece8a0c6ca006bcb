-- Select-list items: the rows of a table, and the nulls in each of its columns.
count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0"
