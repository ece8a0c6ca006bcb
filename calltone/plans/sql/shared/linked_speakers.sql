-- Reads a relation named spoken, with speaker and symbol, and compares all pairs of names.
WITH RECURSIVE lines AS (
    SELECT speaker, symbol, speaker_role_v2 AS own_role, regexp_extract_all(lower(regexp_split_to_array(
               speaker, '[,;\n]|[\t-\r\x1c-\x1f\x85\pZ][-\x{2013}][\t-\r\x1c-\x1f\x85\pZ]')[1]),
               {{non_space}} || '+') AS parts
    FROM (SELECT *, {{relabelling}} FROM (SELECT speaker, symbol, '' AS clean_text FROM spoken))
    WHERE speaker IS NOT NULL
), named AS (
    SELECT *, CASE WHEN own_role != 'operator' AND len(parts) > 1
                    AND NOT regexp_matches(array_to_string(parts, ' '), 'unknown|unidentified')
                   THEN array_to_string(parts, ' ') END AS name
    FROM lines
), names AS (
    SELECT DISTINCT symbol, name FROM named WHERE name IS NOT NULL
), links AS (
    SELECT DISTINCT one.name, other.name AS neighbour
    FROM names one JOIN names other USING (symbol)
    WHERE abs(length(one.name) - length(other.name)) <= 1
      AND (left(one.name, 1) = left(other.name, 1) OR right(one.name, 1) = right(other.name, 1))
      AND list_bool_or([
          left(one.name, kept) = left(other.name, kept)
          AND right(one.name, greatest(length(one.name), length(other.name)) - kept - 1)
              = right(other.name, greatest(length(one.name), length(other.name)) - kept - 1)
          FOR kept IN range(greatest(length(one.name), length(other.name)))])
), reached(name, person) AS (
    SELECT name, name FROM names UNION SELECT neighbour, person FROM reached JOIN links USING (name)
), speakers AS (
    SELECT speaker, count(*) AS blocks, person, own_role
    FROM named LEFT JOIN (SELECT name, min(person) AS person FROM reached GROUP BY name) USING (name)
    GROUP BY ALL
)
SELECT speaker, blocks, person, own_role,
       CASE WHEN own_role != 'other' OR person IS NULL OR managing + analysing = 0 THEN own_role
            WHEN managing >= analysing THEN 'management' ELSE 'analyst' END AS linked_role
FROM (SELECT *, sum(if(own_role = 'management', blocks, 0)) OVER (PARTITION BY person) AS managing,
             sum(if(own_role = 'analyst', blocks, 0)) OVER (PARTITION BY person) AS analysing
      FROM speakers)
