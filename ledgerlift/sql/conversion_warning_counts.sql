-- Conversion warnings per column and value with first and last times.
WITH l AS (SELECT line_no, min(line) AS line FROM sync_log GROUP BY line_no),
w AS (
  SELECT TRY_CAST(substr(line, 1, 19) AS TIMESTAMP) AS ts,
         regexp_extract(line, '(?s)^.{19} - .+? - WARNING - Nelze převést na float: (.*) v sloupci (.*)$', 1) AS value,
         regexp_extract(line, '(?s)^.{19} - .+? - WARNING - Nelze převést na float: (.*) v sloupci (.*)$', 2) AS column_name
  FROM l WHERE regexp_matches(line, '(?s)^.{19} - .+? - WARNING - Nelze převést na float: (.*) v sloupci (.*)$')
)
SELECT column_name, value, count(*) AS warnings, min(ts) AS first_seen, max(ts) AS last_seen
FROM w GROUP BY column_name, value
