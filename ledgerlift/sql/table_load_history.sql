-- Per tenant, database and table: attempts, loads, rows loaded, failures, last load time and mode.
WITH r AS (SELECT * FROM {{_run_lines}} x),
ev AS (
  SELECT tenant, line_no, ts, 'attempt' AS kind,
         regexp_extract(body, '^(\S+) / (\S+) \(mode=', 1) AS db, regexp_extract(body, '^(\S+) / (\S+) \(mode=', 2) AS table_name,
         NULL::BIGINT AS n, NULL AS mode
  FROM r WHERE regexp_matches(body, '^(\S+) / (\S+) \(mode=')
  UNION ALL
  SELECT tenant, line_no, ts, 'load',
         regexp_extract(body, '^✓ (\S+) / (\S+): (\d+) řádků \(([^)]*)\)', 1), regexp_extract(body, '^✓ (\S+) / (\S+): (\d+) řádků \(([^)]*)\)', 2),
         TRY_CAST(regexp_extract(body, '^✓ (\S+) / (\S+): (\d+) řádků \(([^)]*)\)', 3) AS BIGINT),
         regexp_extract(body, '^✓ (\S+) / (\S+): (\d+) řádků \(([^)]*)\)', 4)
  FROM r WHERE regexp_matches(body, '^✓ (\S+) / (\S+): (\d+) řádků \(([^)]*)\)')
  UNION ALL
  SELECT tenant, line_no, ts, 'failure',
         regexp_extract(body, '^Chyba u ([^/]+)/([^:]+): ', 1), regexp_extract(body, '^Chyba u ([^/]+)/([^:]+): ', 2), NULL, NULL
  FROM r WHERE regexp_matches(body, '^Chyba u ([^/]+)/([^:]+): ')
)
SELECT tenant, db, table_name,
       count(*) FILTER (WHERE kind = 'attempt') AS attempts,
       count(*) FILTER (WHERE kind = 'load') AS loads,
       COALESCE(sum(n) FILTER (WHERE kind = 'load'), 0) AS rows_loaded,
       count(*) FILTER (WHERE kind = 'failure') AS failures,
       arg_max(ts, line_no) FILTER (WHERE kind = 'load') AS last_load,
       arg_max(mode, line_no) FILTER (WHERE kind = 'load') AS last_mode
FROM ev GROUP BY tenant, db, table_name
HAVING count(*) FILTER (WHERE kind = 'attempt') > 0
