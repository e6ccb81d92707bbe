-- Distinct loader lines of tenants, each with the line number of its run's START (NULL before the first).
WITH l AS (SELECT line_no, min(line) AS line FROM sync_log GROUP BY line_no),
p AS (
  SELECT line_no, TRY_CAST(substr(line, 1, 19) AS TIMESTAMP) AS ts,
         regexp_extract(line, '(?s)^(.{19}) - (.+?) - ([A-Z]+) - (.*)$', 2) AS logger,
         regexp_extract(line, '(?s)^(.{19}) - (.+?) - ([A-Z]+) - (.*)$', 3) AS level,
         regexp_extract(line, '(?s)^(.{19}) - (.+?) - ([A-Z]+) - (.*)$', 4) AS message
  FROM l WHERE regexp_matches(line, '(?s)^(.{19}) - (.+?) - ([A-Z]+) - (.*)$')
),
t AS (
  SELECT *, regexp_extract(message, '(?s)^\[([^\]]+)\] (.*)$', 1) AS tenant,
         regexp_extract(message, '(?s)^\[([^\]]+)\] (.*)$', 2) AS body
  FROM p WHERE logger = 'ledger_sync' AND regexp_matches(message, '(?s)^\[([^\]]+)\] (.*)$')
)
SELECT * FROM (
  SELECT *, max(CASE WHEN regexp_matches(body, '^START \(backfill=\w+\)') THEN line_no END)
              OVER (PARTITION BY tenant ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_line_no
  FROM t
) WHERE run_line_no IS NOT NULL
