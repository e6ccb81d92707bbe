-- Each tenant's latest run: its error count and its last five error messages, oldest first.
WITH r AS (SELECT * FROM {{_run_lines}} x),
latest AS (SELECT tenant, max(run_line_no) AS run_line_no FROM r GROUP BY tenant),
e AS (
  SELECT r.tenant, r.run_line_no, r.line_no, substr(r.message, 1, 100) AS m,
         row_number() OVER (PARTITION BY r.tenant, r.run_line_no ORDER BY r.line_no DESC) AS k
  FROM r JOIN latest USING (tenant, run_line_no) WHERE r.level = 'ERROR'
)
SELECT latest.tenant, latest.run_line_no,
       CAST((SELECT count(*) FROM e WHERE e.tenant = latest.tenant) AS INTEGER) AS error_count,
       COALESCE((SELECT list(m ORDER BY line_no) FROM e WHERE e.tenant = latest.tenant AND k <= 5), []) AS last_errors
FROM latest
