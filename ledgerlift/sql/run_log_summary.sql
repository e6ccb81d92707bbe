-- One row per run: start, end line (last one), status and counts.
SELECT run_line_no, tenant,
       max(ts) FILTER (WHERE line_no = run_line_no) AS run_start,
       bool_or(lower(regexp_extract(body, '^START \(backfill=(\w+)\)', 1)) = 'true') FILTER (WHERE line_no = run_line_no) AS backfill,
       arg_max(ts, line_no) FILTER (WHERE regexp_matches(body, '^(✓ Hotovo za|✗ Selhalo po) [0-9.]+s')) AS run_end,
       arg_max(TRY_CAST(regexp_extract(body, '^(✓ Hotovo za|✗ Selhalo po) ([0-9.]+)s', 2) AS DOUBLE), line_no)
         FILTER (WHERE regexp_matches(body, '^(✓ Hotovo za|✗ Selhalo po) [0-9.]+s')) AS duration_s,
       COALESCE(arg_max(CASE WHEN body LIKE '✓ Hotovo za%' THEN 'success' ELSE 'failure' END, line_no)
         FILTER (WHERE regexp_matches(body, '^(✓ Hotovo za|✗ Selhalo po) [0-9.]+s')), 'unfinished') AS status,
       CAST(count(*) FILTER (WHERE regexp_matches(body, '^\S+ / \S+ \(mode=')) AS INTEGER) AS tables,
       CAST(count(*) FILTER (WHERE regexp_matches(body, '^✓ \S+ / \S+: \d+ řádků \(')) AS INTEGER) AS loaded,
       COALESCE(sum(TRY_CAST(regexp_extract(body, '^✓ \S+ / \S+: (\d+) řádků \(', 1) AS BIGINT))
         FILTER (WHERE regexp_matches(body, '^✓ \S+ / \S+: \d+ řádků \(')), 0) AS rows_loaded,
       CAST(count(*) FILTER (WHERE level = 'ERROR') AS INTEGER) AS errors
FROM {{_run_lines}} r
GROUP BY run_line_no, tenant
