-- The target (ledger_2025 stock levels) with the staged rows (ledger_2026) appended.
SELECT * FROM {{_conformed_stock_levels db=ledger_2025}}
UNION ALL SELECT * FROM {{_conformed_stock_levels}}
