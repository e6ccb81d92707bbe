-- Conformed stock levels of every database, appended.
SELECT * FROM {{_conformed_stock_levels db=ledger_2023}}
UNION ALL SELECT * FROM {{_conformed_stock_levels db=ledger_2024}}
UNION ALL SELECT * FROM {{_conformed_stock_levels db=ledger_2025}}
UNION ALL SELECT * FROM {{_conformed_stock_levels db=ledger_2026}}
