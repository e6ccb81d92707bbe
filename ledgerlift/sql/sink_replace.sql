-- The replaced target holds exactly the staged rows (conformed stock levels of ledger_2026).
SELECT * FROM {{_conformed_stock_levels}}
