-- Stock cards flagged for reporting (false and NULL dropped).
SELECT * FROM stock_cards WHERE VPrViditelnostBI
