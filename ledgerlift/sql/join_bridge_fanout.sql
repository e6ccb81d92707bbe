-- Each stock card once per price row (unpriced cards once) with the price list code.
SELECT c.db, c.ID, c.IDS, p.RefSkCeny, l.IDS AS typ_ceny, p.ProdejC
FROM stock_cards c
LEFT JOIN card_prices p ON p.db = c.db AND p.RefAg = c.ID
LEFT JOIN (SELECT * FROM code_lists WHERE list = 'price_list' AND ID <> 0) l ON l.db = c.db AND l.ID = p.RefSkCeny
