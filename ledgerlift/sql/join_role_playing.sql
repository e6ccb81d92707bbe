-- Five attribute labels of each stock card from the shared attribute list.
WITH a AS (SELECT db, ID, SText FROM code_lists WHERE list = 'attribute' AND ID <> 0)
SELECT c.db, c.ID, a1.SText AS typ, a2.SText AS znacka, a3.SText AS kategorie, a4.SText AS druh,
       a5.SText AS velikost_baleni
FROM stock_cards c
LEFT JOIN a a1 ON a1.db = c.db AND a1.ID = c.RefVPrZasTyp
LEFT JOIN a a2 ON a2.db = c.db AND a2.ID = c.RefVPrZasZnacka
LEFT JOIN a a3 ON a3.db = c.db AND a3.ID = c.RefVPrZasKategor
LEFT JOIN a a4 ON a4.db = c.db AND a4.ID = c.RefVPrZasDruh
LEFT JOIN a a5 ON a5.db = c.db AND a5.ID = c.RefVPrDistBal
