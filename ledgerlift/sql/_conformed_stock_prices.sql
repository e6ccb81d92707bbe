-- Stock prices in the target schema: every column text.
SELECT IDS, EAN, Nazev, sklad_zkratka, sklad_nazev, typ_ceny,
       CAST(prodejni_cena AS VARCHAR) AS prodejni_cena, CAST(rabat AS VARCHAR) AS rabat
FROM {{stock_prices}}
