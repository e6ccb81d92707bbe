-- Stock lots in the target schema: every column text.
SELECT IDS, EAN, Nazev, sklad_zkratka, sklad_nazev, sarze,
       strftime(datum_expirace, '%Y-%m-%d') AS datum_expirace,
       CAST(stav_vc AS VARCHAR) AS stav_vc, CAST(stav_odloz_vc AS VARCHAR) AS stav_odloz_vc
FROM {{stock_lots}}
