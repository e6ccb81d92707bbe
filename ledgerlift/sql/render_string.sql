-- Every stock card column as text: digits, shortest doubles, full-scale decimals, True/False.
SELECT CAST(ID AS VARCHAR) AS ID, db, IDS, EAN, Nazev,
       CAST(StavZ AS VARCHAR) AS StavZ, CAST(MinLim AS VARCHAR) AS MinLim, CAST(RefSklad AS VARCHAR) AS RefSklad,
       CAST(VNakup AS VARCHAR) AS VNakup,
       CASE WHEN VPrViditelnostBI THEN 'True' WHEN NOT VPrViditelnostBI THEN 'False' END AS VPrViditelnostBI,
       CAST(RefVPrZasTyp AS VARCHAR) AS RefVPrZasTyp, CAST(RefVPrZasZnacka AS VARCHAR) AS RefVPrZasZnacka,
       CAST(RefVPrZasKategor AS VARCHAR) AS RefVPrZasKategor, CAST(RefVPrZasDruh AS VARCHAR) AS RefVPrZasDruh,
       CAST(RefVPrDistBal AS VARCHAR) AS RefVPrDistBal
FROM stock_cards
