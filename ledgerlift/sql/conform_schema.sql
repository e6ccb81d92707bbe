-- Invoice lines in the target schema: amounts and quantities as doubles, the rest as text.
SELECT CAST(ID AS VARCHAR) AS ID, db, CAST(RefAg AS VARCHAR) AS RefAg, CAST(RefCin AS VARCHAR) AS RefCin,
       CAST(RefStr AS VARCHAR) AS RefStr, Kod, SText, VCislo,
       CASE WHEN isnan(Mnozstvi) THEN NULL ELSE Mnozstvi END AS Mnozstvi,
       CAST(KcJedn AS DOUBLE) AS KcJedn, CAST(Sleva AS VARCHAR) AS Sleva, CAST(Kc AS DOUBLE) AS Kc,
       CAST(Prenes AS VARCHAR) AS Prenes
FROM fa_rows
