-- Partner company name (or second name) of each invoice, only when the partner has a VAT number.
SELECT h.db, h.ID, CASE WHEN p.DIC IS NOT NULL THEN COALESCE(p.Firma, p.Firma2) END AS Firma
FROM fa_heads h LEFT JOIN partners p ON p.db = h.db AND p.ID = h.RefAD
