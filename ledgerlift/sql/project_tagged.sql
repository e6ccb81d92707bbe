-- Till sale headers renamed and tagged with their family.
SELECT 'prodejky' AS Agenda, db, ID AS HeadID, Cislo AS CisloDokladu, SText AS HlavickaSText FROM ph_heads
