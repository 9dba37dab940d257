-- Canonical questions whose stem differs between waves, with every wave and stem.
-- curated_tables to flags
rows_ AS (SELECT DISTINCT n.name, c.wave, c.stem FROM catalog c
  JOIN names n ON c.wave = n.wave AND c.question_code = n.code)
SELECT name, wave, stem FROM rows_ WHERE name IN (SELECT name FROM rows_ GROUP BY name HAVING count(DISTINCT stem) >= 2)
