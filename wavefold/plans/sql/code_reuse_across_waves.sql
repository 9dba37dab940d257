-- Question codes asked in several waves whose canonical name or stem differs between them.
-- curated_tables to flags
rows_ AS (SELECT DISTINCT c.question_code, c.wave, c.stem, n.name FROM catalog c
  LEFT JOIN names n ON c.wave = n.wave AND c.question_code = n.code)
SELECT question_code, wave, stem, name FROM rows_ WHERE question_code IN (
  SELECT question_code FROM rows_ GROUP BY question_code
  HAVING count(DISTINCT wave) >= 2 AND count(DISTINCT (coalesce(name, chr(0)), stem)) >= 2)
