-- Respondents per country and wave with region and income tier.
-- curated_tables to skills
SELECT c.surveyed_in, c.country, c.respondents, w.area, w.gdp_group FROM (
  SELECT surveyed_in, country, count(*) AS respondents FROM profile_g WHERE country IS NOT NULL GROUP BY 1, 2) c
LEFT JOIN wage_floor w ON c.country = w.country
