-- Country names found on one side only, per enrichment source.
-- curated_tables to flags
survey AS (SELECT DISTINCT country FROM profile_g WHERE country IS NOT NULL),
regions AS (SELECT DISTINCT country FROM country_regions WHERE country IS NOT NULL),
gdp_names AS (SELECT DISTINCT coalesce(r.target, g.name) AS country FROM geo_entities g
  LEFT JOIN (SELECT source, target FROM rule_book WHERE rule_set = 'gdp_country') r ON g.name = r.source
  WHERE g.country IN (SELECT country FROM gdp_per_capita WHERE time IN (2022, 2023))),
wage_names AS (SELECT DISTINCT coalesce(r.target, w.ref_area_label) AS country FROM minimum_wages w
  LEFT JOIN (SELECT source, target FROM rule_book WHERE rule_set = 'wage_country') r ON w.ref_area_label = r.source
  WHERE w.time >= 2022 AND w.classif1_label = 'Currency: Local currency')
SELECT 'regions' AS source, 'survey_only' AS side, country FROM survey WHERE country NOT IN (SELECT country FROM regions WHERE country IS NOT NULL)
UNION ALL
SELECT 'regions', 'source_only', country FROM regions WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM survey)
UNION ALL
SELECT 'gdp' AS source, 'survey_only' AS side, country FROM survey WHERE country NOT IN (SELECT country FROM gdp_names WHERE country IS NOT NULL)
UNION ALL
SELECT 'gdp', 'source_only', country FROM gdp_names WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM survey)
UNION ALL
SELECT 'wage' AS source, 'survey_only' AS side, country FROM survey WHERE country NOT IN (SELECT country FROM wage_names WHERE country IS NOT NULL)
UNION ALL
SELECT 'wage', 'source_only', country FROM wage_names WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM survey)
