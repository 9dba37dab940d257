-- Surveyed countries with incomplete enrichment and the missing fields in order.
-- curated_tables to skills
SELECT country, missing FROM (
  SELECT country, list_filter([CASE WHEN area IS NULL THEN 'area' END, CASE WHEN name_zh IS NULL THEN 'name_zh' END, CASE WHEN gpd_2022 IS NULL THEN 'gpd_2022' END, CASE WHEN gpd_2023 IS NULL THEN 'gpd_2023' END, CASE WHEN currency_unit IS NULL THEN 'currency_unit' END, CASE WHEN wage_2022 IS NULL THEN 'wage_2022' END, CASE WHEN usd_exchange_rate IS NULL THEN 'usd_exchange_rate' END, CASE WHEN minimum_wage_in_usd IS NULL THEN 'minimum_wage_in_usd' END, CASE WHEN annual_salary IS NULL THEN 'annual_salary' END], lambda x: x IS NOT NULL) AS missing FROM wage_floor) WHERE len(missing) > 0
