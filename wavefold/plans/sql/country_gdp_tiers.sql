-- Surveyed countries with region, GDP per head and income tier.
-- curated_tables to profile_g
gdp AS (
  SELECT coalesce(r.target, g.name) AS country,
         max(CASE WHEN lower(CAST(p.gdp_pcap AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE p.gdp_pcap END) FILTER (WHERE p.time = 2022) AS gpd_2022,
         max(CASE WHEN lower(CAST(p.gdp_pcap AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE p.gdp_pcap END) FILTER (WHERE p.time = 2023) AS gpd_2023
  FROM gdp_per_capita p JOIN geo_entities g ON p.country = g.country
  LEFT JOIN (SELECT source, target FROM rule_book WHERE rule_set = 'gdp_country') r ON g.name = r.source
  WHERE p.time IN (2022, 2023) GROUP BY 1),
tiers AS (
  SELECT s.country, cr.area, cr.name_zh, gdp.gpd_2022, gdp.gpd_2023,
         CASE WHEN gdp.gpd_2023 < 10000 THEN '低收入' WHEN gdp.gpd_2023 < 25000 THEN '中低收入'
              WHEN gdp.gpd_2023 < 50000 THEN '中高收入' WHEN gdp.gpd_2023 > 50000 THEN '高收入'
              ELSE 'Unknown' END AS gdp_group
  FROM (SELECT DISTINCT country FROM profile_g WHERE country IS NOT NULL) s
  LEFT JOIN country_regions cr ON s.country = cr.country
  LEFT JOIN gdp ON s.country = gdp.country)
SELECT country, area, name_zh, gpd_2022, gpd_2023, gdp_group FROM tiers
