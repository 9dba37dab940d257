-- Share of each wave's respondents per country income tier.
-- curated_tables to skills
SELECT surveyed_in, gdp_group, respondents, round_even(CAST(respondents AS DOUBLE) / sum(respondents) OVER (PARTITION BY surveyed_in) * 100 * 100, 0) / 100 AS share_pct
FROM (SELECT p.surveyed_in, coalesce(w.gdp_group, 'none') AS gdp_group, count(*) AS respondents
      FROM profile_g p LEFT JOIN wage_floor w ON p.country = w.country GROUP BY 1, 2)
