-- Share of each tier's respondents using each programming language, per wave.
-- curated_tables to skills
SELECT u.surveyed_in, u.gdp_group, u.response, u.respondents, t.tier_respondents,
       round_even(CAST(u.respondents AS DOUBLE) / t.tier_respondents * 100 * 100, 0) / 100 AS share_pct FROM (
  SELECT p.surveyed_in, w.gdp_group, l.response, count(*) AS respondents
  FROM profile_g p JOIN wage_floor w ON p.country = w.country
  JOIN (SELECT DISTINCT id, response FROM recoded WHERE question_index = 'prog_lang') l USING (id) GROUP BY 1, 2, 3) u
JOIN (SELECT p.surveyed_in, w.gdp_group, count(*) AS tier_respondents FROM profile_g p JOIN wage_floor w ON p.country = w.country
      GROUP BY 1, 2) t USING (surveyed_in, gdp_group)
