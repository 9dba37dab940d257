-- Median plausible salary midpoint per income tier and wave.
-- curated_tables to skills
SELECT p.surveyed_in, w.gdp_group, count(*) AS respondents, median(f.salary_mean) AS salary_median
FROM flags f JOIN profile_g p USING (id) JOIN wage_floor w ON f.country = w.country
WHERE f.salary_group = 'correct_info' AND w.gdp_group IS NOT NULL GROUP BY 1, 2
