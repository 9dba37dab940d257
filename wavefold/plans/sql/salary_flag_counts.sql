-- Plausible and implausible salary answers per wave, split by reason.
-- curated_tables to skills
SELECT p.surveyed_in, count(*) FILTER (WHERE f.salary_group = 'correct_info') AS correct_info,
       count(*) FILTER (WHERE f.salary_group = 'wrong_info') AS wrong_info,
       count(*) FILTER (WHERE f.salary_group = 'wrong_info' AND f.salary_mean IS NULL) AS no_salary,
       count(*) FILTER (WHERE f.salary_group = 'wrong_info' AND f.salary_mean < 0.9 * f.annual_salary) AS too_low,
       count(*) FILTER (WHERE f.salary_group = 'wrong_info' AND f.salary_mean IS NOT NULL
                        AND NOT coalesce(f.salary_mean < 0.9 * f.annual_salary, false)) AS too_high
FROM flags f JOIN profile_g p USING (id) GROUP BY 1
