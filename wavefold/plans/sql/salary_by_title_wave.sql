-- Median plausible salary midpoint and respondents per job title and wave.
-- curated_tables to skills
SELECT p.surveyed_in, p.job_title, count(*) AS respondents, median(s.salary_mean) AS salary_median
FROM profile_f p LEFT JOIN salary_order s ON p.salary = s.salary
WHERE p.salary_group = 'correct_info' AND p.job_title IS NOT NULL GROUP BY 1, 2
