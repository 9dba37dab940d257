-- Non-null salary-check inputs per salary quality class.
-- curated_tables to skills
SELECT salary_group, count(id) AS id, count(country) AS country, count(coding_exp_years) AS coding_exp_years,
       count(salary) AS salary, count(annual_salary) AS annual_salary, count(salary_mean) AS salary_mean,
       count(coding_exp_years_mean) AS coding_exp_years_mean FROM flags GROUP BY 1
