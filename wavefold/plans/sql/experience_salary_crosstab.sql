-- Respondents per experience and salary bracket with both ranks.
-- curated_tables to skills
SELECT c.surveyed_in, c.coding_exp_years, c.salary, c.respondents, e.rank AS experience_rank, s.rank AS salary_rank FROM (
  SELECT surveyed_in, coding_exp_years, salary, count(*) AS respondents FROM profile_g
  WHERE coding_exp_years IS NOT NULL AND salary IS NOT NULL GROUP BY 1, 2, 3) c
LEFT JOIN exp_order e USING (coding_exp_years) LEFT JOIN salary_order s USING (salary)
