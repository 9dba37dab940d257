-- Pay of each skill's users against others of the same wave, country and coding experience.
-- curated_tables to skills
paid AS (
  SELECT p.id, p.surveyed_in, p.country, p.coding_exp_years, s.salary_mean AS pay
  FROM profile_f p JOIN salary_order s ON p.salary = s.salary WHERE p.salary_group = 'correct_info'),
given AS (
  SELECT DISTINCT r.id, r.question_index, r.response FROM recoded r
  JOIN question_crosswalk c ON c.name = r.question_index AND c.category = 'skills' AND c.question_type = 'M'),
used AS (
  SELECT k.question_index, k.response, p.surveyed_in, p.country, p.coding_exp_years,
         avg(p.pay) FILTER (WHERE u.id IS NOT NULL) AS with_it, avg(p.pay) FILTER (WHERE u.id IS NULL) AS without_it,
         count(u.id) AS users, count(*) - count(u.id) AS non_users
  FROM (SELECT DISTINCT question_index, response FROM given) k
  JOIN (SELECT DISTINCT id, question_index FROM given) a USING (question_index)
  JOIN paid p ON p.id = a.id
  LEFT JOIN given u ON u.id = a.id AND u.question_index = k.question_index AND u.response = k.response
  GROUP BY ALL)
SELECT question_index, response, sum((with_it - without_it) * users) / sum(users) AS premium_usd, sum(users)::BIGINT AS users,
       sum(non_users)::BIGINT AS non_users, count(*) AS strata
FROM used WHERE users > 0 AND non_users > 0 GROUP BY 1, 2
