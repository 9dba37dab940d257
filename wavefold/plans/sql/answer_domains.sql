-- Answers of recoded questions before and after the rule book, with row counts.
-- curated_tables to skills
SELECT question_index, stage, response, count(*) AS rows FROM (
  SELECT p.question_index, 'raw' AS stage, p.response FROM promoted p WHERE p.question_index IN (SELECT rule_set FROM rules)
  UNION ALL
  SELECT question_index, 'clean', response FROM recoded WHERE question_index IN (SELECT rule_set FROM rules))
GROUP BY 1, 2, 3
