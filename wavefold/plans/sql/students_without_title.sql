-- 2022 respondents who said they are students and gave no job title.
-- curated_tables to titled
SELECT DISTINCT id, surveyed_in FROM long
WHERE surveyed_in = 2022 AND question_index = 'q5' AND response = 'Yes'
  AND id NOT IN (SELECT id FROM titled)
