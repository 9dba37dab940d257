-- All curated answers of respondents whose country is Taiwan.
-- curated_tables to skills
SELECT id, surveyed_in, question_index, response FROM recoded
WHERE id IN (SELECT id FROM recoded WHERE question_index = 'country' AND response = 'Taiwan')
