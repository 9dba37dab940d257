-- Curated answer counts per question, answer and wave, with all-waves totals.
-- curated_tables to recoded
canon AS (
  SELECT * FROM recoded WHERE question_index IN (SELECT name FROM question_crosswalk))
SELECT question_index, response, surveyed_in, count(*) AS count FROM canon GROUP BY question_index, response, surveyed_in
UNION ALL
SELECT question_index, response, NULL, count(*) FROM canon GROUP BY question_index, response
