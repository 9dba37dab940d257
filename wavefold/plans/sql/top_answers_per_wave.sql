-- The nine most frequent answers of each canonical question per wave.
-- curated_tables to recoded
canon AS (
  SELECT * FROM recoded WHERE question_index IN (SELECT name FROM question_crosswalk))
SELECT question_index, surveyed_in, rank, response, count FROM (
  SELECT question_index, surveyed_in, response, count(*) AS count,
         CAST(row_number() OVER (PARTITION BY question_index, surveyed_in ORDER BY count(*) DESC, response) AS INTEGER) AS rank
  FROM canon GROUP BY question_index, surveyed_in, response)
WHERE rank <= 9
