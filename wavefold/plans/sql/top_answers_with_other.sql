-- The nine most frequent answers of each canonical question plus a remainder row.
-- curated_tables to recoded
canon AS (
  SELECT * FROM recoded WHERE question_index IN (SELECT name FROM question_crosswalk)),
ranked AS (
  SELECT question_index, response, count(*) AS count,
         row_number() OVER (PARTITION BY question_index ORDER BY count(*) DESC, response) AS rank
  FROM canon GROUP BY question_index, response)
SELECT question_index, CAST(rank AS INTEGER) AS rank, response, CAST(count AS BIGINT) AS count FROM ranked WHERE rank <= 9
UNION ALL
SELECT question_index, 10, 'other', CAST(sum(count) AS BIGINT) FROM ranked WHERE rank > 9 GROUP BY question_index
