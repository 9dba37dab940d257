-- Free-text Other answers per question and wave: count, distinct texts, median length.
-- curated_tables to recoded
written AS (
  SELECT c.surveyed_in, m.question_index, c.cell AS response
  FROM cells c JOIN mapped m ON c.surveyed_in = m.wave AND c.column_code = m.column_code
  WHERE ends_with(c.column_code, '_other') AND c.cell <> 'Other')
SELECT surveyed_in, question_index, count(*) AS written_in, count(DISTINCT response) AS distinct_texts,
       median(length(response)) AS median_chars
FROM written GROUP BY 1, 2
