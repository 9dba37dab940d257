-- The six trend reports of each country by itself.
-- raw_tables to questions
countries AS (
  SELECT surveyed_in, response_uid, cell AS country FROM cells
  WHERE column_code = CASE WHEN surveyed_in = 2022 THEN 'q4' ELSE 'q3' END),
aggregated AS (
  SELECT o.country, q.surveyed_in, min((q.question_index, q.question_type)) AS m, a.cell AS response, count(*) AS response_count
  FROM cells a JOIN countries o ON a.surveyed_in = o.surveyed_in AND a.response_uid = o.response_uid
  JOIN (SELECT DISTINCT wave, column_code, raw_index FROM raw_catalog) r ON a.surveyed_in = r.wave AND a.column_code = r.column_code
  JOIN questions q ON q.surveyed_in = r.wave AND q.question_index = r.raw_index
  GROUP BY o.country, q.surveyed_in, q.question_description, a.cell),
topics(topic, code_2020, code_2021, code_2022) AS (VALUES
  ('job_titles', 'q5', 'q5', 'q23'), ('job_tasks', 'q23', 'q24', 'q28'), ('languages', 'q7', 'q7', 'q12'),
  ('databases', 'q29a', 'q32a', 'q35'), ('visualization', 'q14', 'q14', 'q15'), ('ml_algorithms', 'q17', 'q17', 'q18'))
SELECT a.country, t.topic, a.surveyed_in, a.m[2] AS question_type, a.response, a.response_count
FROM aggregated a JOIN topics t
  ON a.m[1] = CASE a.surveyed_in WHEN 2020 THEN t.code_2020 WHEN 2021 THEN t.code_2021 ELSE t.code_2022 END
