-- The raw mart: answer cells, the question table, answers and their counts.
WITH cells AS (
  SELECT DISTINCT * FROM (
    SELECT 2020 AS surveyed_in, response_uid, column_code, cell FROM (
      UNPIVOT (SELECT * EXCLUDE (submitted_at) FROM wave2020_export) ON COLUMNS(* EXCLUDE (response_uid))
      INTO NAME column_code VALUE cell)
    UNION ALL
    SELECT 2021, response_uid, column_code, cell FROM (
      UNPIVOT (SELECT * EXCLUDE (submitted_at) FROM wave2021_export) ON COLUMNS(* EXCLUDE (response_uid))
      INTO NAME column_code VALUE cell)
    UNION ALL
    SELECT 2022, response_uid, column_code, cell FROM (
      UNPIVOT (SELECT * EXCLUDE (submitted_at) FROM wave2022_export) ON COLUMNS(* EXCLUDE (response_uid))
      INTO NAME column_code VALUE cell))
  WHERE cell IS NOT NULL AND cell NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
        '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')),
catalog AS (
  SELECT wave, column_code,
         CASE WHEN len(string_split(column_code, '_')) = 1 THEN column_code
              ELSE string_split(column_code, '_')[1]
                   || CASE WHEN contains('abcdefghijklmnopqrstuvwxyz', string_split(column_code, '_')[2])
                           THEN string_split(column_code, '_')[2] ELSE '' END END AS question_code,
         CASE WHEN len(string_split(column_code, '_')) = 1 THEN 'Single Choice' ELSE 'Multiple selection' END
             AS question_type,
         CASE WHEN strpos(question_text, ' - ') > 0 THEN question_text[1:strpos(question_text, ' - ') - 1]
              ELSE question_text END AS stem
  FROM wave_columns),
raw_catalog AS (
  SELECT DISTINCT wave, column_code,
         CASE WHEN wave = 2022 THEN string_split(column_code, '_')[1] ELSE question_code END AS raw_index,
         CASE WHEN wave = 2022 THEN (CASE WHEN strpos(column_code, '_') = 0 THEN 'Single Choice'
                                          ELSE 'Multiple selection' END)
              ELSE question_type END AS raw_type,
         stem
  FROM catalog),
questions AS (
  SELECT DISTINCT raw_index AS question_index, raw_type AS question_type, stem AS question_description,
         wave AS surveyed_in FROM raw_catalog),
answers AS (
  SELECT c.surveyed_in AS responded_in, r.raw_index AS question_index, c.cell AS response
  FROM cells c JOIN (SELECT DISTINCT wave, column_code, raw_index FROM raw_catalog) r
    ON c.surveyed_in = r.wave AND c.column_code = r.column_code),
aggregated AS (
  SELECT q.surveyed_in, min((q.question_index, q.question_type)) AS m, q.question_description, a.response,
         count(*) AS response_count
  FROM answers a JOIN questions q ON a.responded_in = q.surveyed_in AND a.question_index = q.question_index
  GROUP BY q.surveyed_in, q.question_description, a.response)
