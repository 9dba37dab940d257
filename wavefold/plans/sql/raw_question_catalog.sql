-- The raw mart's question table; 2022 codes are flattened to their first token.
WITH cat AS (
  SELECT wave, column_code, question_text,
         CASE WHEN len(string_split(column_code, '_')) = 1 THEN column_code
              ELSE string_split(column_code, '_')[1]
                   || CASE WHEN contains('abcdefghijklmnopqrstuvwxyz', string_split(column_code, '_')[2])
                           THEN string_split(column_code, '_')[2] ELSE '' END END AS question_code,
         CASE WHEN len(string_split(column_code, '_')) = 1 THEN 'Single Choice' ELSE 'Multiple selection' END
             AS question_type,
         CASE WHEN strpos(question_text, ' - ') > 0 THEN question_text[1:strpos(question_text, ' - ') - 1]
              ELSE question_text END AS stem
  FROM wave_columns)
SELECT DISTINCT
       CASE WHEN wave = 2022 THEN string_split(column_code, '_')[1] ELSE question_code END AS question_index,
       CASE WHEN wave = 2022 THEN (CASE WHEN strpos(column_code, '_') = 0 THEN 'Single Choice'
                                        ELSE 'Multiple selection' END)
            ELSE question_type END AS question_type,
       stem AS question_description,
       wave AS surveyed_in
FROM cat
