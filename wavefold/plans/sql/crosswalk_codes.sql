-- The crosswalk as one row per wave and asked question.
WITH codes AS (
  SELECT 2020 AS wave, code_2020 AS code, name, question_type, category, sort_order FROM question_crosswalk
  UNION ALL SELECT 2021, code_2021, name, question_type, category, sort_order FROM question_crosswalk
  UNION ALL SELECT 2022, code_2022, name, question_type, category, sort_order FROM question_crosswalk)
SELECT wave, code, name, question_type, category, sort_order FROM codes WHERE code IS NOT NULL AND code <> '-'
