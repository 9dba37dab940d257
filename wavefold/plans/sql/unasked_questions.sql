-- Canonical questions a wave did not ask.
WITH codes AS (
  SELECT 2020 AS wave, code_2020 AS code, name, question_type, category, sort_order FROM question_crosswalk
  UNION ALL SELECT 2021, code_2021, name, question_type, category, sort_order FROM question_crosswalk
  UNION ALL SELECT 2022, code_2022, name, question_type, category, sort_order FROM question_crosswalk)
SELECT wave, name, question_type FROM codes WHERE code IS NULL OR code = '-'
