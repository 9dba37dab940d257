-- Question texts present in all three waves with each wave's smallest raw code.
-- raw_tables to aggregated
SELECT question_description,
       min(question_index) FILTER (WHERE surveyed_in = 2022) AS code_2022,
       min(question_index) FILTER (WHERE surveyed_in = 2021) AS code_2021,
       min(question_index) FILTER (WHERE surveyed_in = 2020) AS code_2020
FROM questions GROUP BY question_description
HAVING code_2022 IS NOT NULL AND code_2021 IS NOT NULL AND code_2020 IS NOT NULL
