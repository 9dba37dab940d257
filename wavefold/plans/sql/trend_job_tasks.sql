-- The job tasks answers per wave, from the raw mart's answer counts.
-- raw_tables to aggregated
SELECT surveyed_in, m[2] AS question_type, response, CAST(response_count AS BIGINT) AS response_count
FROM aggregated
WHERE (surveyed_in = 2020 AND m[1] = 'q23') OR (surveyed_in = 2021 AND m[1] = 'q24') OR (surveyed_in = 2022 AND m[1] = 'q28')
ORDER BY surveyed_in, response_count
