-- Respondents and students per wave.
-- curated_tables to skills
SELECT surveyed_in, count(*) AS respondents, count(*) FILTER (WHERE job_title = 'Student') AS students,
       round_even(CAST(count(*) FILTER (WHERE job_title = 'Student') AS DOUBLE) / count(*) * 100 * 100, 0) / 100 AS student_pct FROM profile_g GROUP BY 1
