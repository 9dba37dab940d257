-- Respondents combining Python with SQL, R with SQL, and all three, per wave.
-- curated_tables to skills
SELECT surveyed_in, count(*) AS respondents,
       count(*) FILTER (WHERE Python = 1 AND "SQL" = 1) AS python_sql, count(*) FILTER (WHERE R = 1 AND "SQL" = 1) AS r_sql,
       count(*) FILTER (WHERE Python = 1 AND R = 1 AND "SQL" = 1) AS python_r_sql,
       round_even(CAST(count(*) FILTER (WHERE Python = 1 AND "SQL" = 1) AS DOUBLE) / count(*) * 100 * 100, 0) / 100 AS python_sql_pct,
       round_even(CAST(count(*) FILTER (WHERE R = 1 AND "SQL" = 1) AS DOUBLE) / count(*) * 100 * 100, 0) / 100 AS r_sql_pct,
       round_even(CAST(count(*) FILTER (WHERE Python = 1 AND R = 1 AND "SQL" = 1) AS DOUBLE) / count(*) * 100 * 100, 0) / 100 AS python_r_sql_pct
FROM skills GROUP BY 1
