-- Job titles crossed with the work activities respondents tick, per wave.
-- curated_tables to skills
SELECT a.surveyed_in, a.job_title, a.activity, a.respondents, t.title_respondents,
       round_even(CAST(a.respondents AS DOUBLE) / t.title_respondents * 100 * 100, 0) / 100 AS share_pct FROM (
  SELECT p.surveyed_in, p.job_title, r.activity, count(*) AS respondents
  FROM profile_g p JOIN (SELECT DISTINCT id, response AS activity FROM recoded WHERE question_index = 'job_role') r USING (id)
  WHERE p.job_title IS NOT NULL GROUP BY 1, 2, 3) a
JOIN (SELECT surveyed_in, job_title, count(*) AS title_respondents FROM profile_g WHERE job_title IS NOT NULL GROUP BY 1, 2) t
  USING (surveyed_in, job_title)
