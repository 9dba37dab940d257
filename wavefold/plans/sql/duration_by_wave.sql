-- Completion time per wave over respondents: count, answered, min, exact median, max.
WITH d AS (
  SELECT DISTINCT 2020 AS surveyed_in, response_uid, time_from_start_to_finish_seconds AS v FROM wave2020_export
  UNION ALL SELECT DISTINCT 2021, response_uid, time_from_start_to_finish_seconds FROM wave2021_export
  UNION ALL SELECT DISTINCT 2022, response_uid, duration_in_seconds FROM wave2022_export),
s AS (SELECT surveyed_in, CASE WHEN regexp_full_match(v, '[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS seconds FROM d)
SELECT surveyed_in, count(*) AS respondents, count(seconds) AS with_duration, min(seconds) AS min_seconds,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds FROM s GROUP BY surveyed_in
