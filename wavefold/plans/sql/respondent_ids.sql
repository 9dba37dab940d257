-- Ordinal in export order within each wave and a dense global id, oldest wave first.
WITH people AS (
  SELECT DISTINCT 2020 AS surveyed_in, response_uid, submitted_at FROM wave2020_export
  UNION ALL SELECT DISTINCT 2021, response_uid, submitted_at FROM wave2021_export
  UNION ALL SELECT DISTINCT 2022, response_uid, submitted_at FROM wave2022_export),
numbered AS (
  SELECT surveyed_in, response_uid,
         row_number() OVER (PARTITION BY surveyed_in ORDER BY submitted_at, response_uid) AS ordinal
  FROM people),
sizes AS (
  SELECT surveyed_in, count(*) AS n FROM people GROUP BY surveyed_in),
bases AS (
  SELECT surveyed_in,
         coalesce(sum(n) OVER (ORDER BY surveyed_in ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base
  FROM sizes)
SELECT n.surveyed_in, n.response_uid, CAST(n.ordinal AS BIGINT) AS ordinal,
       CAST(b.base + n.ordinal - 1 AS BIGINT) AS id
FROM numbered n JOIN bases b USING (surveyed_in)
