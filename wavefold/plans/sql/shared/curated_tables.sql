-- The curated tables, each from those before it: answers, profile, dimensions, salary flags, skills.
WITH cells AS (
  SELECT DISTINCT * FROM (
    SELECT 2020 AS surveyed_in, response_uid, column_code, cell FROM (
      UNPIVOT (SELECT * EXCLUDE (submitted_at, time_from_start_to_finish_seconds) FROM wave2020_export) ON COLUMNS(* EXCLUDE (response_uid))
      INTO NAME column_code VALUE cell)
    UNION ALL
    SELECT 2021 AS surveyed_in, response_uid, column_code, cell FROM (
      UNPIVOT (SELECT * EXCLUDE (submitted_at, time_from_start_to_finish_seconds) FROM wave2021_export) ON COLUMNS(* EXCLUDE (response_uid))
      INTO NAME column_code VALUE cell)
    UNION ALL
    SELECT 2022 AS surveyed_in, response_uid, column_code, cell FROM (
      UNPIVOT (SELECT * EXCLUDE (submitted_at, duration_in_seconds) FROM wave2022_export) ON COLUMNS(* EXCLUDE (response_uid))
      INTO NAME column_code VALUE cell))
  WHERE cell IS NOT NULL AND cell NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')),
people AS (
  SELECT DISTINCT 2020 AS surveyed_in, response_uid, submitted_at FROM wave2020_export
  UNION ALL SELECT DISTINCT 2021, response_uid, submitted_at FROM wave2021_export
  UNION ALL SELECT DISTINCT 2022, response_uid, submitted_at FROM wave2022_export),
numbered AS (
  SELECT surveyed_in, response_uid,
         row_number() OVER (PARTITION BY surveyed_in ORDER BY submitted_at, response_uid) AS ordinal
  FROM people),
bases AS (
  SELECT surveyed_in,
         coalesce(sum(n) OVER (ORDER BY surveyed_in ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base
  FROM (SELECT surveyed_in, count(*) AS n FROM people GROUP BY surveyed_in)),
ids AS (
  SELECT n.surveyed_in, n.response_uid, CAST(b.base + n.ordinal - 1 AS BIGINT) AS id
  FROM numbered n JOIN bases b USING (surveyed_in)),
catalog AS (
  SELECT wave, column_code,
         CASE WHEN len(string_split(column_code, '_')) = 1 THEN column_code
              ELSE string_split(column_code, '_')[1]
                   || CASE WHEN contains('abcdefghijklmnopqrstuvwxyz', string_split(column_code, '_')[2])
                           THEN string_split(column_code, '_')[2] ELSE '' END END AS question_code,
         CASE WHEN len(string_split(column_code, '_')) = 1 THEN 'Single Choice' ELSE 'Multiple selection' END
             AS question_type,
         CASE WHEN strpos(question_text, ' - ') > 0 THEN question_text[1:strpos(question_text, ' - ') - 1]
              ELSE question_text END AS stem
  FROM wave_columns),
codes AS (
  SELECT 2020 AS wave, code_2020 AS code, name, question_type, category, sort_order FROM question_crosswalk
  UNION ALL SELECT 2021, code_2021, name, question_type, category, sort_order FROM question_crosswalk
  UNION ALL SELECT 2022, code_2022, name, question_type, category, sort_order FROM question_crosswalk),
names AS (
  SELECT wave, code, arg_min(name, (sort_order, name)) AS name
  FROM codes WHERE code IS NOT NULL AND code <> '-' GROUP BY wave, code),
mapped AS (
  SELECT c.wave, c.column_code, c.question_type, c.stem, coalesce(n.name, c.question_code) AS question_index
  FROM catalog c LEFT JOIN names n ON c.wave = n.wave AND c.question_code = n.code),
long AS (
  SELECT i.id, c.surveyed_in, c.response_uid, m.question_index, c.cell AS response
  FROM cells c JOIN ids i USING (surveyed_in, response_uid)
  JOIN mapped m ON c.surveyed_in = m.wave AND c.column_code = m.column_code),
titled AS (
  SELECT DISTINCT id FROM long WHERE surveyed_in = 2022 AND question_index = 'job_title'),
promoted AS (
  SELECT l.id, l.surveyed_in,
         CASE WHEN l.surveyed_in = 2022 AND l.question_index = 'q5' AND l.response = 'Yes' AND t.id IS NULL
              THEN 'job_title' ELSE l.question_index END AS question_index,
         CASE WHEN l.surveyed_in = 2022 AND l.question_index = 'q5' AND l.response = 'Yes' AND t.id IS NULL
              THEN 'Student' ELSE l.response END AS response,
         l.response AS raw_response
  FROM long l LEFT JOIN titled t ON l.id = t.id),
rules AS (
  SELECT rule_set, source, target FROM rule_book WHERE rule_set IN (SELECT name FROM question_crosswalk)),
recoded AS (
  SELECT p.id, p.surveyed_in, p.question_index, coalesce(r.target, p.response) AS response
  FROM promoted p LEFT JOIN rules r ON p.question_index = r.rule_set AND p.response = r.source),
profile AS (
  SELECT id, surveyed_in,
         max(response) FILTER (WHERE question_index = 'age') AS age,
         max(response) FILTER (WHERE question_index = 'gender') AS gender,
         max(response) FILTER (WHERE question_index = 'country') AS country,
         max(response) FILTER (WHERE question_index = 'education') AS education,
         max(response) FILTER (WHERE question_index = 'salary') AS salary,
         max(response) FILTER (WHERE question_index = 'job_title') AS job_title,
         max(response) FILTER (WHERE question_index = 'company_size') AS company_size,
         max(response) FILTER (WHERE question_index = 'ds_team_size') AS ds_team_size,
         max(response) FILTER (WHERE question_index = 'company_uses_ml') AS company_uses_ml,
         max(response) FILTER (WHERE question_index = 'coding_exp_years') AS coding_exp_years,
         max(response) FILTER (WHERE question_index = 'ml_exp') AS ml_exp,
         max(response) FILTER (WHERE question_index = 'tup_usage_count') AS tup_usage_count,
         max(response) FILTER (WHERE question_index = 'industry') AS industry
  FROM recoded GROUP BY id, surveyed_in),
profile_g AS (
  SELECT *, CASE WHEN job_title IN ('Business Analyst', 'DBA/Database Engineer', 'Data Administrator', 'Data Analyst', 'Data Architect', 'Data Engineer', 'Data Scientist', 'Software Engineer') THEN 'Data-related' ELSE 'Exclude' END AS job_title_group FROM profile),
salary_means AS (
  SELECT salary,
         CASE WHEN regexp_full_match(string_split(replace(salary, ',', ''), '-')[1], '[0-9]+')
                   AND (len(string_split(replace(salary, ',', ''), '-')) = 1
                        OR regexp_full_match(string_split(replace(salary, ',', ''), '-')[2], '[0-9]+'))
              THEN (CAST(string_split(replace(salary, ',', ''), '-')[1] AS BIGINT)
                    + CASE WHEN len(string_split(replace(salary, ',', ''), '-')) = 1 THEN 1000000
                           ELSE CAST(string_split(replace(salary, ',', ''), '-')[2] AS BIGINT) END) / 2.0
         END AS salary_mean
  FROM (SELECT DISTINCT salary FROM profile_g WHERE salary IS NOT NULL)),
salary_order AS (
  SELECT CAST(row_number() OVER (ORDER BY salary_mean ASC NULLS LAST, salary) - 1 AS INTEGER) AS rank,
         salary, salary_mean FROM salary_means),
exp_kept AS (
  SELECT coding_exp_years, regexp_replace(coding_exp_years, '[^0-9.\-]', '', 'g') AS kept
  FROM (SELECT DISTINCT coding_exp_years FROM profile_g WHERE coding_exp_years IS NOT NULL)),
exp_means AS (
  SELECT coding_exp_years,
         CASE WHEN len(string_split(kept, '-')) = 2
                   THEN (TRY_CAST(string_split(kept, '-')[1] AS DOUBLE) + TRY_CAST(string_split(kept, '-')[2] AS DOUBLE)) / 2
              WHEN len(string_split(kept, '-')) = 1 AND kept = '' THEN 0.0
              WHEN len(string_split(kept, '-')) = 1 THEN TRY_CAST(kept AS DOUBLE) END AS coding_exp_years_mean
  FROM exp_kept),
exp_order AS (
  SELECT coding_exp_years, coding_exp_years_mean,
         CASE WHEN coding_exp_years_mean IS NOT NULL THEN
           CAST(floor(rank() OVER (ORDER BY coding_exp_years_mean ASC NULLS LAST)
                      + (count(*) OVER (PARTITION BY coding_exp_years_mean) - 1) / 2.0) AS INTEGER) END AS rank
  FROM exp_means),
gdp AS (
  SELECT coalesce(r.target, g.name) AS country,
         max(CASE WHEN lower(CAST(p.gdp_pcap AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE p.gdp_pcap END) FILTER (WHERE p.time = 2022) AS gpd_2022,
         max(CASE WHEN lower(CAST(p.gdp_pcap AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE p.gdp_pcap END) FILTER (WHERE p.time = 2023) AS gpd_2023
  FROM gdp_per_capita p JOIN geo_entities g ON p.country = g.country
  LEFT JOIN (SELECT source, target FROM rule_book WHERE rule_set = 'gdp_country') r ON g.name = r.source
  WHERE p.time IN (2022, 2023) GROUP BY 1),
tiers AS (
  SELECT s.country, cr.area, cr.name_zh, gdp.gpd_2022, gdp.gpd_2023,
         CASE WHEN gdp.gpd_2023 < 10000 THEN '低收入' WHEN gdp.gpd_2023 < 25000 THEN '中低收入'
              WHEN gdp.gpd_2023 < 50000 THEN '中高收入' WHEN gdp.gpd_2023 > 50000 THEN '高收入'
              ELSE 'Unknown' END AS gdp_group
  FROM (SELECT DISTINCT country FROM profile_g WHERE country IS NOT NULL) s
  LEFT JOIN country_regions cr ON s.country = cr.country
  LEFT JOIN gdp ON s.country = gdp.country),
wage_rows AS (
  SELECT coalesce(r.target, w.ref_area_label) AS country, w.time,
         CASE WHEN lower(CAST(w.obs_value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE w.obs_value END AS obs_value,
         replace(replace(list_filter(string_split(w.note_indicator_label, ' '),
                                     lambda t: starts_with(t, '(') AND length(t) < 6)[1], '(', ''), ')', '') AS currency_unit
  FROM minimum_wages w
  LEFT JOIN (SELECT source, target FROM rule_book WHERE rule_set = 'wage_country') r ON w.ref_area_label = r.source
  WHERE w.time >= 2022 AND w.classif1_label = 'Currency: Local currency'),
per_currency AS (
  SELECT country, currency_unit,
         max(obs_value) FILTER (WHERE time = 2022) AS wage_2022,
         max(obs_value) FILTER (WHERE time = 2023) AS wage_2023,
         max(obs_value) FILTER (WHERE time = 2024) AS wage_2024
  FROM wage_rows WHERE currency_unit IS NOT NULL GROUP BY country, currency_unit),
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country
                                              ORDER BY wage_2022 IS NULL, currency_unit) AS pick FROM per_currency)
  WHERE pick = 1),
floor0 AS (
  SELECT t.*, coalesce(c.currency_unit, fb.target) AS currency_unit, c.wage_2022, c.wage_2023, c.wage_2024,
         u.usd_per_unit AS usd_exchange_rate, c.wage_2022 * u.usd_per_unit AS minimum_wage_in_usd,
         c.wage_2022 * u.usd_per_unit * 12.0 AS annual0
  FROM tiers t LEFT JOIN chosen c ON t.country = c.country
  LEFT JOIN (SELECT source, target FROM rule_book WHERE rule_set = 'currency_fallback') fb ON t.country = fb.source
  LEFT JOIN usd_rates u ON coalesce(c.currency_unit, fb.target) = u.currency_unit),
wage_floor AS (
  SELECT country, area, name_zh, gpd_2022, gpd_2023, gdp_group, currency_unit, wage_2022, wage_2023, wage_2024,
         usd_exchange_rate, minimum_wage_in_usd,
         CASE WHEN annual0 IS NOT NULL THEN annual0
              WHEN area IS NOT NULL THEN coalesce(avg(annual0) OVER (PARTITION BY area, gdp_group),
                                                  avg(annual0) OVER (PARTITION BY gdp_group)) END AS annual_salary
  FROM floor0),
flags AS (
  SELECT p.id, p.country, p.coding_exp_years, p.salary, w.annual_salary, s.salary_mean,
         coalesce(e.coding_exp_years_mean, 0.0) AS coding_exp_years_mean,
         CASE WHEN s.salary_mean IS NULL
                   OR coalesce(s.salary_mean < 0.9 * w.annual_salary, false)
                   OR coalesce(s.salary_mean > 2.5 * w.annual_salary
                               AND coalesce(e.coding_exp_years_mean, 0.0) < 3, false)
              THEN 'wrong_info' ELSE 'correct_info' END AS salary_group
  FROM profile_g p LEFT JOIN wage_floor w ON p.country = w.country
  LEFT JOIN salary_order s ON p.salary = s.salary
  LEFT JOIN exp_order e ON p.coding_exp_years = e.coding_exp_years),
profile_f AS (
  SELECT p.*, f.salary_group FROM profile_g p JOIN flags f USING (id)),
cats AS (
  SELECT name AS question_index, display_name,
         CASE WHEN name = 'industry' THEN 'work' WHEN name = 'first_started_helpful' THEN 'resources'
              ELSE category END AS category FROM question_crosswalk),
breakdown AS (
  SELECT c.category, r.question_index, c.display_name, r.surveyed_in, r.response, count(*) AS count
  FROM recoded r JOIN cats c USING (question_index) JOIN profile_f p USING (id)
  WHERE p.job_title_group = 'Data-related'
    AND NOT (r.question_index = 'salary' AND p.salary_group = 'wrong_info')
  GROUP BY ALL),
denoms AS (
  SELECT surveyed_in, count(*) AS respondents, count(*) FILTER (WHERE salary_group = 'correct_info') AS salary_respondents
  FROM profile_f WHERE job_title_group = 'Data-related' GROUP BY GROUPING SETS ((surveyed_in), ())),
earning AS (
  SELECT p.*, w.area, s.salary_mean, e.coding_exp_years_mean AS exp_mean, e.rank AS exp_rank
  FROM profile_f p JOIN wage_floor w ON p.country = w.country
  LEFT JOIN salary_order s ON p.salary = s.salary LEFT JOIN exp_order e ON p.coding_exp_years = e.coding_exp_years
  WHERE p.salary_group = 'correct_info' AND p.job_title_group = 'Data-related' AND w.gdp_group IN ('高收入', '中高收入')),
skills AS (
  SELECT a.id, a.surveyed_in,
         CAST(coalesce(max(CASE WHEN l.response = 'Python' THEN 1 ELSE 0 END), 0) AS INTEGER) AS Python,
         CAST(coalesce(max(CASE WHEN l.response = 'R' THEN 1 ELSE 0 END), 0) AS INTEGER) AS R,
         CAST(coalesce(max(CASE WHEN l.response = 'SQL' THEN 1 ELSE 0 END), 0) AS INTEGER) AS "SQL",
         CAST(count(l.response) AS INTEGER) AS count
  FROM (SELECT DISTINCT id, surveyed_in FROM recoded) a
  LEFT JOIN (SELECT DISTINCT id, response FROM recoded WHERE question_index = 'prog_lang') l USING (id)
  GROUP BY a.id, a.surveyed_in)
