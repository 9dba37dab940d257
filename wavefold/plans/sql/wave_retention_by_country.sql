-- Panel members of each country in one wave who take part again in the next.
-- curated_tables to profile
linked AS (
  SELECT l.person_id, l.wave, i.id, p.country
  FROM panel_links l JOIN ids i ON l.wave = i.surveyed_in AND l.response_uid = i.response_uid LEFT JOIN profile p ON i.id = p.id),
members AS (
  SELECT person_id, wave, country FROM linked
  QUALIFY row_number() OVER (PARTITION BY person_id, wave ORDER BY id DESC) = 1)
SELECT a.country, a.wave AS from_wave, a.wave + 1 AS to_wave, count(*) AS members, count(b.person_id) AS retained,
       count(*) FILTER (WHERE a.country = b.country) AS retained_in_country,
       round_even(100.0 * count(b.person_id) / count(*), 2) AS retention_pct
FROM members a LEFT JOIN members b ON a.person_id = b.person_id AND b.wave = a.wave + 1
WHERE a.country IS NOT NULL AND a.wave < 2022
GROUP BY a.country, a.wave
