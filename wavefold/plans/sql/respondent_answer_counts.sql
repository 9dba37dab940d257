-- Answered cells (duration excluded) and distinct questions per respondent.
-- curated_tables to flags
SELECT i.id, i.surveyed_in, CAST(coalesce(c.n, 0) AS BIGINT) AS answered_cells, CAST(coalesce(c.q, 0) AS BIGINT) AS questions
FROM ids i LEFT JOIN (SELECT id, count(*) AS n, count(DISTINCT question_index) AS q FROM recoded GROUP BY id) c USING (id)
