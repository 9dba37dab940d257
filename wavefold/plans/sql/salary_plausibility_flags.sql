-- Each respondent's salary checked against the country's annual minimum wage.
-- curated_tables to flags
SELECT * FROM flags
