-- Data-related cohort size per wave and over all waves.
-- curated_tables to skills
SELECT surveyed_in, respondents, salary_respondents FROM denoms
