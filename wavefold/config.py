"""Default parameters of the survey build.

Everything here is data about the questionnaire, not logic: the waves, the
missing-value tokens of the exports, the job titles that form the data-related
cohort and so on. Operators take these as arguments so another survey can pass
its own.
"""

from __future__ import annotations

# Survey years, oldest first. Respondent ids are dense in this order.
WAVES: tuple[int, ...] = (2020, 2021, 2022)

# Columns of every export that identify a submission rather than answer a question.
ID_COLUMNS: tuple[str, ...] = ("response_uid", "submitted_at")

# Names of the completion-time column in the exports (2020-2021, then 2022).
DURATION_COLUMNS: tuple[str, ...] = ("time_from_start_to_finish_seconds", "duration_in_seconds")

# Cell values that mean "not answered" (the default missing-value list of the
# CSV reader the exports were first loaded with). The test is exact: no trimming,
# no case folding, so " None" is a real answer.
NA_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A multi-select column code keeps its second token when that token is a
# substring of this alphabet: q35_b_part_1 -> q35b, q7_other -> q7.
SUB_QUESTION_ALPHABET = "abcdefghijklmnopqrstuvwxyz"

# Text that separates a question stem from the choice and option parts.
STEM_SEPARATOR = " - "
OPTION_SEPARATOR = " - Selected Choice - "

# Labels of the two question types in the question catalogs.
SINGLE_CHOICE = "Single Choice"
MULTIPLE_SELECTION = "Multiple selection"

# The crosswalk marks a question that a wave did not ask with this code.
NOT_ASKED = "-"

# 2022 asked "are you a student" separately; a "Yes" there becomes the job title
# "Student" for respondents who gave no title.
STUDENT_WAVE = 2022
STUDENT_SOURCE = ("q5", "Yes")
STUDENT_TARGET = ("job_title", "Student")

# Job titles that form the data-related cohort of the reports.
DATA_RELATED_TITLES: tuple[str, ...] = (
    "Business Analyst", "DBA/Database Engineer", "Data Administrator", "Data Analyst",
    "Data Architect", "Data Engineer", "Data Scientist", "Software Engineer",
)
DATA_RELATED = "Data-related"
EXCLUDED = "Exclude"

# Salary quality classes.
CORRECT_INFO = "correct_info"
WRONG_INFO = "wrong_info"

# Salary plausibility thresholds against the annual minimum wage: below
# LOW_FACTOR x floor is implausible, and so is above HIGH_FACTOR x floor with
# under MIN_YEARS_FOR_HIGH years of coding experience.
LOW_FACTOR = 0.9
HIGH_FACTOR = 2.5
MIN_YEARS_FOR_HIGH = 3.0

# Upper bound of an open salary bracket such as "1,000,000".
OPEN_SALARY_UPPER = 1_000_000

# Income tiers on GDP per head, in USD, and their labels (low, lower middle,
# upper middle, high). Exactly the top bound, or no GDP, is "Unknown".
TIER_LOW = "低收入"
TIER_LOWER_MIDDLE = "中低收入"
TIER_UPPER_MIDDLE = "中高收入"
TIER_HIGH = "高收入"
TIER_UNKNOWN = "Unknown"
TIER_BOUNDS: tuple[float, float, float] = (10000.0, 25000.0, 50000.0)
RICH_TIERS: tuple[str, ...] = (TIER_HIGH, TIER_UPPER_MIDDLE)

# GDP years carried on the country dimension; the tier uses the later one.
GDP_YEARS: tuple[int, int] = (2022, 2023)

# Minimum-wage source rows used for the wage floor.
WAGE_FROM_YEAR = 2022
WAGE_YEARS: tuple[int, ...] = (2022, 2023, 2024)
WAGE_LABEL = "Currency: Local currency"
WAGE_BASE_YEAR = 2022
MONTHS_PER_YEAR = 12

# Rule sets of the rule book that are not answer recodes.
GDP_ALIASES = "gdp_country"
WAGE_ALIASES = "wage_country"
CURRENCY_FALLBACK = "currency_fallback"

# Report categories: two questions move to other categories in the reports.
CATEGORY_OVERRIDES: dict[str, str] = {"industry": "work", "first_started_helpful": "resources"}

# Reports show this many answers per question, plus a remainder row.
TOP_K = 9
OTHER_LABEL = "other"

# Answer labels longer than this are shortened for display.
SHORT_LABEL_MAX = 12
SHORT_LABEL_KEEP = 10

# Salary report cut-off on the bracket midpoint, in USD.
MIN_REPORT_SALARY = 5000.0

# Country studied by the published findings.
DEFAULT_SEGMENT_COUNTRY = "Taiwan"

# The question that asks for the country of residence, per wave.
COUNTRY_CODES: dict[int, str] = {2020: "q3", 2021: "q3", 2022: "q4"}

# Wave-over-wave trend reports: topic -> question code per wave.
TREND_TOPICS: dict[str, dict[int, str]] = {
    "job_titles": {2020: "q5", 2021: "q5", 2022: "q23"},
    "job_tasks": {2020: "q23", 2021: "q24", 2022: "q28"},
    "languages": {2020: "q7", 2021: "q7", 2022: "q12"},
    "databases": {2020: "q29a", 2021: "q32a", 2022: "q35"},
    "visualization": {2020: "q14", 2021: "q14", 2022: "q15"},
    "ml_algorithms": {2020: "q17", 2021: "q17", 2022: "q18"},
}
