"""Fixed facts about the catalogue text layout and the jobs' output formats.

These values define the file formats the jobs read and write, so they must
stay exactly as listed here.
"""

from __future__ import annotations

# A catalogue line has this many tab-separated fields.
N_FIELDS = 23

# 0-based positions of the fields the jobs read.
LANGUAGE_FIELD = 3
TITLE_FIELD = 4
REVENUE_FIELD = 8
VOTE_FIELD = 12
GENRES_FIELD = 13
YEAR_FIELD = 18

# Field 3 of a header line holds exactly this text.
HEADER_LANGUAGE = "original_language"

# Lower year bounds of release eras 1 to 5; years below the first are era 0.
ERA_BOUNDS = (1950, 1965, 1975, 1990, 2000)

# Display heading of each era 0 to 5, spacing exactly as the reports print it.
ERA_HEADINGS = (
    "anio < 1950",
    "anio >=1950 && anio < 1965",
    "anio >= 1965 && anio < 1975",
    "anio >= 1975 && anio < 1990",
    "anio >= 1990 && anio < 2000",
    "anio >= 2000",
)

# Text records of the two jobs' result files; the first places hold numbers.
STATS_RECORD = "CustomTuple{{year={}, voteMin={}, voteMax={}, revenueMax={}, revenueMin={}}}"
TITLE_STATS_RECORD = "CustomTuple1{{ media longuitud titulo={}, desviacion tipica={}}}"

# Start values of job 1's running extrema as originally written:
# the largest finite double for minima, the smallest positive double for maxima.
RUNNING_MIN_SEED = 1.7976931348623157e308
RUNNING_MAX_SEED = 4.9e-324

# Result files are named part-r-0000N, N being the era.
RESULT_FILE_PREFIX = "part-r-0000"

# Prefix of each numbered report line.
REPORT_LINE_PREFIX = "Linea "

JOB1 = "job1"
JOB2 = "job2"

# Rejection reasons, in the order the checks run.
REASON_ARITY = "arity"
REASON_HEADER = "header"
REASON_REVENUE = "revenue"
REASON_VOTE = "vote"
REASON_YEAR = "year"
KEPT = "kept"
