"""Reference SQL stating what the catalogue queries return, for checking them.

Each constant is a complete DuckDB query over the stored tables registered as
views under their names (``movie_lines``, ``upload_files``, ``output_lines``). They are written
independently of the Spark plans, as plain SQL over the whole tables, and the
tests compare each query's result with its statement here. Hex floats and
``d``/``f`` suffixed numbers are accepted by the pattern but read only after
the suffix is dropped, which covers the suffixed decimals the catalogue holds.
"""

from __future__ import annotations

# Lines of the visible catalogue files.
_VISIBLE_CATALOG = r"""
visible AS (
    SELECT file_name, byte_offset, value
    FROM movie_lines
    WHERE NOT starts_with(regexp_extract(file_name, '[^/]*$'), '_')
      AND NOT starts_with(regexp_extract(file_name, '[^/]*$'), '.')
)"""

# Both jobs' verdicts and typed fields of the lines in `visible`.
_VERDICT_STEPS = r""",
typed AS (
    SELECT file_name, byte_offset, value, len(f) AS n_fields,
           f[4] AS language, f[5] AS title, f[9] AS raw_revenue, f[13] AS raw_vote, f[19] AS raw_year
    FROM (SELECT *, string_split(value, chr(9)) AS f FROM visible)
),
checked AS (
    SELECT *,
        regexp_full_match(raw_revenue, '[\x00-\x20]*[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)[\x00-\x20]*') AS revenue_ok,
        regexp_full_match(raw_vote, '[\x00-\x20]*[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)[\x00-\x20]*') AS vote_ok,
        regexp_full_match(raw_year, '[+-]?[0-9]+') AND TRY_CAST(raw_year AS INTEGER) IS NOT NULL AS year_ok
    FROM typed
),
verdicts AS (
    SELECT file_name, byte_offset, value, n_fields, language, title,
        TRY_CAST(regexp_replace(trim(raw_revenue), '[dDfF]$', '') AS DOUBLE) AS revenue,
        TRY_CAST(regexp_replace(trim(raw_vote), '[dDfF]$', '') AS DOUBLE) AS vote,
        TRY_CAST(raw_year AS INTEGER) AS year,
        CASE WHEN TRY_CAST(raw_year AS INTEGER) < 1950 THEN 0
             WHEN TRY_CAST(raw_year AS INTEGER) < 1965 THEN 1
             WHEN TRY_CAST(raw_year AS INTEGER) < 1975 THEN 2
             WHEN TRY_CAST(raw_year AS INTEGER) < 1990 THEN 3
             WHEN TRY_CAST(raw_year AS INTEGER) < 2000 THEN 4
             ELSE 5 END AS era,
        length(regexp_replace(title, '[\x{10000}-\x{10FFFF}]', 'xx', 'g')) AS title_length,
        CASE WHEN n_fields <> 23 THEN 'arity'
             WHEN language = 'original_language' THEN 'header'
             WHEN NOT revenue_ok THEN 'revenue'
             WHEN NOT vote_ok THEN 'vote'
             WHEN NOT year_ok THEN 'year' END AS reason_job1,
        CASE WHEN n_fields <> 23 THEN 'arity'
             WHEN language = 'original_language' THEN 'header'
             WHEN NOT year_ok THEN 'year' END AS reason_job2
    FROM checked
),
job1 AS (SELECT * FROM verdicts WHERE reason_job1 IS NULL),
job2 AS (SELECT * FROM verdicts WHERE reason_job2 IS NULL)
"""

# Visible catalogue lines with both jobs' verdicts and typed fields.
VERDICTS = "\nWITH " + _VISIBLE_CATALOG + _VERDICT_STEPS

SCAN_VISIBLE_LINES = VERDICTS + "SELECT file_name, byte_offset, value FROM visible"

SPLIT_FIELDS = VERDICTS + """
SELECT file_name, byte_offset, string_split(value, chr(9)) AS fields,
       CAST(len(string_split(value, chr(9))) AS INTEGER) AS n_fields
FROM visible"""

LINES_WITH_23_FIELDS = VERDICTS + "SELECT file_name, byte_offset, value FROM verdicts WHERE n_fields = 23"

DATA_LINES = VERDICTS + """
SELECT file_name, byte_offset, value FROM verdicts
WHERE n_fields = 23 AND language <> 'original_language'"""

PARSED_MEASURES = VERDICTS + "SELECT file_name, byte_offset, language, revenue, vote, year FROM job1"

PARSED_TITLES = VERDICTS + "SELECT file_name, byte_offset, language, title, year FROM job2"

REJECTED_LINES_JOB1 = VERDICTS + """
SELECT file_name, byte_offset, value, reason_job1 AS reason FROM verdicts WHERE reason_job1 IS NOT NULL"""

REJECTED_LINES_JOB2 = VERDICTS + """
SELECT file_name, byte_offset, value, reason_job2 AS reason FROM verdicts WHERE reason_job2 IS NOT NULL"""

REJECTION_SUMMARY = VERDICTS + """
SELECT file_name, job, reason, count(*) AS n_lines FROM (
    SELECT file_name, 'job1' AS job, coalesce(reason_job1, 'kept') AS reason FROM verdicts
    UNION ALL
    SELECT file_name, 'job2' AS job, coalesce(reason_job2, 'kept') AS reason FROM verdicts
) GROUP BY file_name, job, reason"""

MOVIE_ERAS = VERDICTS + """
SELECT file_name, byte_offset, year, era,
       ['anio < 1950', 'anio >=1950 && anio < 1965', 'anio >= 1965 && anio < 1975',
        'anio >= 1975 && anio < 1990', 'anio >= 1990 && anio < 2000', 'anio >= 2000'][era + 1] AS era_label
FROM job2"""

TITLE_LENGTHS = VERDICTS + """
SELECT file_name, byte_offset, language, era, CAST(title_length AS INTEGER) AS title_length FROM job2"""

GROUP_COUNTS = VERDICTS + "SELECT era, language, count(*) AS n_movies FROM job1 GROUP BY era, language"

# Job 1: mean year, vote and revenue ranges per era and language.
JOB1_STATS = VERDICTS + """
SELECT era, language, avg(year) AS year_avg,
       min(CASE WHEN NOT isnan(vote) THEN vote END) AS vote_min,
       max(CASE WHEN NOT isnan(vote) THEN vote END) AS vote_max,
       min(CASE WHEN NOT isnan(revenue) THEN revenue END) AS revenue_min,
       max(CASE WHEN NOT isnan(revenue) THEN revenue END) AS revenue_max
FROM job1 GROUP BY era, language"""

SORTED_JOB1_STATS = JOB1_STATS + "\nORDER BY era, language"

# Job 1 per catalogue file, era and language.
JOB1_STATS_BY_FILE = VERDICTS + """
SELECT file_name, era, language, avg(year) AS year_avg,
       min(CASE WHEN NOT isnan(vote) THEN vote END) AS vote_min,
       max(CASE WHEN NOT isnan(vote) THEN vote END) AS vote_max,
       min(CASE WHEN NOT isnan(revenue) THEN revenue END) AS revenue_min,
       max(CASE WHEN NOT isnan(revenue) THEN revenue END) AS revenue_max
FROM job1 GROUP BY file_name, era, language"""

# Job 2: mean and population deviation of title length per era and language.
JOB2_STATS = VERDICTS + """
SELECT era, language, CAST(sum(title_length) AS DOUBLE) / count(*) AS title_len_avg,
       sqrt(CAST(sum(title_length * title_length) * count(*) - sum(title_length) * sum(title_length) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * count(*))) AS title_len_stddev
FROM job2 GROUP BY era, language"""

FOLDED_ERA_STATS = VERDICTS + """
SELECT era % 3 AS era_folded, language, avg(year) AS year_avg,
       min(CASE WHEN NOT isnan(vote) THEN vote END) AS vote_min,
       max(CASE WHEN NOT isnan(vote) THEN vote END) AS vote_max,
       min(CASE WHEN NOT isnan(revenue) THEN revenue END) AS revenue_min,
       max(CASE WHEN NOT isnan(revenue) THEN revenue END) AS revenue_max
FROM job1 GROUP BY era % 3, language"""

CUSTOM_ERA_STATS = VERDICTS + """
SELECT CASE WHEN year < 1960 THEN 0 WHEN year < 1980 THEN 1 WHEN year < 2000 THEN 2
            WHEN year < 2010 THEN 3 WHEN year < 2020 THEN 4 ELSE 5 END AS era,
       language, avg(year) AS year_avg,
       min(CASE WHEN NOT isnan(vote) THEN vote END) AS vote_min,
       max(CASE WHEN NOT isnan(vote) THEN vote END) AS vote_max,
       min(CASE WHEN NOT isnan(revenue) THEN revenue END) AS revenue_min,
       max(CASE WHEN NOT isnan(revenue) THEN revenue END) AS revenue_max
FROM job1 GROUP BY 1, language"""

_BOTH_JOBS = """
    count(*) FILTER (WHERE reason_job1 IS NULL) AS n_movies,
    avg(year) FILTER (WHERE reason_job1 IS NULL) AS year_avg,
    min(vote) FILTER (WHERE reason_job1 IS NULL AND NOT isnan(vote)) AS vote_min,
    max(vote) FILTER (WHERE reason_job1 IS NULL AND NOT isnan(vote)) AS vote_max,
    min(revenue) FILTER (WHERE reason_job1 IS NULL AND NOT isnan(revenue)) AS revenue_min,
    max(revenue) FILTER (WHERE reason_job1 IS NULL AND NOT isnan(revenue)) AS revenue_max,
    count(*) AS n_titles,
    CAST(sum(title_length) AS DOUBLE) / count(*) AS title_len_avg,
    sqrt(CAST(sum(title_length * title_length) * count(*) - sum(title_length) * sum(title_length) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * count(*))) AS title_len_stddev"""

# Both jobs per era and language; job 1's columns NULL where it keeps no line.
ERA_LANGUAGE_PROFILE = VERDICTS + """
SELECT era, language, CASE WHEN n_movies > 0 THEN n_movies END AS n_movies,
       year_avg, vote_min, vote_max, revenue_min, revenue_max, n_titles, title_len_avg, title_len_stddev
FROM (SELECT era, language, """ + _BOTH_JOBS + """
      FROM job2 GROUP BY era, language)"""

LANGUAGE_STATS_ALL_ERAS = VERDICTS + """
SELECT language, CASE WHEN n_movies > 0 THEN n_movies END AS n_movies,
       year_avg, vote_min, vote_max, revenue_min, revenue_max, n_titles, title_len_avg, title_len_stddev
FROM (SELECT language, """ + _BOTH_JOBS + """
      FROM job2 GROUP BY language)"""

ERA_TOTALS = VERDICTS + """
SELECT era,
    count(*) FILTER (WHERE reason_job1 IS NULL) AS n_movies,
    count(DISTINCT language) FILTER (WHERE reason_job1 IS NULL) AS n_languages,
    avg(year) FILTER (WHERE reason_job1 IS NULL) AS year_avg,
    min(vote) FILTER (WHERE reason_job1 IS NULL AND NOT isnan(vote)) AS vote_min,
    max(vote) FILTER (WHERE reason_job1 IS NULL AND NOT isnan(vote)) AS vote_max,
    min(revenue) FILTER (WHERE reason_job1 IS NULL AND NOT isnan(revenue)) AS revenue_min,
    max(revenue) FILTER (WHERE reason_job1 IS NULL AND NOT isnan(revenue)) AS revenue_max,
    count(*) AS n_titles, CAST(sum(title_length) AS DOUBLE) / count(*) AS title_len_avg,
       sqrt(CAST(sum(title_length * title_length) * count(*) - sum(title_length) * sum(title_length) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * count(*))) AS title_len_stddev
FROM job2 GROUP BY era"""

# Job 1 as originally written: extrema carried over earlier languages, from seeds.
JOB1_RUNNING_EXTREMA = VERDICTS + """,
stats AS (
    SELECT era, language, avg(year) AS year_avg,
           min(CASE WHEN NOT isnan(vote) THEN vote END) AS vote_min,
           max(CASE WHEN NOT isnan(vote) THEN vote END) AS vote_max,
           min(CASE WHEN NOT isnan(revenue) THEN revenue END) AS revenue_min,
           max(CASE WHEN NOT isnan(revenue) THEN revenue END) AS revenue_max
    FROM job1 GROUP BY era, language
)
SELECT era, language, year_avg,
    least(min(vote_min) OVER w, 1.7976931348623157e308) AS vote_min,
    greatest(max(vote_max) OVER w, 4.9e-324) AS vote_max,
    least(min(revenue_min) OVER w, 1.7976931348623157e308) AS revenue_min,
    greatest(max(revenue_max) OVER w, 4.9e-324) AS revenue_max
FROM stats
WINDOW w AS (PARTITION BY era ORDER BY language ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

# Job 2 as originally written: each deviation carried into the next language.
JOB2_CARRIED_DEVIATION = "\nWITH RECURSIVE " + _VISIBLE_CATALOG + _VERDICT_STEPS + """,
groups AS (
    SELECT era, language, count(*) AS n, CAST(sum(title_length) AS DOUBLE) / count(*) AS m,
           sqrt(CAST(sum(title_length * title_length) * count(*) - sum(title_length) * sum(title_length) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * count(*))) AS s,
           row_number() OVER (PARTITION BY era ORDER BY language) AS rn
    FROM job2 GROUP BY era, language
),
carried AS (
    SELECT era, rn, language, m AS title_len_avg, s AS title_len_stddev FROM groups WHERE rn = 1
    UNION ALL
    SELECT g.era, g.rn, g.language, g.m + c.title_len_stddev / g.n,
           sqrt(g.s * g.s + (c.title_len_stddev / g.n) * (c.title_len_stddev / g.n))
    FROM carried c JOIN groups g ON g.era = c.era AND g.rn = c.rn + 1
)
SELECT era, language, title_len_avg, title_len_stddev FROM carried"""

ERA_RESULTS_READBACK = """
SELECT run_id, line_no,
       CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, 1, strpos(value, chr(9)) - 1) ELSE value END AS language,
       CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, strpos(value, chr(9)) + 1) END AS record
FROM output_lines
WHERE suffix(file_name, 'part-r-00005')"""

_NUM = r"([+-]?(?:NaN|Infinity|[0-9]*\.?[0-9]+(?:[eE][+-]?[0-9]+)?))"
_JOB1_RECORD = r"CustomTuple\{year=" + _NUM + ", voteMin=" + _NUM + ", voteMax=" + _NUM + ", revenueMax=" + _NUM + ", revenueMin=" + _NUM + r"\}"
_JOB2_RECORD = r"CustomTuple1\{ media longuitud titulo=" + _NUM + ", desviacion tipica=" + _NUM + r"\}"

PARSED_RESULT_RECORDS = (
    """
WITH split AS (
    SELECT run_id, TRY_CAST(regexp_extract(file_name, 'part-r-0000([0-9])$', 1) AS INTEGER) AS era, line_no, job,
           CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, 1, strpos(value, chr(9)) - 1) ELSE value END AS language,
           CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, strpos(value, chr(9)) + 1) END AS record
    FROM output_lines
),
m AS (
    SELECT *, job = 'job1' AND regexp_full_match(record, '"""
    + _JOB1_RECORD
    + """') AS ok1,
              job = 'job2' AND regexp_full_match(record, '"""
    + _JOB2_RECORD
    + """') AS ok2
    FROM split
)
SELECT run_id, era, line_no, job, language,
    CASE WHEN ok1 THEN TRY_CAST(regexp_extract(record, '"""
    + _JOB1_RECORD
    + """', 1) AS DOUBLE) END AS year_avg,
    CASE WHEN ok1 THEN TRY_CAST(regexp_extract(record, '"""
    + _JOB1_RECORD
    + """', 2) AS DOUBLE) END AS vote_min,
    CASE WHEN ok1 THEN TRY_CAST(regexp_extract(record, '"""
    + _JOB1_RECORD
    + """', 3) AS DOUBLE) END AS vote_max,
    CASE WHEN ok1 THEN TRY_CAST(regexp_extract(record, '"""
    + _JOB1_RECORD
    + """', 5) AS DOUBLE) END AS revenue_min,
    CASE WHEN ok1 THEN TRY_CAST(regexp_extract(record, '"""
    + _JOB1_RECORD
    + """', 4) AS DOUBLE) END AS revenue_max,
    CASE WHEN ok2 THEN TRY_CAST(regexp_extract(record, '"""
    + _JOB2_RECORD
    + """', 1) AS DOUBLE) END AS title_len_avg,
    CASE WHEN ok2 THEN TRY_CAST(regexp_extract(record, '"""
    + _JOB2_RECORD
    + """', 2) AS DOUBLE) END AS title_len_stddev
FROM m"""
)

RESULTS_FOLDER_REPORT = """
WITH lines AS (
    SELECT run_id, CAST(regexp_extract(file_name, 'part-r-0000([0-9])$', 1) AS INTEGER) AS era, line_no, value
    FROM output_lines WHERE regexp_matches(file_name, 'part-r-0000[0-9]$')
),
headings AS (
    SELECT r.run_id, CAST(e.era AS INTEGER) AS era, 0 AS line_no,
           ['anio < 1950', 'anio >=1950 && anio < 1965', 'anio >= 1965 && anio < 1975',
            'anio >= 1975 && anio < 1990', 'anio >= 1990 && anio < 2000', 'anio >= 2000'][e.era + 1] AS text
    FROM (SELECT DISTINCT run_id FROM output_lines) r, (SELECT range AS era FROM range(6)) e
),
numbered AS (
    SELECT run_id, era, CAST(row_number() OVER (PARTITION BY run_id, era ORDER BY line_no) AS INTEGER) AS line_no, value
    FROM lines
)
SELECT run_id, era, line_no, text FROM headings
UNION ALL
SELECT run_id, era, line_no, 'Linea ' || line_no || ': ' || value FROM numbered
ORDER BY run_id, era, line_no"""

# Per (era, language): job 1's statistics, and the same with carried extrema.
_JOB1_STATS_BODY = """
    SELECT era, language, avg(year) AS year_avg,
           min(CASE WHEN NOT isnan(vote) THEN vote END) AS vote_min,
           max(CASE WHEN NOT isnan(vote) THEN vote END) AS vote_max,
           min(CASE WHEN NOT isnan(revenue) THEN revenue END) AS revenue_min,
           max(CASE WHEN NOT isnan(revenue) THEN revenue END) AS revenue_max
    FROM job1 GROUP BY era, language"""

_RUNNING_BODY = """
    SELECT era, language, year_avg,
        least(min(vote_min) OVER w, 1.7976931348623157e308) AS vote_min,
        greatest(max(vote_max) OVER w, 4.9e-324) AS vote_max,
        least(min(revenue_min) OVER w, 1.7976931348623157e308) AS revenue_min,
        greatest(max(revenue_max) OVER w, 4.9e-324) AS revenue_max
    FROM plain_stats
    WINDOW w AS (PARTITION BY era ORDER BY language ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

# Job 1's text record per (era, language) of the rows in `stats`. Each number
# is printed in Java's Double.toString layout from DuckDB's shortest digits:
# plain for magnitudes in [0.001, 10^7), otherwise d.dddE<n>; the smallest
# double, whose one-digit form is not the closest, prints 4.9E-324.
_JOB1_RECORDS = r""",
nums AS (
    SELECT era, language, 1 AS pos, year_avg AS v FROM stats
    UNION ALL SELECT era, language, 2, vote_min FROM stats
    UNION ALL SELECT era, language, 3, vote_max FROM stats
    UNION ALL SELECT era, language, 4, revenue_max FROM stats
    UNION ALL SELECT era, language, 5, revenue_min FROM stats
),
digits AS (
    SELECT *,
        regexp_extract(CAST(abs(v) AS VARCHAR), '^([0-9]+)', 1)
            || regexp_extract(CAST(abs(v) AS VARCHAR), '^[0-9]+\.([0-9]+)', 1) AS raw_digits,
        coalesce(TRY_CAST(regexp_extract(CAST(abs(v) AS VARCHAR), 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0)
            - length(regexp_extract(CAST(abs(v) AS VARCHAR), '^[0-9]+\.([0-9]+)', 1)) AS raw_scale
    FROM nums
),
normal AS (
    SELECT *, rtrim(ltrim(raw_digits, '0'), '0') AS d,
        raw_scale + length(ltrim(raw_digits, '0')) - length(rtrim(ltrim(raw_digits, '0'), '0')) AS sc
    FROM digits
),
texts AS (
    SELECT era, language, pos,
        CASE
            WHEN v IS NULL THEN 'null'
            WHEN isnan(v) THEN 'NaN'
            WHEN v = 'Infinity'::DOUBLE THEN 'Infinity'
            WHEN v = '-Infinity'::DOUBLE THEN '-Infinity'
            WHEN v = 0 THEN CASE WHEN CAST(v AS VARCHAR) LIKE '-%' THEN '-0.0' ELSE '0.0' END
            WHEN abs(v) = 4.9e-324 THEN CASE WHEN v < 0 THEN '-4.9E-324' ELSE '4.9E-324' END
            ELSE CASE WHEN v < 0 THEN '-' ELSE '' END || CASE
                WHEN abs(v) >= 0.001 AND abs(v) < 10000000 THEN
                    CASE WHEN length(d) + sc > 0
                         THEN rpad(substr(d, 1, length(d) + sc), CAST(length(d) + sc AS INTEGER), '0') || '.'
                              || coalesce(nullif(substr(d, length(d) + sc + 1), ''), '0')
                         ELSE '0.' || repeat('0', CAST(-(length(d) + sc) AS INTEGER)) || d END
                ELSE substr(d, 1, 1) || '.' || coalesce(nullif(substr(d, 2), ''), '0')
                     || 'E' || CAST(length(d) - 1 + sc AS VARCHAR)
            END
        END AS t
    FROM normal
),
records AS (
    SELECT era, language,
        'CustomTuple{year=' || max(t) FILTER (WHERE pos = 1)
        || ', voteMin=' || max(t) FILTER (WHERE pos = 2)
        || ', voteMax=' || max(t) FILTER (WHERE pos = 3)
        || ', revenueMax=' || max(t) FILTER (WHERE pos = 4)
        || ', revenueMin=' || max(t) FILTER (WHERE pos = 5) || '}' AS record
    FROM texts GROUP BY era, language
)
"""

# Six era headings, each followed by its numbered `records` lines in byte order.
_ERA_REPORT = """
SELECT era, line_no, text FROM (
    SELECT CAST(range AS INTEGER) AS era, 0 AS line_no,
           ['anio < 1950', 'anio >=1950 && anio < 1965', 'anio >= 1965 && anio < 1975',
            'anio >= 1975 && anio < 1990', 'anio >= 1990 && anio < 2000', 'anio >= 2000'][range + 1] AS text
    FROM range(6)
    UNION ALL
    SELECT era, CAST(row_number() OVER (PARTITION BY era ORDER BY language) AS INTEGER) AS line_no,
           'Linea ' || row_number() OVER (PARTITION BY era ORDER BY language) || ': ' || language || chr(9) || record
    FROM records
) ORDER BY era, line_no"""

_TITLE_MEAN = "CAST(sum(title_length) AS DOUBLE) / count(*)"
_TITLE_DEVIATION = (
    "sqrt(CAST(sum(title_length * title_length) * count(*) - sum(title_length) * sum(title_length) AS DOUBLE)"
    " / (CAST(count(*) AS DOUBLE) * count(*)))"
)

FORMATTED_JOB1_RECORDS = (
    VERDICTS + ",\nstats AS (" + _JOB1_STATS_BODY + "\n)" + _JOB1_RECORDS + "SELECT era, language, record FROM records"
)

JOB1_REPORT = VERDICTS + ",\nstats AS (" + _JOB1_STATS_BODY + "\n)" + _JOB1_RECORDS + _ERA_REPORT

JOB1_AS_WRITTEN_REPORT = (
    VERDICTS
    + ",\nplain_stats AS ("
    + _JOB1_STATS_BODY
    + "\n),\nstats AS ("
    + _RUNNING_BODY
    + "\n)"
    + _JOB1_RECORDS
    + _ERA_REPORT
)


# Decoded lines of the visible export files: Latin-1 byte by byte, anything
# else as UTF-8 without a leading byte-order mark; LF, CR and CRLF end a line
# and a final line ending adds no empty line.
_UPLOAD_LINES = r"""
WITH files AS (
    SELECT file_name, target, modified_at, content, hex(content) AS h,
           upper(coalesce(charset, 'UTF-8')) AS cs
    FROM upload_files
    WHERE NOT starts_with(regexp_extract(file_name, '[^/]*$'), '_')
      AND NOT starts_with(regexp_extract(file_name, '[^/]*$'), '.')
),
decoded AS (
    SELECT file_name, target, modified_at,
        CASE WHEN cs IN ('ISO-8859-1', 'LATIN1', 'ISO8859-1')
             THEN array_to_string(list_transform(regexp_extract_all(h, '[0-9A-F]{2}'),
                                                 lambda x: chr(CAST('0x' || x AS INTEGER))), '')
             ELSE regexp_replace(decode(content), '^\x{FEFF}', '') END AS text
    FROM files
),
cut AS (
    SELECT file_name, target, modified_at, regexp_split_to_array(text, '\r\n|\r|\n') AS parts FROM decoded
),
kept AS (
    SELECT file_name, target, modified_at,
        CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS lines
    FROM cut
),
upload_lines AS (
    SELECT file_name, target, modified_at,
        CAST(unnest(generate_series(1, len(lines))) AS BIGINT) AS line_no, unnest(lines) AS line
    FROM kept
),
first_files AS (
    SELECT target, file_name FROM (
        SELECT target, file_name, row_number() OVER (PARTITION BY target ORDER BY modified_at, file_name) AS rn
        FROM files)
    WHERE rn = 1
)"""

CATALOG_UPLOAD_LINES = _UPLOAD_LINES + "\nSELECT file_name, line_no, line FROM upload_lines"

CATALOG_LOAD_ONCE_LINES = _UPLOAD_LINES + """
SELECT u.target, u.line_no, u.line FROM upload_lines u JOIN first_files f USING (target, file_name)"""

# Job 1 over the lines of the first file loaded into each target.
STAGED_JOB1_STATS = (
    _UPLOAD_LINES
    + """,
visible AS (
    SELECT u.target AS file_name, u.line_no AS byte_offset, u.line AS value
    FROM upload_lines u JOIN first_files f USING (target, file_name)
)"""
    + _VERDICT_STEPS
    + _JOB1_STATS_BODY
)

# Job 2 over the lines of the first file loaded into each target.
STAGED_JOB2_STATS = (
    _UPLOAD_LINES
    + """,
visible AS (
    SELECT u.target AS file_name, u.line_no AS byte_offset, u.line AS value
    FROM upload_lines u JOIN first_files f USING (target, file_name)
)"""
    + _VERDICT_STEPS
    + """
SELECT era, language, CAST(sum(title_length) AS DOUBLE) / count(*) AS title_len_avg,
       sqrt(CAST(sum(title_length * title_length) * count(*) - sum(title_length) * sum(title_length) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * count(*))) AS title_len_stddev
FROM job2 GROUP BY era, language"""
)

UPLOAD_REJECTED_LINES = (
    _UPLOAD_LINES
    + """,
visible AS (SELECT file_name, line_no AS byte_offset, line AS value FROM upload_lines)"""
    + _VERDICT_STEPS
    + """
SELECT file_name, byte_offset AS line_no, value AS line, reason_job1 AS reason
FROM verdicts WHERE reason_job1 IS NOT NULL"""
)

# Job 2's text record per (era, language), numbers printed as in job 1's records.
_JOB2_RECORDS = (
    """,
nums AS (
    SELECT era, language, 1 AS pos, title_len_avg AS v FROM stats
    UNION ALL SELECT era, language, 2, title_len_stddev FROM stats
)"""
    + _JOB1_RECORDS[_JOB1_RECORDS.index(",\ndigits AS"):_JOB1_RECORDS.index(",\nrecords AS")]
    + """,
records AS (
    SELECT era, language,
        'CustomTuple1{ media longuitud titulo=' || max(t) FILTER (WHERE pos = 1)
        || ', desviacion tipica=' || max(t) FILTER (WHERE pos = 2) || '}' AS record
    FROM texts GROUP BY era, language
)
"""
)

_JOB2_STATS_BODY = (
    """
    SELECT era, language, """
    + _TITLE_MEAN
    + """ AS title_len_avg,
           """
    + _TITLE_DEVIATION
    + """ AS title_len_stddev
    FROM job2 GROUP BY era, language"""
)

FORMATTED_JOB2_RECORDS = (
    VERDICTS + ",\nstats AS (" + _JOB2_STATS_BODY + "\n)" + _JOB2_RECORDS + "SELECT era, language, record FROM records"
)

JOB2_REPORT = VERDICTS + ",\nstats AS (" + _JOB2_STATS_BODY + "\n)" + _JOB2_RECORDS + _ERA_REPORT
