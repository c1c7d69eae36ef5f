"""Reference SQL for the viewing queries, in DuckDB's dialect (see ``flights_sql``)."""

from __future__ import annotations

from zonewise.queries.flights_sql import holiday_test

_DAY = "strftime(sessionRecordStartTime, '%Y-%m-%d')"

SERIES_SESSIONS_SQL = f"""
SELECT customerNumber, sessionRecordStartTime, programGenreLevel, programSeriesName, programSeasonEpisode,
       {_DAY} AS date, substring({_DAY}, 6, 2) AS kijkmaand, substring(programGenreLevel, 1, 3) AS hoofdgenre,
       substring(programSeasonEpisode, 16, 2) AS season, substring(programSeasonEpisode, 19, 4) AS episode
FROM tv_sessions
WHERE year = 2018 AND month >= 1 AND mediaType = 'series-videos' AND reach60Srd = 1
  AND source IN ('box', 'corder') AND substring({_DAY}, 6, 2) IN ('01', '02', '03', '04', '05', '06')
  AND substring(programGenreLevel, 1, 3) = '13.' AND programGenreLevel <> '13.6'
"""

_KEYED = f"""
WITH s AS ({SERIES_SESSIONS_SQL}),
k AS (SELECT * FROM s WHERE customerNumber IS NOT NULL AND programSeriesName IS NOT NULL AND season IS NOT NULL),
m AS (SELECT customerNumber, programSeriesName, season, max(episode) AS max_episode FROM k
      GROUP BY customerNumber, programSeriesName, season)
"""

LATEST_EPISODE_SESSIONS_SQL = _KEYED + """
SELECT k.* FROM k JOIN m ON k.customerNumber = m.customerNumber AND k.programSeriesName = m.programSeriesName
 AND k.season = m.season AND k.episode = m.max_episode
"""

BINGE_WATCHERS_SQL = _KEYED + """
, last AS (
  SELECT k.customerNumber, k.programSeriesName, k.season, m.max_episode,
         k.sessionRecordStartTime AS last_ts, k.date AS last_date
  FROM k JOIN m ON k.customerNumber = m.customerNumber AND k.programSeriesName = m.programSeriesName
   AND k.season = m.season AND k.episode = m.max_episode),
first AS (SELECT customerNumber, programSeriesName, season, sessionRecordStartTime AS first_ts, date AS first_date
          FROM k WHERE episode = '0001'),
pairs AS (
  SELECT f.customerNumber, f.programSeriesName, f.first_ts AS first_sessionRecordStartTime, f.first_date,
         l.max_episode, l.last_ts AS last_sessionRecordStartTime, l.last_date,
         CAST(date_diff('day', CAST(f.first_date AS DATE), CAST(l.last_date AS DATE)) AS INTEGER) AS days_spread
  FROM first f JOIN last l ON f.customerNumber = l.customerNumber AND f.programSeriesName = l.programSeriesName
   AND f.season = l.season)
SELECT * FROM pairs WHERE days_spread <= 7
"""

MAX_EPISODE_PER_SEASON_SQL = f"""
SELECT customerNumber, programSeriesName, season, max(episode) AS max_episode
FROM ({SERIES_SESSIONS_SQL}) s GROUP BY customerNumber, programSeriesName, season
"""

BINGE_SHARE_BY_SERIES_SQL = f"""
WITH v AS (SELECT DISTINCT programSeriesName, customerNumber FROM ({SERIES_SESSIONS_SQL}) s),
b AS (SELECT DISTINCT programSeriesName, customerNumber FROM ({BINGE_WATCHERS_SQL}) w)
SELECT v.programSeriesName, count(*) AS viewers, count(b.customerNumber) AS binge_viewers,
       count(b.customerNumber) / count(*) AS binge_share
FROM v LEFT JOIN b ON v.programSeriesName = b.programSeriesName AND v.customerNumber = b.customerNumber
GROUP BY v.programSeriesName
"""

DISTINCT_SESSIONS_PER_SERIES_SQL = """
SELECT programSeriesName, count(*) AS sessions FROM (SELECT DISTINCT * FROM tv_sessions) d GROUP BY programSeriesName
"""

_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in ("sessionRecordStartTime", "customerNumber", "year", "month", "mediaType", "reach60Srd", "source",
              "programGenreLevel", "programSeriesName", "programSeasonEpisode")
)

EARLIEST_SESSIONS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS rank
FROM tv_sessions ORDER BY {_ORDER} LIMIT 20
"""

LATE_SESSION_ROWS_SQL = """
SELECT *, CAST((year * 12 + month) - (year(sessionRecordStartTime) * 12 + month(sessionRecordStartTime)) AS INTEGER) AS lag_months
FROM tv_sessions
WHERE (year * 12 + month) <> (year(sessionRecordStartTime) * 12 + month(sessionRecordStartTime))
"""

SESSIONS_HOLIDAY_LABEL_SQL = f"""
SELECT day, count(*) AS sessions, count(DISTINCT customerNumber) AS viewers,
       dayofweek(day) IN (0, 6) AS is_weekend, {holiday_test('day')} AS is_belgian_holiday
FROM (SELECT CAST(sessionRecordStartTime AS DATE) AS day, customerNumber FROM tv_sessions) s
GROUP BY day
"""

VIEWING_BY_PROVINCE_SQL = """
WITH cp AS (
  SELECT TRY_CAST(c.Customer_ID AS BIGINT) AS customer, min(p.province_name) AS province_name
  FROM customer_contracts c
  JOIN provinces p ON lower(regexp_replace(c.Province, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) = lower(p.province_name)
  WHERE regexp_full_match(c.Customer_ID, '[ \\t\\r\\n]*[+-]?[0-9]+[ \\t\\r\\n]*')
  GROUP BY 1)
SELECT cp.province_name, count(*) AS sessions, count(DISTINCT s.customerNumber) AS viewers
FROM tv_sessions s LEFT JOIN cp ON cp.customer = s.customerNumber
GROUP BY cp.province_name
"""

SEASON_COMPLETION_SQL = f"""
WITH s AS ({SERIES_SESSIONS_SQL}),
e AS (SELECT DISTINCT customerNumber, programSeriesName, season, CAST(episode AS INTEGER) AS ep FROM s
      WHERE customerNumber IS NOT NULL AND programSeriesName IS NOT NULL AND season IS NOT NULL
        AND regexp_full_match(episode, '[0-9]{{4}}') AND episode <> '0000'),
k AS (SELECT customerNumber, programSeriesName, season, count(*) AS seen, max(ep) AS highest FROM e
      GROUP BY customerNumber, programSeriesName, season)
SELECT programSeriesName, count(*) AS seasons, count(*) FILTER (WHERE seen = highest AND highest >= 1) AS completed,
       count(*) FILTER (WHERE seen = highest AND highest >= 1) / count(*) AS completion_share
FROM k GROUP BY programSeriesName
"""

SERIES_VIEWED_TOGETHER_SQL = """
WITH w AS (SELECT DISTINCT customerNumber AS c, programSeriesName AS s FROM tv_sessions
           WHERE mediaType = 'series-videos' AND reach60Srd = 1 AND customerNumber IS NOT NULL AND programSeriesName IS NOT NULL),
v AS (SELECT s, count(*) AS n FROM w GROUP BY s),
p AS (SELECT a.s AS x, b.s AS y, count(*) AS n FROM w a JOIN w b ON a.c = b.c AND a.s < b.s GROUP BY a.s, b.s)
SELECT x AS series_a, y AS series_b, va.n AS viewers_a, vb.n AS viewers_b, p.n AS viewers_both,
       p.n / (va.n + vb.n - p.n) AS similarity
FROM p JOIN v va ON va.s = x JOIN v vb ON vb.s = y
"""

SERIES_AUDIENCE_SQL = """
SELECT programSeriesName, CAST(date_trunc('month', sessionRecordStartTime) AS DATE) AS view_month,
       count(*) AS sessions, count(DISTINCT customerNumber) AS viewers
FROM (SELECT DISTINCT * FROM tv_sessions) s GROUP BY ALL
"""

VIEWING_SITTINGS_SQL = """
WITH records AS (SELECT DISTINCT * FROM tv_sessions),
ordered AS (SELECT *, lag(sessionRecordStartTime) OVER (PARTITION BY customerNumber ORDER BY sessionRecordStartTime) AS before FROM records),
numbered AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR sessionRecordStartTime - before >= INTERVAL 90 MINUTE)
                       OVER (PARTITION BY customerNumber ORDER BY sessionRecordStartTime) AS sitting FROM ordered)
SELECT customerNumber, min(sessionRecordStartTime) AS sitting_start, max(sessionRecordStartTime) AS sitting_end,
       count(*) AS viewings, count(DISTINCT programSeriesName) AS series
FROM numbered GROUP BY customerNumber, sitting
"""

VIEWER_RETENTION_SQL = """
WITH watched AS (SELECT DISTINCT customerNumber, CAST(date_trunc('month', sessionRecordStartTime) AS DATE) AS month FROM tv_sessions),
firsts AS (SELECT customerNumber, min(month) AS cohort FROM watched GROUP BY customerNumber),
cohorts AS (SELECT cohort, count(*) AS cohort_viewers FROM firsts GROUP BY cohort),
spans AS (SELECT *, unnest(range(date_diff('month', cohort, (SELECT max(month) FROM watched)) + 1)) AS months_since FROM cohorts)
SELECT cohort, CAST(months_since AS INTEGER) AS months_since, cohort_viewers, v AS viewers, v / cohort_viewers AS retention
FROM (SELECT s.*, (SELECT count(*) FROM watched w JOIN firsts f USING (customerNumber)
                   WHERE f.cohort = s.cohort AND date_diff('month', s.cohort, w.month) = s.months_since) AS v FROM spans s)
"""
