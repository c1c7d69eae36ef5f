"""Reference SQL for the flight queries, in DuckDB's dialect.

Each constant states what one query returns over the input tables registered
as views under their own names (``raw_flights``, ``raw_airports``, ...). The
test suite runs them in DuckDB and compares the results with the Spark
queries. They restate the rules independently and are not used by the jobs.
"""

from __future__ import annotations

# Outer white space as a regular expression (spaces, tabs, CR, LF).
_WS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def whole_number_sql(col: str, sql_type: str) -> str:
    """Whole-number text within the type's range, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[ \\t\\r\\n]*[+-]?[0-9]+[ \\t\\r\\n]*') "
        f"THEN TRY_CAST(regexp_replace({col}, '{_WS}', '', 'g') AS {sql_type}) END"
    )


def _clock(col: str) -> str:
    v = f"CAST({whole_number_sql(col, 'SMALLINT')} AS INTEGER)"
    return f"CAST(({v}) // 100 * 60 + ({v}) % 100 AS SMALLINT)"


def _flag(col: str) -> str:
    return f"CASE {col} WHEN '1' THEN true WHEN '0' THEN false END"


_CLEAN_COLUMNS = [
    f"{_clock('DepTime')} AS DepTime",
    f"{_clock('CRSDepTime')} AS CRSDepTime",
    f"{_clock('ArrTime')} AS ArrTime",
    f"{_clock('CRSArrTime')} AS CRSArrTime",
    "UniqueCarrier",
    f"{whole_number_sql('FlightNum', 'SMALLINT')} AS FlightNum",
    "NULLIF(TailNum, 'NA') AS TailNum",
    *[f"{whole_number_sql(c, 'SMALLINT')} AS {c}" for c in ("ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay")],
    "Origin",
    "Dest",
    f"{whole_number_sql('Distance', 'INTEGER')} AS Distance",
    f"{whole_number_sql('TaxiIn', 'SMALLINT')} AS TaxiIn",
    f"{whole_number_sql('TaxiOut', 'SMALLINT')} AS TaxiOut",
    f"{_flag('Cancelled')} AS Cancelled",
    "NULLIF(CancellationCode, 'NA') AS CancellationCode",
    f"{_flag('Diverted')} AS Diverted",
    *[f"{whole_number_sql(c, 'SMALLINT')} AS {c}" for c in ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")],
    f"TRY(make_date({whole_number_sql('Year', 'SMALLINT')}, {whole_number_sql('Month', 'TINYINT')}, {whole_number_sql('DayofMonth', 'TINYINT')})) AS Date",
]

CLEAN_FLIGHTS_SQL = "SELECT " + ",\n       ".join(_CLEAN_COLUMNS) + "\nFROM raw_flights"

_PERIOD = r"(?s)^(.*)\(([12][0-9]{3})\s*-\s*([^)]*)\)\s*$"

CARRIER_PERIODS_SQL = f"""
SELECT Code, Description,
       CASE WHEN regexp_matches(Description, '{_PERIOD}')
            THEN regexp_replace(regexp_extract(Description, '{_PERIOD}', 1), '{_WS}', '', 'g') END AS CarrierName,
       CASE WHEN regexp_matches(Description, '{_PERIOD}')
            THEN {whole_number_sql(f"regexp_extract(Description, '{_PERIOD}', 2)", 'SMALLINT')} END AS OperationsStartYear,
       CASE WHEN regexp_matches(Description, '{_PERIOD}')
            THEN {whole_number_sql(f"regexp_extract(Description, '{_PERIOD}', 3)", 'SMALLINT')} END AS OperationsEndYear
FROM raw_carriers
"""

_WITH_CLEAN = f"WITH clean AS ({CLEAN_FLIGHTS_SQL}), periods AS ({CARRIER_PERIODS_SQL})\n"

_MASTER_SELECT = """
SELECT f.*, a1.Description AS OriginDescription, a2.Description AS DestinationDescription,
       p.Code, p.Description, p.CarrierName, p.OperationsStartYear, p.OperationsEndYear
FROM clean f
LEFT JOIN raw_airports a1 ON a1.Code = f.Origin
LEFT JOIN raw_airports a2 ON a2.Code = f.Dest
JOIN periods p ON p.Code = f.UniqueCarrier AND p.OperationsStartYear <= year(f.Date)
     AND (p.OperationsEndYear IS NULL OR p.OperationsEndYear >= year(f.Date))
"""

MASTER_FLIGHTS_SQL = _WITH_CLEAN + _MASTER_SELECT

_WITH_MASTER = _WITH_CLEAN + f", master AS ({_MASTER_SELECT})\n"

def holiday_test(d: str) -> str:
    """Belgian holiday test of a date column: a fixed day, or Easter Sunday plus
    1, 39 or 50 days, with Easter by the anonymous Gregorian computus."""
    y = f"CAST(year({d}) AS INTEGER)"
    a, b, c = f"({y} % 19)", f"({y} // 100)", f"({y} % 100)"
    dd, e = f"({b} // 4)", f"({b} % 4)"
    f = f"(({b} + 8) // 25)"
    g = f"(({b} - {f} + 1) // 3)"
    h = f"((19 * {a} + {b} - {dd} - {g} + 15) % 30)"
    i, k = f"({c} // 4)", f"({c} % 4)"
    l = f"((32 + 2 * {e} + 2 * {i} - {h} - {k}) % 7)"
    m = f"(({a} + 11 * {h} + 22 * {l}) // 451)"
    n = f"({h} + {l} - 7 * {m} + 114)"
    easter = f"make_date({y}, {n} // 31, {n} % 31 + 1)"
    fixed = f"strftime({d}, '%m-%d') IN ('01-01', '05-01', '07-21', '08-15', '11-01', '11-11', '12-25')"
    movable = f"date_diff('day', {easter}, {d}) IN (1, 39, 50)"
    return f"COALESCE(({fixed}) OR ({movable}), false)"


MASTER_FLIGHTS_HOLIDAYS_SQL = _WITH_MASTER + f"SELECT *, {holiday_test('Date')} AS is_belgian_holiday FROM master"

DELAY_RATE_BY_WEEKDAY_SQL = _WITH_MASTER + """
SELECT CAST(dayofweek(Date) + 1 AS INTEGER) AS weekday, count(*) AS flights,
       CAST(count(*) FILTER (WHERE DepDelay > 0) AS BIGINT) AS delayed,
       count(*) FILTER (WHERE DepDelay > 0) / count(*) AS delay_rate
FROM master GROUP BY 1
"""

WORST_DELAY_WEEKDAY_SQL = f"""
SELECT weekday, delay_rate FROM ({DELAY_RATE_BY_WEEKDAY_SQL}) r
ORDER BY delay_rate DESC, weekday ASC LIMIT 1
"""

_JET = "'%Jet%'"

CARRIER_PUNCTUALITY_SQL = _WITH_MASTER + f"""
SELECT count(*) AS flights, count(*) FILTER (WHERE ArrDelay <= 10) AS on_time
FROM master WHERE CarrierName LIKE {_JET}
"""

_CAUSES = ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")
_POSITIVE = ", ".join(f"CAST(sum(CAST({c} > 0 AS INTEGER)) AS BIGINT) AS pos_{c}_count" for c in _CAUSES)

DELAY_CAUSES_SQL = _WITH_MASTER + f"SELECT {_POSITIVE} FROM master WHERE CarrierName LIKE {_JET}"

DELAY_CAUSES_BY_CARRIER_SQL = _WITH_MASTER + f"SELECT CarrierName, {_POSITIVE} FROM master GROUP BY CarrierName"

PUNCTUALITY_BY_CARRIER_SQL = _WITH_MASTER + """
SELECT CarrierName, count(*) AS flights, count(*) FILTER (WHERE ArrDelay <= 10) AS on_time,
       count(*) FILTER (WHERE ArrDelay <= 10) / count(*) AS on_time_rate
FROM master GROUP BY CarrierName
"""

DELAY_BY_HOLIDAY_SQL = f"""
SELECT is_belgian_holiday, count(*) AS flights, count(*) FILTER (WHERE DepDelay > 0) AS delayed,
       count(*) FILTER (WHERE DepDelay > 0) / count(*) AS delay_rate, avg(ArrDelay) AS mean_arr_delay
FROM ({MASTER_FLIGHTS_HOLIDAYS_SQL}) m GROUP BY is_belgian_holiday
"""

HOLIDAY_DELAY_CORRELATION_SQL = f"""
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_pop(h) > 0 AND stddev_pop(d) > 0 THEN corr(h, d) END AS correlation
FROM (SELECT CAST(is_belgian_holiday AS DOUBLE) AS h, CAST(DepDelay AS DOUBLE) AS d
      FROM ({MASTER_FLIGHTS_HOLIDAYS_SQL}) m WHERE DepDelay IS NOT NULL) x
"""

MASTER_FLIGHTS_LATEST_CARRIER_SQL = _WITH_CLEAN + """
, keyed AS (SELECT *, row_number() OVER () AS __row FROM clean),
ranked AS (
  SELECT k.__row, p.Code, p.Description, p.CarrierName, p.OperationsStartYear, p.OperationsEndYear,
         row_number() OVER (PARTITION BY k.__row ORDER BY p.OperationsStartYear DESC, p.Description ASC) AS rk
  FROM keyed k JOIN periods p ON p.Code = k.UniqueCarrier AND p.OperationsStartYear <= year(k.Date)
       AND (p.OperationsEndYear IS NULL OR p.OperationsEndYear >= year(k.Date))
)
SELECT k.* EXCLUDE (__row), a1.Description AS OriginDescription, a2.Description AS DestinationDescription,
       r.Code, r.Description, r.CarrierName, r.OperationsStartYear, r.OperationsEndYear
FROM keyed k
LEFT JOIN raw_airports a1 ON a1.Code = k.Origin
LEFT JOIN raw_airports a2 ON a2.Code = k.Dest
LEFT JOIN ranked r ON r.__row = k.__row AND r.rk = 1
"""

_DELAYED = "count(*) FILTER (WHERE DepDelay > 0)"

WEEKEND_DELAY_RATE_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL})
SELECT dayofweek(Date) IN (0, 6) AS is_weekend, count(*) AS flights, {_DELAYED} AS delayed,
       {_DELAYED} / count(*) AS delay_rate
FROM clean GROUP BY 1
"""

ORIGIN_DELAY_RATE_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL})
SELECT Origin, count(*) AS flights, {_DELAYED} AS delayed, {_DELAYED} / count(*) AS delay_rate,
       avg(DepDelay) AS mean_dep_delay
FROM clean GROUP BY Origin
"""

CARRIER_DELAY_RATES_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL})
SELECT UniqueCarrier, CAST(date_trunc('month', Date) AS DATE) AS month, count(*) AS flights,
       count(*) FILTER (WHERE Cancelled) AS cancelled,
       count(*) FILTER (WHERE ArrDelay > 0) AS late_arrivals,
       count(*) FILTER (WHERE ArrDelay > 0) / count(*) AS late_rate
FROM clean WHERE Date IS NOT NULL GROUP BY 1, 2
"""

CANCELLATION_REASONS_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL})
SELECT CancellationCode, count(*) AS flights FROM clean WHERE Cancelled GROUP BY CancellationCode
"""

BUSIEST_ROUTES_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL}),
routes AS (SELECT Origin, Dest, count(*) AS flights FROM clean
           WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY Origin, Dest)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, Origin, Dest) AS INTEGER) AS rank, Origin, Dest, flights
FROM routes ORDER BY flights DESC, Origin, Dest LIMIT 10
"""

FLIGHTS_WITHOUT_CARRIER_SQL = _WITH_CLEAN + """
SELECT f.UniqueCarrier, CAST(year(f.Date) AS INTEGER) AS year,
       CASE WHEN f.Date IS NULL THEN 'no date'
            WHEN f.UniqueCarrier IS NULL THEN 'no code'
            WHEN NOT EXISTS (SELECT 1 FROM periods k WHERE k.Code = f.UniqueCarrier) THEN 'unknown code'
            ELSE 'no period' END AS reason,
       count(*) AS flights
FROM clean f
WHERE NOT EXISTS (SELECT 1 FROM periods p WHERE p.Code = f.UniqueCarrier AND p.OperationsStartYear <= year(f.Date)
                  AND (p.OperationsEndYear IS NULL OR p.OperationsEndYear >= year(f.Date)))
GROUP BY 1, 2, 3
"""

CARRIER_PERIOD_OVERLAPS_SQL = f"""
WITH p AS (SELECT * FROM ({CARRIER_PERIODS_SQL}) x WHERE OperationsStartYear IS NOT NULL
           AND (OperationsEndYear IS NULL OR OperationsStartYear <= OperationsEndYear))
SELECT a.Code, a.Description AS description_a, a.OperationsStartYear AS start_a, a.OperationsEndYear AS end_a,
       b.Description AS description_b, b.OperationsStartYear AS start_b, b.OperationsEndYear AS end_b,
       greatest(a.OperationsStartYear, b.OperationsStartYear) AS overlap_start,
       CASE WHEN a.OperationsEndYear IS NULL THEN b.OperationsEndYear
            WHEN b.OperationsEndYear IS NULL THEN a.OperationsEndYear
            ELSE least(a.OperationsEndYear, b.OperationsEndYear) END AS overlap_end
FROM p a JOIN p b ON a.Code = b.Code
 AND (a.OperationsStartYear < b.OperationsStartYear
      OR (a.OperationsStartYear = b.OperationsStartYear AND a.Description < b.Description))
 AND (a.OperationsEndYear IS NULL OR b.OperationsStartYear <= a.OperationsEndYear)
 AND (b.OperationsEndYear IS NULL OR a.OperationsStartYear <= b.OperationsEndYear)
"""

_NUMERIC = (
    "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime", "FlightNum", "ActualElapsedTime", "CRSElapsedTime",
    "AirTime", "ArrDelay", "DepDelay", "Distance", "TaxiIn", "TaxiOut", *_CAUSES,
)

PROFILE_FLIGHTS_SQL = f"WITH clean AS ({CLEAN_FLIGHTS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM clean"
    for c in _NUMERIC
)

_CLEAN_NAMES = (
    "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest",
    "Distance", "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", *_CAUSES, "Date",
)

CLEAN_FLIGHTS_NULL_COUNTS_SQL = f"WITH clean AS ({CLEAN_FLIGHTS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM clean" for c in _CLEAN_NAMES
)

_RAW = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime",
    "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime", "CRSElapsedTime", "AirTime",
    "ArrDelay", "DepDelay", "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", *_CAUSES,
)
_RAW_TYPES = {"Year": "SMALLINT", "Month": "TINYINT", "DayofMonth": "TINYINT", "DayOfWeek": "TINYINT", "Distance": "INTEGER"}
_FREE_TEXT = ("UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode")


def _invalid(c: str) -> str:
    if c in _FREE_TEXT:
        return "0"
    present = f"{c} IS NOT NULL AND {c} <> 'NA'"
    if c in ("Cancelled", "Diverted"):
        return f"count(*) FILTER (WHERE {present} AND {c} NOT IN ('0', '1'))"
    return f"count(*) FILTER (WHERE {present} AND ({whole_number_sql(c, _RAW_TYPES.get(c, 'SMALLINT'))}) IS NULL)"


VALIDATE_RAW_FLIGHTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} = 'NA') AS na_count, CAST({_invalid(c)} AS BIGINT) AS invalid_count FROM raw_flights"
    for c in _RAW
) + f"""
UNION ALL
SELECT 'Date', CAST(0 AS BIGINT), CAST(0 AS BIGINT), count(*) FILTER (
  WHERE ({whole_number_sql('Year', 'SMALLINT')}) IS NOT NULL AND ({whole_number_sql('Month', 'TINYINT')}) IS NOT NULL
    AND ({whole_number_sql('DayofMonth', 'TINYINT')}) IS NOT NULL
    AND TRY(make_date({whole_number_sql('Year', 'SMALLINT')}, {whole_number_sql('Month', 'TINYINT')}, {whole_number_sql('DayofMonth', 'TINYINT')})) IS NULL)
FROM raw_flights
"""

DEDUPE_RAW_FLIGHTS_SQL = f"SELECT {', '.join(_RAW)}, count(*) AS copies FROM raw_flights GROUP BY ALL"

UNKNOWN_FLIGHT_CODES_SQL = """
SELECT 'origin' AS role, Origin AS code, count(*) AS flights FROM raw_flights
WHERE Origin IS NOT NULL AND Origin NOT IN (SELECT Code FROM raw_airports) GROUP BY Origin
UNION ALL
SELECT 'dest', Dest, count(*) FROM raw_flights
WHERE Dest IS NOT NULL AND Dest NOT IN (SELECT Code FROM raw_airports) GROUP BY Dest
UNION ALL
SELECT 'carrier', UniqueCarrier, count(*) FROM raw_flights
WHERE UniqueCarrier IS NOT NULL AND UniqueCarrier NOT IN (SELECT Code FROM raw_carriers) GROUP BY UniqueCarrier
"""

_KM = """2 * 6371 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END))"""

ROUTE_DISTANCES_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL}),
routes AS (SELECT DISTINCT Origin, Dest FROM clean WHERE Origin IS NOT NULL AND Dest IS NOT NULL),
terms AS (
  SELECT r.Origin, r.Dest,
         pow(sin((radians(l2.lat) - radians(l1.lat)) / 2), 2)
         + cos(radians(l1.lat)) * cos(radians(l2.lat)) * pow(sin((radians(l2.long) - radians(l1.long)) / 2), 2) AS a
  FROM routes r LEFT JOIN airport_locations l1 ON l1.iata = r.Origin LEFT JOIN airport_locations l2 ON l2.iata = r.Dest)
SELECT Origin, Dest, {_KM} AS km FROM terms
"""

ROUTE_DISTANCE_CHECK_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL}),
stats AS (SELECT Origin, Dest, count(*) AS flights, avg(Distance) AS mean_reported_miles FROM clean
          WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY Origin, Dest),
km AS (SELECT * FROM ({ROUTE_DISTANCES_SQL}) d WHERE km IS NOT NULL)
SELECT s.Origin, s.Dest, s.flights, s.mean_reported_miles, k.km / 1.609344 AS great_circle_miles,
       CASE WHEN k.km / 1.609344 <> 0 THEN (s.mean_reported_miles - k.km / 1.609344) / (k.km / 1.609344) END AS deviation
FROM stats s JOIN km k ON k.Origin = s.Origin AND k.Dest = s.Dest
"""

HOLIDAY_CALENDAR_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL}),
years AS (SELECT DISTINCT CAST(year(Date) AS INTEGER) AS y FROM clean WHERE Date IS NOT NULL),
e AS (SELECT y, (19 * (y % 19) + y // 100 - y // 400 - (y // 100 - (y // 100 + 8) // 25 + 1) // 3 + 15) % 30 AS h,
             y % 19 AS a, (y // 100) % 4 AS e4, (y % 100) // 4 AS i, y % 4 AS k FROM years),
f AS (SELECT y, h, a, (32 + 2 * e4 + 2 * i - h - k) % 7 AS l FROM e),
g AS (SELECT y, h, l, (a + 11 * h + 22 * l) // 451 AS m FROM f),
easter AS (SELECT y, make_date(y, (h + l - 7 * m + 114) // 31, (h + l - 7 * m + 114) % 31 + 1) AS d FROM g)
SELECT y AS year, make_date(y, 1, 1) AS date, 'New Year''s Day' AS holiday_name FROM easter
UNION ALL SELECT y, CAST(d + INTERVAL 1 DAY AS DATE), 'Easter Monday' FROM easter
UNION ALL SELECT y, make_date(y, 5, 1), 'Labour Day' FROM easter
UNION ALL SELECT y, CAST(d + INTERVAL 39 DAY AS DATE), 'Ascension Day' FROM easter
UNION ALL SELECT y, CAST(d + INTERVAL 50 DAY AS DATE), 'Whit Monday' FROM easter
UNION ALL SELECT y, make_date(y, 7, 21), 'National Day' FROM easter
UNION ALL SELECT y, make_date(y, 8, 15), 'Assumption Day' FROM easter
UNION ALL SELECT y, make_date(y, 11, 1), 'All Saints'' Day' FROM easter
UNION ALL SELECT y, make_date(y, 11, 11), 'Armistice Day' FROM easter
UNION ALL SELECT y, make_date(y, 12, 25), 'Christmas Day' FROM easter
"""

LABEL_WEEKEND_SQL = f"SELECT *, dayofweek(Date) IN (0, 6) AS is_weekend FROM ({CLEAN_FLIGHTS_SQL}) c"

LABEL_HOLIDAYS_SQL = f"SELECT *, {holiday_test('Date')} AS is_belgian_holiday FROM ({CLEAN_FLIGHTS_SQL}) c"

DEPARTURE_HOUR_DELAY_RATE_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL})
SELECT CAST(CAST(CRSDepTime AS INTEGER) // 60 AS INTEGER) AS hour, count(*) AS flights, {_DELAYED} AS delayed,
       {_DELAYED} / count(*) AS delay_rate
FROM clean GROUP BY 1
"""

CARRIER_ROUTE_SHARE_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL}),
flown AS (SELECT * FROM clean WHERE Origin IS NOT NULL AND Dest IS NOT NULL),
r AS (SELECT Origin, Dest, count(*) AS route_flights FROM flown GROUP BY Origin, Dest)
SELECT f.Origin, f.Dest, f.UniqueCarrier, count(*) AS flights, any_value(r.route_flights) AS route_flights,
       count(*) / any_value(r.route_flights) AS share
FROM flown f JOIN r ON r.Origin = f.Origin AND r.Dest = f.Dest
GROUP BY f.Origin, f.Dest, f.UniqueCarrier
"""

TAIL_NUMBER_UTILISATION_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL})
SELECT TailNum, CAST(date_trunc('month', Date) AS DATE) AS month, count(*) AS flights,
       CAST(sum(AirTime) AS BIGINT) AS air_minutes
FROM clean
WHERE TailNum IS NOT NULL AND NOT regexp_full_match(TailNum, '0*') AND Date IS NOT NULL
  AND Cancelled IS NOT TRUE
GROUP BY 1, 2
"""

ORIGIN_HOUR_TAXI_OUT_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL})
SELECT Origin, CAST(CAST(CRSDepTime AS INTEGER) // 60 AS INTEGER) AS hour, count(*) AS flights,
       avg(TaxiOut) AS mean_taxi_out, {_DELAYED} AS delayed
FROM clean WHERE Origin IS NOT NULL AND Cancelled IS NOT TRUE GROUP BY 1, 2
"""

_CAUSE_ROWS = " UNION ALL ".join(
    f"SELECT 'delay_causes' AS report, 'pos_{c}_count' AS item, CAST(pos_{c}_count AS DOUBLE) AS value FROM ({DELAY_CAUSES_SQL}) c"
    for c in _CAUSES
)
FLIGHT_REPORTS_SQL = f"""
SELECT 'carrier_punctuality' AS report, 'flights' AS item, CAST(flights AS DOUBLE) AS value FROM ({CARRIER_PUNCTUALITY_SQL}) p
UNION ALL SELECT 'carrier_punctuality', 'on_time', CAST(on_time AS DOUBLE) FROM ({CARRIER_PUNCTUALITY_SQL}) p
UNION ALL SELECT 'delay_rate_by_weekday', CAST(weekday AS VARCHAR), delay_rate FROM ({DELAY_RATE_BY_WEEKDAY_SQL}) w
UNION ALL SELECT 'worst_delay_weekday', CAST(weekday AS VARCHAR), delay_rate FROM ({WORST_DELAY_WEEKDAY_SQL}) w
UNION ALL {_CAUSE_ROWS}
"""

_DEPARTED = f"""
WITH departed AS (SELECT * FROM ({CLEAN_FLIGHTS_SQL}) c
                  WHERE Date IS NOT NULL AND DepDelay IS NOT NULL AND Cancelled IS NOT TRUE)"""

DELAY_CHAINS_SQL = _DEPARTED + """,
d AS (SELECT TailNum, Date, CRSDepTime, max(DepDelay) AS delay FROM departed
      WHERE CRSDepTime IS NOT NULL AND NOT regexp_full_match(TailNum, '0*') GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY TailNum, Date ORDER BY CRSDepTime)
              - row_number() OVER (PARTITION BY TailNum, Date, delay > 0 ORDER BY CRSDepTime) AS island FROM d)
SELECT TailNum, Date, min(CRSDepTime) AS first_departure, max(CRSDepTime) AS last_departure, count(*) AS departures,
       arg_min(delay, CRSDepTime) AS first_delay, arg_max(delay, CRSDepTime) AS last_delay
FROM n WHERE delay > 0 GROUP BY TailNum, Date, island HAVING count(*) >= 2
"""


def _earlier_rate(*keys: str) -> str:
    same = " AND ".join(f"e.{key} = f.{key}" for key in keys)
    return f"""(SELECT sum(e.late) / sum(e.n) FROM daily e
                WHERE {same} AND e.Date BETWEEN f.Date - 28 AND f.Date - 1)"""


FLIGHT_DELAY_FEATURES_SQL = _DEPARTED + f""",
daily AS (SELECT Date, Origin, Dest, UniqueCarrier, count(*) AS n, count(*) FILTER (WHERE DepDelay > 0) AS late
          FROM departed GROUP BY ALL),
around AS (SELECT Date AS day, k, CAST(Date + CAST(k AS INTEGER) AS DATE) AS other
           FROM (SELECT DISTINCT Date FROM departed) d, range(-120, 121) r(k)),
nearest AS (SELECT day, CAST(min(abs(k)) AS INTEGER) AS days_to_holiday FROM around WHERE {holiday_test('other')} GROUP BY day)
SELECT f.Date, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime, DepDelay > 0 AS delayed,
       dayofweek(f.Date) IN (0, 6) AS is_weekend, days_to_holiday, {_earlier_rate('Origin')} AS origin_rate,
       {_earlier_rate('UniqueCarrier')} AS carrier_rate, {_earlier_rate('Origin', 'Dest')} AS route_rate
FROM departed f JOIN nearest ON day = f.Date
"""

AIRBORNE_FLIGHTS_SQL = f"""
WITH clean AS ({CLEAN_FLIGHTS_SQL}),
timed AS (SELECT DISTINCT * FROM clean WHERE Cancelled IS DISTINCT FROM true AND AirTime > 0 AND Date IS NOT NULL
          AND CRSDepTime IS NOT NULL AND DepDelay IS NOT NULL AND TaxiOut IS NOT NULL),
starts AS (SELECT date_diff('day', DATE '1970-01-01', Date) * 1440 + CRSDepTime + DepDelay + TaxiOut AS up, AirTime FROM timed),
minutes AS (SELECT unnest(range(up, up + AirTime)) AS minute FROM starts),
counted AS (SELECT minute, count(*) AS flights FROM minutes GROUP BY minute),
days AS (SELECT CAST(floor(minute / 1440) AS INTEGER) AS d, minute, flights FROM counted)
SELECT DATE '1970-01-01' + d AS day, flights AS peak_flights, CAST(minute - d * 1440 AS INTEGER) AS peak_minute
FROM days QUALIFY row_number() OVER (PARTITION BY d ORDER BY flights DESC, minute) = 1
"""

DELAY_RANK_SQL = f"""
SELECT Date, UniqueCarrier, FlightNum, Origin, Dest, ArrDelay, rank() OVER (ORDER BY ArrDelay DESC) AS delay_rank,
       (rank() OVER (ORDER BY ArrDelay) - 1) / count(*) OVER () AS share_less_delayed
FROM ({CLEAN_FLIGHTS_SQL}) c WHERE ArrDelay IS NOT NULL
"""

DELAY_RATE_CUBE_SQL = f"""
WITH clean AS (SELECT *, CAST(date_trunc('month', Date) AS DATE) AS month FROM ({CLEAN_FLIGHTS_SQL}) c)
SELECT grouping(UniqueCarrier) = 0 AS by_carrier, grouping(Origin) = 0 AS by_origin, grouping(month) = 0 AS by_month,
       UniqueCarrier, Origin, month, count(*) AS flights, count(*) FILTER (WHERE DepDelay > 0) AS delayed,
       count(*) FILTER (WHERE DepDelay > 0) / count(*) AS delay_rate
FROM clean GROUP BY CUBE (UniqueCarrier, Origin, month)
"""

NEAREST_AIRPORTS_SQL = f"""
WITH places AS (SELECT iata, lat, long FROM airport_locations
                WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180 AND NOT isnan(lat) AND NOT isnan(long)),
terms AS (SELECT p.iata, o.iata AS neighbour,
                 pow(sin((radians(o.lat) - radians(p.lat)) / 2), 2)
                 + cos(radians(p.lat)) * cos(radians(o.lat)) * pow(sin((radians(o.long) - radians(p.long)) / 2), 2) AS a
          FROM places p JOIN places o ON o.iata <> p.iata),
pairs AS (SELECT iata, neighbour, {_KM} AS km FROM terms)
SELECT iata, row_number() OVER (PARTITION BY iata ORDER BY round(km, 6), neighbour) AS rank, neighbour, km
FROM pairs QUALIFY rank <= 5
"""


def _reason(c: str) -> str:
    if c in _FREE_TEXT:
        return "NULL"
    typed = f"{c} IN ('0', '1')" if c in ("Cancelled", "Diverted") else f"({whole_number_sql(c, _RAW_TYPES.get(c, 'SMALLINT'))}) IS NOT NULL"
    return f"CASE WHEN {c} <> 'NA' AND NOT ({typed}) THEN '{c}' END"


_PARTS = [f"({whole_number_sql(c, _RAW_TYPES[c])})" for c in ("Year", "Month", "DayofMonth")]

FLIGHTS_INTAKE_SQL = f"""
SELECT * FROM (SELECT {', '.join(_RAW)}, concat_ws(',', {', '.join(map(_reason, _RAW))},
  CASE WHEN {' IS NOT NULL AND '.join(_PARTS)} IS NOT NULL AND TRY(make_date({', '.join(_PARTS)})) IS NULL THEN 'Date' END) AS reasons
FROM raw_flights) WHERE reasons <> ''
"""
