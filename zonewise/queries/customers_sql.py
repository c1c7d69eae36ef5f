"""Reference SQL for the customer-file queries, in DuckDB's dialect (see ``flights_sql``)."""

from __future__ import annotations

from zonewise.queries.flights_sql import whole_number_sql
from zonewise.queries.viewing_sql import BINGE_WATCHERS_SQL

_WS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _norm(c: str) -> str:
    return f"lower(regexp_replace({c}, '{_WS}', '', 'g'))"


def _iso(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"


def _compact(c: str) -> str:
    text = f"substr({c}, 1, 4) || '-' || substr({c}, 5, 2) || '-' || substr({c}, 7, 2)"
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN TRY_CAST({text} AS DATE) END"


CLEAN_CUSTOMER_CONTRACTS_SQL = f"""
SELECT {whole_number_sql('Customer_ID', 'BIGINT')} AS customer_id, Name AS name,
       {whole_number_sql('Age', 'TINYINT')} AS age,
       COALESCE({_iso('Date_of_Birth')}, {_compact('Date_of_Birth')}) AS date_of_birth,
       {_iso('Start_Date')} AS start_date,
       CASE WHEN {_iso('End_Date')} = DATE '9999-12-31' THEN NULL ELSE {_iso('End_Date')} END AS end_date,
       CASE WHEN {_norm('Active')} IN ('yes', 'y', 'true', 't', '1') THEN true
            WHEN {_norm('Active')} IN ('no', 'n', 'false', 'f', '0') THEN false END AS active,
       Province AS province, Segment AS segment, CUSTOMR_MAIL_ID AS customr_mail_id
FROM customer_contracts
"""

CUSTOMER_NAME_CASE_SQL = """
SELECT Customer_ID, Name, upper(Name) AS name_upper,
       array_to_string(list_transform(string_split(lower(Name), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')
         AS name_title
FROM customer_contracts
"""

NORMALIZE_PROVINCE_SQL = f"SELECT DISTINCT Province, {_norm('Province')} AS province_norm FROM customer_contracts"

CONTRACTS_PROVINCE_JOIN_SQL = f"""
WITH dim AS (
  SELECT * FROM (SELECT *, {_norm('province_name')} AS n,
                        row_number() OVER (PARTITION BY {_norm('province_name')} ORDER BY province_code) AS rk
                 FROM provinces) x WHERE rk = 1)
SELECT c.Customer_ID, c.Province, d.province_code, d.province_name, d.region_name
FROM customer_contracts c LEFT JOIN dim d ON d.n = {_norm('c.Province')}
"""

PROVINCE_DIMENSION_SQL = f"""
SELECT sha256(n) AS province_key, n AS province_norm
FROM (SELECT DISTINCT {_norm('Province')} AS n FROM customer_contracts WHERE Province IS NOT NULL) d
"""

PROFILE_CONTRACTS_SQL = f"""
SELECT 'age' AS column_name, count(age) AS count, avg(age) AS mean, stddev_samp(age) AS stddev,
       CAST(min(age) AS DOUBLE) AS min, CAST(max(age) AS DOUBLE) AS max
FROM ({CLEAN_CUSTOMER_CONTRACTS_SQL}) c
"""

CONTRACT_DURATION_STATS_SQL = f"""
WITH c AS (
  SELECT regexp_replace(End_Date, '{_WS}', '', 'g') = '9999-12-31' AS running,
         {_iso(f"regexp_replace(End_Date, '{_WS}', '', 'g')")} AS e,
         {_iso(f"regexp_replace(Start_Date, '{_WS}', '', 'g')")} AS s
  FROM customer_contracts)
SELECT count(*) AS contracts, count(*) FILTER (WHERE running) AS running,
       count(*) FILTER (WHERE e IS NOT NULL AND NOT COALESCE(running, false)) AS ended,
       avg(date_diff('day', s, e)) FILTER (WHERE e IS NOT NULL AND NOT COALESCE(running, false) AND s IS NOT NULL)
         AS mean_days
FROM c
"""

RUNNING_CONTRACTS_BY_PROVINCE_SQL = f"""
WITH dim AS (
  SELECT * FROM (SELECT *, {_norm('province_name')} AS n,
                        row_number() OVER (PARTITION BY {_norm('province_name')} ORDER BY province_code) AS rk
                 FROM provinces) x WHERE rk = 1),
c AS (
  SELECT d.province_name,
         regexp_replace(c.End_Date, '{_WS}', '', 'g') = '9999-12-31' AS running,
         {_iso(f"regexp_replace(c.End_Date, '{_WS}', '', 'g')")} AS e,
         {_iso(f"regexp_replace(c.Start_Date, '{_WS}', '', 'g')")} AS s
  FROM customer_contracts c LEFT JOIN dim d ON d.n = {_norm('c.Province')})
SELECT province_name, count(*) AS contracts, count(*) FILTER (WHERE running) AS running,
       count(*) FILTER (WHERE e IS NOT NULL AND NOT COALESCE(running, false)) AS ended,
       avg(date_diff('day', s, e)) FILTER (WHERE e IS NOT NULL AND NOT COALESCE(running, false) AND s IS NOT NULL)
         AS mean_days
FROM c GROUP BY province_name
"""

KEYED_CONTRACTS_SQL = f"""
SELECT customer_id, name, age, date_of_birth, start_date, end_date, active, sha256({_norm('province')}) AS province_key,
       segment, customr_mail_id, {_norm('province')} AS province_norm
FROM ({CLEAN_CUSTOMER_CONTRACTS_SQL}) c
"""

CUSTOMER_FEATURES_SQL = f"""
WITH raw AS (SELECT DISTINCT * FROM customer_contracts),
typed AS (SELECT customer_id, start_date FROM ({CLEAN_CUSTOMER_CONTRACTS_SQL.replace('FROM customer_contracts', 'FROM raw')}) c),
contracts AS (SELECT customer_id, count(*) AS n, min(start_date) AS first_start FROM typed WHERE customer_id IS NOT NULL GROUP BY 1),
running AS (SELECT DISTINCT TRY_CAST(Customer_ID AS BIGINT) AS customer_id FROM raw WHERE {_norm('End_Date')} = '9999-12-31'),
located AS (SELECT TRY_CAST(Customer_ID AS BIGINT) AS customer_id, min(province_name) AS province_name
            FROM raw JOIN provinces ON {_norm('Province')} = lower(province_name) GROUP BY 1),
viewing AS (SELECT customerNumber AS customer_id, count(*) AS n, max(sessionRecordStartTime) AS last_session,
                   count(DISTINCT programSeriesName) FILTER (WHERE mediaType = 'series-videos') AS series
            FROM (SELECT DISTINCT * FROM tv_sessions) s WHERE customerNumber IS NOT NULL GROUP BY 1),
binges AS (SELECT customerNumber AS customer_id, count(DISTINCT programSeriesName) AS n FROM ({BINGE_WATCHERS_SQL}) b GROUP BY 1),
known AS (SELECT customer_id FROM contracts UNION SELECT customer_id FROM viewing)
SELECT customer_id, coalesce(contracts.n, 0) AS contracts, customer_id IN (SELECT customer_id FROM running WHERE customer_id IS NOT NULL) AS running,
       first_start, province_name, coalesce(viewing.n, 0) AS sessions, last_session, coalesce(series, 0) AS series,
       coalesce(binges.n, 0) AS binge_series
FROM known LEFT JOIN contracts USING (customer_id) LEFT JOIN located USING (customer_id)
LEFT JOIN viewing USING (customer_id) LEFT JOIN binges USING (customer_id)
"""

CONTRACT_CHURN_SQL = f"""
WITH typed AS (SELECT {whole_number_sql('Customer_ID', 'BIGINT')} AS id, {_iso('Start_Date')} AS s,
                      CASE WHEN regexp_replace(End_Date, '{_WS}', '', 'g') = '9999-12-31' THEN DATE '9999-12-31' ELSE {_iso('End_Date')} END AS e
               FROM customer_contracts),
known AS (SELECT * FROM typed WHERE id IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(s)), date_trunc('month', max(s)), INTERVAL 1 MONTH)) AS DATE) AS month FROM known),
held AS (SELECT DISTINCT m.month, k.id, s <= m.month - 1 AND e >= m.month - 1 AS was, s <= last_day(m.month) AND e >= last_day(m.month) AS is_now
         FROM months m, known k),
customers AS (SELECT month, id, bool_or(was) AS was, bool_or(is_now) AS is_now FROM held GROUP BY month, id)
SELECT month, count(*) FILTER (WHERE was) AS opening, count(*) FILTER (WHERE is_now AND NOT was) AS joined,
       count(*) FILTER (WHERE was AND NOT is_now) AS lost, count(*) FILTER (WHERE is_now) AS closing,
       CASE WHEN opening > 0 THEN lost / opening END AS churn_rate
FROM customers GROUP BY month
"""
