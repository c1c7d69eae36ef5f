"""Reference SQL for the write-and-read-back queries, in DuckDB's dialect.

A dataset written and read back must equal what was written, so each
statement is the reference of the written data (see ``flights_sql``).
"""

from __future__ import annotations

from zonewise.queries.flights_sql import CARRIER_PERIODS_SQL, CLEAN_FLIGHTS_SQL, MASTER_FLIGHTS_HOLIDAYS_SQL

PARTITIONED_FLIGHTS_SQL = f"""
SELECT *, CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month FROM ({CLEAN_FLIGHTS_SQL}) c
"""

REPARTITIONED_FLIGHTS_SQL = CLEAN_FLIGHTS_SQL

CARRIER_PERIODS_WRITTEN_SQL = CARRIER_PERIODS_SQL

DATED_FLIGHTS_SQL = f"""
SELECT *, DATE '2024-01-01' AS execution_date FROM ({CLEAN_FLIGHTS_SQL}) a
UNION ALL
SELECT *, DATE '2024-01-02' AS execution_date FROM ({CLEAN_FLIGHTS_SQL}) b
"""

# Text landings read back: every column a string, an empty field NULL.
_RAW_FLIGHT_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime",
    "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime", "CRSElapsedTime", "AirTime",
    "ArrDelay", "DepDelay", "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
    "LateAircraftDelay",
)

RAW_FLIGHTS_TEXT_SQL = "SELECT " + ", ".join(f"NULLIF({c}, '') AS {c}" for c in _RAW_FLIGHT_COLUMNS) + " FROM raw_flights"

RAW_AIRPORTS_SQL = "SELECT Code, Description FROM raw_airports"

RAW_CARRIERS_SQL = "SELECT Code, Description FROM raw_carriers"

ZONE_RUN_SQL = MASTER_FLIGHTS_HOLIDAYS_SQL

# Surplus copies of every repeated landing row against the distinct rows.
REPEATED_RAW_FLIGHTS_SQL = f"""
SELECT {", ".join(_RAW_FLIGHT_COLUMNS)}, 'left' AS side
FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(_RAW_FLIGHT_COLUMNS)}) AS copy FROM raw_flights) r
WHERE copy > 1
"""
