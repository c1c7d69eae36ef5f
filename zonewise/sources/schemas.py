"""Declared schemas of the landing and clean datasets.

Landing text is read with these schemas so that no reader infers types: every
landing column is a string, exactly as a delimited-text reader with a header
returns it.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# Columns of one landing flight record, in file order.
RAW_FLIGHT_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek",
    "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime",
    "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime",
    "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# Columns of the landing customer file, in file order.
RAW_CONTRACT_COLUMNS = (
    "Customer_ID", "Name", "Age", "Date_of_Birth", "Start_Date", "End_Date",
    "Active", "Province", "Segment", "CUSTOMR_MAIL_ID",
)

LOOKUP_COLUMNS = ("Code", "Description")


def all_strings(columns) -> StructType:
    """A schema of nullable string columns with the given names, in order."""
    return StructType([StructField(name, StringType(), True) for name in columns])


RAW_FLIGHTS_SCHEMA = all_strings(RAW_FLIGHT_COLUMNS)
RAW_LOOKUP_SCHEMA = all_strings(LOOKUP_COLUMNS)
RAW_CONTRACTS_SCHEMA = all_strings(RAW_CONTRACT_COLUMNS)

TV_SESSIONS_DDL = (
    "year int, month int, mediaType string, reach60Srd int, source string, "
    "customerNumber bigint, sessionRecordStartTime timestamp_ntz, programGenreLevel string, "
    "programSeriesName string, programSeasonEpisode string"
)

# One row for each carrier running in a year, and one unlisted row for the year itself.
CARRIER_SNAPSHOTS_DDL = "Code string, CarrierName string, listed boolean, year int"

# Declared schemas of the landing datasets by name.
LANDING_SCHEMAS = {
    "raw_flights": RAW_FLIGHTS_SCHEMA,
    "raw_airports": RAW_LOOKUP_SCHEMA,
    "raw_carriers": RAW_LOOKUP_SCHEMA,
    "customer_contracts": RAW_CONTRACTS_SCHEMA,
}
