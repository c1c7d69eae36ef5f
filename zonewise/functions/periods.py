"""Operating periods written inside carrier descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.functions.cleansing import strip_outer

# A trailing "(S - E)" group: S four digits starting with 1 or 2, spaces around
# the dash optional, E the text up to the closing parenthesis. The greedy name
# group makes the match take the last such group, so parentheses inside the
# name stay part of it.
PERIOD_PATTERN = r"(?s)^(.*)\(([12][0-9]{3})\s*-\s*([^)]*)\)\s*$"


def extract_period(df: DataFrame, colname: str = "Description") -> DataFrame:
    """Add ``CarrierName``, ``OperationsStartYear`` and ``OperationsEndYear``.

    ``Acme Lines (Cargo) (1978 - )`` gives ``Acme Lines (Cargo)``, 1978 and an
    open (NULL) end. A blank or non-numeric end is open. Without a trailing
    period all three are NULL.
    """
    text = F.col(colname)
    matched = text.rlike(PERIOD_PATTERN)
    return df.withColumns(
        {
            "CarrierName": F.when(matched, strip_outer(F.regexp_extract(text, PERIOD_PATTERN, 1))),
            "OperationsStartYear": F.when(
                matched, F.regexp_extract(text, PERIOD_PATTERN, 2).try_cast("smallint")
            ),
            "OperationsEndYear": F.when(
                matched, F.regexp_extract(text, PERIOD_PATTERN, 3).try_cast("smallint")
            ),
        }
    )
