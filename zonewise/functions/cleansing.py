"""Typing and cleansing of landing text.

Every function here is a native Spark expression, so a cleansing step is one
projection that runs inside whole-stage code generation with no shuffle. Bad
values become NULL rather than failing the job: ``try_cast`` is used where a
plain cast would throw under ANSI mode.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Outer white space: spaces, tabs, carriage returns and newlines.
OUTER_WHITESPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Text of an optionally signed whole number with outer blanks.
WHOLE_NUMBER_PATTERN = r"^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$"


def whole_number(c: ColumnOrName, dtype: str = "int") -> Column:
    """An optionally signed whole number with outer blanks, within the range of ``dtype``.

    Anything else (``NA``, empty text, ``12.7``, ``1e2``, out of range, NULL) gives NULL.
    The pattern test comes first because a failed ``try_cast`` costs an
    exception inside the JVM; placeholder-heavy columns would pay it on most rows.
    """
    text = _col(c)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast(dtype))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast many columns in one projection; values that do not fit become NULL."""
    return df.withColumns({name: whole_number(name, dtype) for name, dtype in types.items()})


def null_placeholder(c: ColumnOrName, token: str = "NA") -> Column:
    """NULL where the value is exactly ``token``; other values unchanged."""
    return F.nullif(_col(c), F.lit(token))


def null_placeholders(df: DataFrame, columns: Iterable[str], token: str = "NA") -> DataFrame:
    return df.withColumns({name: null_placeholder(name, token) for name in columns})


def parse_flag(
    c: ColumnOrName,
    true_tokens: Iterable[str] = ("1",),
    false_tokens: Iterable[str] = ("0",),
    normalize: bool = False,
) -> Column:
    """A boolean from text tokens, NULL for anything else.

    With ``normalize`` the text is trimmed of outer white space and lower-cased
    first, so ``' Yes'`` and ``'y'`` can both count as true.
    """
    value = normalize_string(c) if normalize else _col(c)
    return (
        F.when(value.isin(*list(true_tokens)), F.lit(True))
        .when(value.isin(*list(false_tokens)), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


# Tokens accepted by ``parse_yes_no`` after trimming and lower-casing.
YES_TOKENS = ("yes", "y", "true", "t", "1")
NO_TOKENS = ("no", "n", "false", "f", "0")


def parse_yes_no(c: ColumnOrName) -> Column:
    return parse_flag(c, YES_TOKENS, NO_TOKENS, normalize=True)


def hhmm_to_minutes(c: ColumnOrName) -> Column:
    """Clock time written as hhmm to minutes since midnight: 930 gives 570.

    The value is not validated, so 2400 gives 1440 and 975 gives 615.
    """
    v = _col(c).cast("int")
    return ((v / 100).cast("int") * 60 + v % 100).cast("smallint")


def date_from_parts(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """The date of three integer parts, NULL when a part is NULL or no such day exists."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), zero, zero, zero).cast("date")


def normalize_string(c: ColumnOrName) -> Column:
    """Outer white space removed and every character lower-cased; idempotent, NULL stays NULL."""
    return F.lower(F.regexp_replace(_col(c), OUTER_WHITESPACE, ""))


def strip_outer(c: ColumnOrName) -> Column:
    return F.regexp_replace(_col(c), OUTER_WHITESPACE, "")


def parse_iso_date(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text forming a real date, else NULL."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def parse_date(c: ColumnOrName, formats: Iterable[str] = ("yyyy-MM-dd",)) -> Column:
    """The first of ``formats`` that parses the text to a real date, else NULL."""
    return F.coalesce(*[F.try_to_date(_col(c), fmt) for fmt in formats])


def null_sentinel(c: ColumnOrName, sentinel) -> Column:
    """NULL where a typed value equals a sentinel such as 9999-12-31."""
    value = _col(c)
    return F.when(~value.eqNullSafe(F.lit(sentinel)), value)


def null_sentinels(df: DataFrame, rules: Mapping[str, object]) -> DataFrame:
    return df.withColumns({name: null_sentinel(name, sentinel) for name, sentinel in rules.items()})


def standard_name(name: str) -> str:
    """A trimmed, lower snake_case column name: ``'end Date'`` gives ``end_date``."""
    name = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip()) if not name.isupper() else name.strip()
    return re.sub(r"[^0-9a-z]+", "_", name.lower()).strip("_")


def standardize_names(df: DataFrame, overrides: Mapping[str, str] | None = None, snake: bool = True) -> DataFrame:
    """Rename every column to its standard name, in place.

    ``overrides`` maps original names to chosen ones. With ``snake`` false the
    names are only trimmed and lower-cased. Two columns ending up with one name
    raise ``ValueError`` rather than producing an ambiguous table.
    """
    overrides = dict(overrides or {})
    names = [
        overrides.get(c, standard_name(c) if snake else c.strip().lower()) for c in df.columns
    ]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both standardize to {new!r}")
        seen[new] = original
    return df.toDF(*names)
