"""Time text parsing and calendar expressions. All days are UTC days."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: YYYY-MM-DD, optionally followed by 'T' or ' ' and HH:MM:SS with up to
# six fraction digits, optionally followed by Z or a +HH:MM / -HH:MM offset. No zone means UTC.
TIME_TEXT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def parse_time_text(text: Column) -> Column:
    """Parse time text of the accepted form to a timestamp; anything else gives NULL.

    The regular expression rejects forms Spark's own cast would accept (single-digit fields,
    outer spaces, other separators). The cast then rejects impossible dates and times such as
    February 30 or 24:00. A date followed directly by a zone gets midnight inserted first,
    since the cast does not read that form.
    """
    # Among accepted texts only a date followed by Z (11 characters) or by an offset (16)
    # has one of these lengths.
    date_with_zone = F.length(text).isin(11, 16)
    normalized = F.when(
        date_with_zone,
        F.concat(F.substring(text, 1, 10), F.lit("T00:00:00"), F.substring(text, 11, 6)),
    ).otherwise(text)
    return F.when(text.rlike(TIME_TEXT_PATTERN), normalized.try_cast("timestamp"))


def parse_time_strict(text: Column, name: str) -> Column:
    """Accepted time text to a timestamp; NULL stays NULL and anything malformed fails the
    job instead of landing a NULL that no check traces back."""
    parsed = parse_time_text(text)
    return F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"malformed {name}: "), text)))


def resolve_event_time(primary: Column, fallback: Column) -> Column:
    """Parse the first text that is present: ``primary`` unless it is NULL, else ``fallback``.

    A malformed ``primary`` yields NULL without falling back.
    """
    return F.when(primary.isNotNull(), parse_time_text(primary)).otherwise(parse_time_text(fallback))


def plus_days(ts: Column, days: int) -> Column:
    """Shift a timestamp by whole 24-hour days (the session is UTC, so no DST applies)."""
    return ts + F.make_dt_interval(F.lit(days))


def year_month(ts_or_date: Column) -> Column:
    """'YYYY-MM' of a UTC timestamp or date."""
    return F.date_format(ts_or_date, "yyyy-MM")


def day_of_week(date: Column) -> Column:
    """1 for Sunday to 7 for Saturday, as a bigint."""
    return F.dayofweek(date).cast("bigint")


# Reference SQL (DuckDB) for the same parsing, used by the tests' reference statements.

# Accepted time text with field ranges spelled out; DuckDB itself would read 24:00:00.
_SQL_TIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?"
    r"(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))?"
)


def sql_parse_time(col: str) -> str:
    """DuckDB expression: UTC timestamp of accepted time text, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{_SQL_TIME_PATTERN}') THEN "
        f"try_cast(replace(regexp_replace({col}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', ''), 'T', ' ') AS TIMESTAMP)"
        f" - to_minutes(CASE WHEN regexp_matches({col}, '[+-][0-9]{{2}}:[0-9]{{2}}$') THEN "
        f"(CASE WHEN substr({col}, -6, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({col}, -5, 2) AS INTEGER) * 60 + CAST(substr({col}, -2, 2) AS INTEGER)) "
        f"ELSE 0 END) END"
    )
