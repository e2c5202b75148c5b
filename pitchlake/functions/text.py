"""Strict parsers for feed text: dates, clocks, scores and whole JSON files.

Invalid input yields null instead of raising, regardless of the session's ANSI mode.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake.functions.binding import let

# Disable the non-standard syntax that Spark's JSON parser accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON allows duplicate keys (the last value is used), but Spark's variant type rejects them without this setting.
ALLOW_DUPLICATE_JSON_KEYS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_END_SENTINEL = f"end_{secrets.token_hex(16)}"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_iso_date(column: str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.expr(
        rf"if({column} RLIKE r'^(?!0000)\d{{4}}-\d\d-\d\d\z', try_cast({column} AS DATE), NULL)"
    )


def parse_clock_seconds(column: str) -> Column:
    """Parse a minutes:seconds match clock, such as ``07:05`` or ``101:30``, into seconds."""
    minutes, seconds = (
        f"try_cast(substring_index({column}, ':', {index}) AS BIGINT)"
        for index in (1, -1)
    )
    return F.expr(
        rf"if({column} RLIKE r'^\d{{1,3}}:[0-5]\d\z', 60 * {minutes} + {seconds}, NULL)"
    )


def parse_time_micros(column: str) -> Column:
    """Parse a time in exact HH:mm:ss.SSS format, with hours from 00 to 23, into microseconds."""
    hours, minutes, seconds = (
        f"try_cast(substr({column}, {start}, 2) AS BIGINT)" for start in (1, 4, 7)
    )
    micros = f"1000 * (1000 * (3600 * {hours} + 60 * {minutes} + {seconds}) + try_cast(right({column}, 3) AS BIGINT))"
    return F.expr(
        rf"if({column} RLIKE r'^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{3}}\z', {micros}, NULL)"
    )


def parse_int(column: str) -> Column:
    """Parse a 32-bit integer from a number or a string of digits."""
    as_json = F.to_json(F.col(column).cast("variant"))
    return F.when(
        as_json.rlike(r'^(-?\d+|"\d+")\z'), F.btrim(as_json, F.lit('"')).try_cast("int")
    )


def json_record_count(column: str) -> Column:
    """Return the record count if the text is exactly one JSON array of objects, otherwise null.

    Spark's parser accepts a single object as an array and ignores anything after the first value. To detect
    both cases, the text is wrapped in a two-element array whose second element is a random sentinel that the
    input cannot forge. Records are only checked for syntax; none of their fields are materialised.
    """
    wrapped = F.concat(
        F.lit("["), F.col(column), F.lit(f',[{{"{_END_SENTINEL}":true}}]]')
    )
    parsed = F.from_json(
        wrapped, f"array<array<struct<{_END_SENTINEL}: boolean>>>", STRICT_JSON_OPTIONS
    )

    def count_records(outer_array: Column) -> Column:
        records = F.get(outer_array, 0)
        has_sentinel = F.get(F.get(outer_array, 1), 0)[_END_SENTINEL]
        return F.when(
            has_sentinel & F.forall(records, F.isnotnull), F.array_size(records)
        )

    return let(parsed, count_records)
