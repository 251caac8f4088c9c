"""Common-log-format grammar as native expressions.

A line counts only if the whole line reads
``HOST - - [TIME ZONE] "METHOD PATH HTTP/d.d" STATUS BYTES`` where HOST, TIME
and PATH contain no white space, ZONE is a sign and digits, METHOD is
upper-case ASCII letters, STATUS and BYTES are ASCII digits and BYTES fits
a 32-bit signed integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.functions.text import WHITESPACE_CLASS

_TOKEN = f"([^{WHITESPACE_CLASS}]+)"
LOG_LINE_PATTERN = (
    rf"^{_TOKEN} - - \[{_TOKEN} [+-][0-9]+\] "
    rf"\"([A-Z]+) {_TOKEN} HTTP/[0-9]\.[0-9]\" ([0-9]+) ([0-9]+)\z"
)

TIME_PATTERN = r"^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


# Captured fields are joined with U+001C, a separator that the grammar's
# no-white-space tokens can never contain.
_PACK_SEP = "\x1c"


def calendar_date(time_text: Column) -> Column:
    """The date of ``d/Mon/yyyy:HH:mm:ss``, whatever its clock reads; NULL for
    an impossible date."""
    return F.when(time_text.rlike(TIME_PATTERN), F.try_to_date(F.get(F.split(time_text, ":"), 0), "d/MMM/yyyy"))


def wall_clock(time_text: Column) -> Column:
    """``d/Mon/yyyy:HH:mm:ss`` as TIMESTAMP_NTZ; NULL for impossible dates
    such as 31 June and clock times such as 23:59:60.

    The calendar date is parsed on its own (a DATE has no zone) and the
    clock fields are added as numbers, so the result is the wall-clock
    time as written whatever the session's time zone.
    """
    parts = F.split(time_text, ":")
    day = calendar_date(time_text)
    return F.when(F.get(parts, 3).try_cast("int") < 60, F.try_make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.get(parts, 1).try_cast("int"), F.get(parts, 2).try_cast("int"),
        F.get(parts, 3).try_cast("decimal(8,6)")))


def parse_log_lines(df: DataFrame, line: str = "line", with_datetime: bool = False) -> DataFrame:
    """Add ``valid`` plus the parsed ``host``, ``time_text``, ``path``,
    ``bytes`` and ``status`` of each line (NULL when the line does not match), and with
    ``with_datetime`` the wall-clock ``datetime``.

    The grammar's regular expression runs once per line: a matching line
    is rewritten to its captured fields joined by a separator (a rewrite
    always changes a matching line and never touches another). The fields
    are then emitted through a one-row generator, a boundary that later
    filters are not pushed beneath, so they never re-run the expression.
    """
    text = F.col(line)
    packed = F.regexp_replace(text, LOG_LINE_PATTERN, _PACK_SEP.join(["$1", "$2", "$4", "$6", "$5"]))
    step = df.withColumn("_packed", packed)
    fields = F.split(F.col("_packed"), _PACK_SEP)
    nbytes = F.get(fields, 3).try_cast("int")
    valid = (F.col("_packed") != text) & nbytes.isNotNull()
    time_text = F.when(valid, F.get(fields, 1))
    parts = [valid.alias("valid"), F.when(valid, F.get(fields, 0)).alias("host"),
             time_text.alias("time_text"), F.when(valid, F.get(fields, 2)).alias("path"),
             F.when(valid, nbytes).alias("bytes"), F.when(valid, F.get(fields, 4)).alias("status")]
    if with_datetime:
        parts.append(wall_clock(time_text).alias("datetime"))
    return (step.select("*", F.inline(F.array(F.struct(*parts)))).drop("_packed"))


def valid_log_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Only the lines that follow the grammar, with host, path, bytes and
    the wall-clock ``datetime``."""
    return parse_log_lines(df, line, with_datetime=True).where(F.col("valid"))
