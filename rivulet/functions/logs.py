"""Parsing Common Log Format lines with built-in regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole line: host, ' - - [', date text, space, signed zone, '] "', upper-case method,
# space, path, ' HTTP/d.d', '" ', status digits, space, byte digits to the end.
LOG_LINE = r'^(\S+) - - \[(\S+) [+-]\d+\] "([A-Z]+) (\S+) HTTP/\d\.\d" \d+ (\d+)\z'
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"


def log_matches(line: Column) -> Column:
    return line.rlike(LOG_LINE)


def log_tokens(line: Column) -> Column:
    """The ten space-separated tokens of a line that matches :data:`LOG_LINE`.

    Every part of the layout is a run of non-space characters joined by single spaces,
    so on a matching line the tokens are: host, '-', '-', '[date', 'zone]', '"METHOD',
    path, 'HTTP/x.y"', status, bytes. One split is much cheaper than one regular
    expression match per field.
    """
    return F.split(line, " ")


def wall_clock(text: Column, fmt: str = LOG_TIME_FORMAT) -> Column:
    """``text`` as TIMESTAMP_NTZ, or NULL when it is not a real calendar time.

    ``to_timestamp_ntz`` raises on an impossible date under ANSI mode, so it only runs
    where the lenient ``try_to_timestamp`` already found a valid time.
    """
    valid = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(fmt)))
