"""Naming conventions for hourly files, hourly outputs, packs and daily files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    format_string,
    lit,
    regexp_extract,
    substring,
)

from devpulse.functions.columns import ColumnOrName

# Captures the date and the unpadded hour from a name like 2020-06-07-5.json.gz.
HOUR_FILE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})-(1?[0-9]|2[0-3])\.json\.gz"


def hour_file_name(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """The archive's name for an hour, like `2020-06-07-5.json.gz`."""
    return format_string("%s-%d.json.gz", date_format(day, "yyyy-MM-dd"), hour)


def hourly_output_name(
    event_type: ColumnOrName, day: ColumnOrName, hour: ColumnOrName
) -> Column:
    """Return the output name for an event type and hour, e.g. `PushEvent_2020060705.json`."""
    return format_string(
        "%s_%s%02d.json", event_type, date_format(day, "yyyyMMdd"), hour
    )


def pack_name(event_type: ColumnOrName, day: ColumnOrName) -> Column:
    """The label of one type's events of a day, like `PushEvent_20200607.json.gz`."""
    return concat(event_type, lit("_"), date_format(day, "yyyyMMdd"), lit(".json.gz"))


def daily_file_name(day: ColumnOrName) -> Column:
    """The label of all lines of a day, like `2020-06-07.json.gz`."""
    return concat(date_format(day, "yyyy-MM-dd"), lit(".json.gz"))


def extract_hour_file_name(path: ColumnOrName) -> Column:
    """Extract an hourly file's name from its path or the path of one of its part files."""
    return regexp_extract(path, rf"/({HOUR_FILE_PATTERN})(/[^/]*)?$", 1)


def extract_file_day(file_name: ColumnOrName) -> Column:
    """Extract the date from an hourly file name."""
    return substring(file_name, 1, len("yyyy-MM-dd")).try_cast("date")


def extract_file_hour(file_name: ColumnOrName) -> Column:
    """Extract the hour from an hourly file name."""
    return regexp_extract(file_name, HOUR_FILE_PATTERN, 2).try_cast("int")
