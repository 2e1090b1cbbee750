"""Exceptions raised for missing or invalid data."""


class DataError(Exception):
    """Base class for data errors that prevent a job from continuing."""


class MissingInputError(DataError):
    """A required pack or day of hourly files is missing from storage."""


class InvalidLineError(DataError):
    """A line read in strict mode is not a valid event."""


class NotUniqueError(DataError):
    """A column that must be unique contains duplicates."""


class SchemaError(DataError):
    """A new schema would drop or change an existing field."""
