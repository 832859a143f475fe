"""Exceptions for input and configuration errors that the user can fix."""


class TillrollError(Exception):
    """Base class for user-facing errors. The CLI prints these without a stack trace."""


class MissingInputError(TillrollError):
    """No input exists at any of the candidate locations."""


class UnreadableInputError(TillrollError):
    """An input file cannot be opened, or is not in the expected format."""


class MissingColumnsError(TillrollError):
    """An input is missing required columns."""


class SettingsError(TillrollError, ValueError):
    """A setting is out of range, or a required Spark config is missing."""
