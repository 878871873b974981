"""Exceptions that fail a job before it writes incorrect data."""


class BuildError(Exception):
    """Base class for all exceptions explicitly raised by this package."""


class MissingInputError(BuildError):
    """An input does not exist, is incomplete or lacks a required column."""


class StaleTableError(BuildError):
    """A stored table was built from, or modified against, an outdated version."""


class InvalidDataError(BuildError):
    """An input contains values that would corrupt the result."""
