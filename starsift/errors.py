"""Exceptions for user-fixable errors, each raised with a message describing the problem."""


class StarsiftError(Exception):
    """Base class for all errors raised explicitly by the library."""


class InputError(StarsiftError):
    """An input is invalid, e.g. wrong columns, no banks or an invalid setting."""


class MissingInputError(InputError):
    """An input path does not exist."""


class MissingColumnsError(InputError):
    """An input is missing columns required by its schema."""


class OutputError(StarsiftError):
    """An output location cannot be written safely."""


class DatabaseError(StarsiftError):
    """A database connection or SQL statement failed."""
