"""Errors raised by the library."""


class InputError(ValueError):
    """Raised when a file, table, name or pattern fails validation, before anything is written."""
