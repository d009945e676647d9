"""Exceptions raised for expected job failures."""


class ShelfcastError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class InputError(ShelfcastError, ValueError):
    """A table, column or setting is missing or invalid."""


class SafetyCheckError(ShelfcastError):
    """A result failed a safety check and must not be published."""
