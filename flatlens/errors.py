"""Exceptions for input errors that the user can fix."""


class MissingInputError(Exception):
    """Raised when a required source, column, stored table or saved model is missing."""


class BadInputError(Exception):
    """Raised when an input exists but would produce an incorrect or incomplete result."""
