"""Errors raised by the library."""


class ValidationError(ValueError):
    """Raised when the input is empty, is missing a required column or contains no usable data."""
