"""Exceptions for expected job failures, reported as messages instead of Spark stack traces."""


class QuarterbookError(Exception):
    """Base class for all quarterbook exceptions."""


class MissingInputError(QuarterbookError):
    """Raised when a job has no usable input."""


class MissingColumnError(QuarterbookError):
    """Raised when an input is missing a required column."""


class InvalidArgumentError(QuarterbookError, ValueError):
    """Raised when a parameter or setting is outside its allowed range."""


class ConstraintError(QuarterbookError):
    """Raised when a table violates a constraint required for publishing."""


class ConcurrentWriteError(QuarterbookError):
    """Raised when another job is writing to the same store or published to it first."""


class ConvergenceError(QuarterbookError):
    """Raised when a model fit fails to converge."""
