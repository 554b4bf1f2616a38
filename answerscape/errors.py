"""Custom exceptions raised by jobs."""


class DataQualityError(ValueError):
    """The input failed an enforced data quality check."""


class SizeLimitError(RuntimeError):
    """A table that must be small, such as a list of centres, exceeded its size limit."""


class ConvergenceError(RuntimeError):
    """A fit that must converge reached its iteration limit without converging."""
