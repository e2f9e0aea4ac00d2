"""Job-level failures. Bad rows are data; only these stop a job."""


class BudgetJobError(Exception):
    """Base class of every failure this library raises on purpose."""


class InvalidDataError(BudgetJobError):
    """An input path cannot be read, or an input has no usable rows where one is required."""


class MissingRequiredColumnsError(BudgetJobError):
    """An input lacks one or more of the required budget columns."""

    def __init__(self, missing):
        self.missing = sorted(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


class DatabaseExecutionError(BudgetJobError):
    """A write to a relational database failed."""


class InvalidParameterError(BudgetJobError, ValueError):
    """A job parameter is out of range, such as a future year or a month of 13."""
