"""Exceptions that jobs raise to signal a failed run to the scheduler."""


class JobError(Exception):
    """Base class for all job errors."""


class SetupError(JobError):
    """A parameter, setting or input path is missing or invalid."""


class SchemaError(JobError):
    """A table does not match its declared schema."""


class RowCountError(JobError):
    """Rows were lost or duplicated between reading, writing and reading back."""


class DataQualityError(JobError):
    """The data violates an enforced quality rule or is insufficient for the job."""
