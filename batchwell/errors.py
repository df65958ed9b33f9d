"""Exceptions for expected job failures, so a scheduler can distinguish them from crashes."""


class JobError(RuntimeError):
    """Base class for errors that stop a job from publishing its output."""


class RejectedRecordsError(JobError):
    """A job in strict mode found an invalid record that would otherwise have been quarantined."""


class RowCountMismatchError(JobError):
    """The number of rows written does not match the expected row count."""


class PageFetchError(JobError):
    """An API page could not be fetched or decoded."""


class ConvergenceError(JobError):
    """An iterative algorithm did not converge within the maximum number of iterations."""
