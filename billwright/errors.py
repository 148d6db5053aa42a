"""Job exceptions with user-facing error messages."""


class JobError(Exception):
    """Base class for job failures; the message describes the cause."""


class InputError(JobError):
    """Raised when an input is missing or malformed."""


class EmptyExportError(JobError):
    """Raised when an export has no data to write."""
