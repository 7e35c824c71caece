"""Exceptions that tell an operator what to fix before rerunning a job."""


class RollbookError(Exception):
    """Base class for all exceptions that this library raises explicitly."""


class MissingColumnError(RollbookError):
    """An input is missing a required column."""


class MissingInputError(RollbookError):
    """A required file or directory does not exist."""


class MalformedInputError(RollbookError):
    """A required sheet cannot be parsed."""


class UnknownSettingError(RollbookError):
    """An unknown rule or job option was specified."""


class CourseNotReportableError(RollbookError):
    """A report cannot be generated for the requested course."""


class SharedFolderError(RollbookError):
    """A cluster session has no shared directory configured that all executors can access."""


class LimitExceededError(RollbookError):
    """A list used to build a query plan, such as a report's columns, exceeds its size limit."""


class ConcurrentImportError(RollbookError):
    """Two concurrent imports modified the same table partition. The later one was not committed."""
