"""Exceptions that jobs report to the caller or scheduler."""


class TriageError(Exception):
    """Base class for errors raised by this package."""


class MissingInputError(TriageError):
    """A required table, batch or model is missing or incomplete."""


class EmptyBatchError(TriageError):
    """A batch is empty but at least one record is required."""


class MalformedRecordsError(TriageError):
    """A batch read in strict mode contains records that do not match its schema."""


class TrainingError(TriageError):
    """A model cannot be trained on the examples, for instance because they contain only one class."""


class ConfigurationError(TriageError):
    """The session configuration or the arguments are invalid for the job."""
