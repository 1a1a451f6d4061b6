"""Exceptions for failures that a job operator can act on."""


class RailgaugeError(Exception):
    """Base class for this package's errors; the CLI prints them without a traceback."""


class UnindexedDateError(RailgaugeError):
    """The requested date is not in the source index."""


class UnreadableFileError(RailgaugeError):
    """An input file cannot be opened, is not a complete Parquet file, or is missing a column."""


class UnknownVersionError(RailgaugeError):
    """The requested version does not exist in the store."""


class NoAlertsError(RailgaugeError):
    """The alert archive has no alerts for the configured routes."""


class NoHistoryError(RailgaugeError):
    """Reports were requested before any delays were stored."""


class MissingDocumentError(RailgaugeError):
    """A published report was not found at its expected path."""


class UnreadableDocumentError(RailgaugeError):
    """A published report is not a complete JSON document."""


class NoSharedFolderError(RailgaugeError):
    """No shared directory accessible to all executors is configured for the cluster."""
