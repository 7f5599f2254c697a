"""Public exception types."""


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class MalformedSourceError(ValueError):
    """Raised when a source file does not match the format expected for its table."""
