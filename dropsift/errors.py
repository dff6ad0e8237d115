"""User-facing exceptions with actionable error messages."""


class DropsiftError(Exception):
    """Base class for dropsift errors."""


class MissingInputError(DropsiftError):
    """A required file, directory, store or table does not exist."""


class MissingConnectorError(DropsiftError):
    """The Spark session is missing the connector JARs for an external system."""


class SchemaMismatchError(DropsiftError):
    """The columns or data types do not match the table's schema."""


class InvalidDataError(DropsiftError):
    """A row failed validation in a strict job."""


class ExportError(DropsiftError):
    """An export is incomplete or would overwrite existing data."""


class WriteConflictError(DropsiftError):
    """Another job modified the store concurrently."""
