"""Exception types raised by deskwatch."""


class DeskwatchError(Exception):
    """Base class of all errors raised by this package."""


class ConfigurationError(DeskwatchError):
    """A required setting is missing or invalid for the job."""


class ValidationError(DeskwatchError):
    """The data failed a check that downstream steps depend on."""


class ModelError(DeskwatchError):
    """A model is missing, or cannot be trained or loaded."""


class StorageError(DeskwatchError):
    """A write failed, or the data read back did not match what was written."""
