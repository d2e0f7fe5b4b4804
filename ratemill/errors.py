"""Exceptions raised by ratemill."""


class RatemillError(Exception):
    """Base class for all ratemill errors."""


class LayoutError(RatemillError):
    """Columns are missing or do not match the expected table or DataFrame schema."""


class TargetError(RatemillError):
    """A table or folder does not exist or cannot be written in the requested mode."""


class LoadError(RatemillError):
    """Input files contain records that cannot be loaded into the target table."""


class ModelError(RatemillError):
    """A model is missing, malformed or cannot be trained on the given data."""


class SetupError(RatemillError):
    """The Spark session is missing configuration that the job requires."""
