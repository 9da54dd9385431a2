"""Exceptions for user-facing job failures."""


class LapwiseError(Exception):
    """Base class for all lapwise exceptions."""


class MissingInputError(LapwiseError):
    """A required source file or table does not exist or cannot be read."""


class EmptySelectionError(LapwiseError):
    """A requested season, race or driver has no data to analyse."""


class DataCheckError(LapwiseError):
    """A job's output failed a consistency check."""


class ConfigurationError(LapwiseError):
    """A required setting or folder is missing or invalid."""


class ConvergenceError(LapwiseError):
    """An iterative fit did not converge to the required tolerance."""
