"""Exceptions that callers can catch and handle."""


class LotwiseError(Exception):
    """Base class for this library's exceptions."""


class MissingTableError(LotwiseError):
    """A required table does not exist."""


class SchemaConflictError(LotwiseError):
    """An append would change the data type of an existing column."""


class LoadError(LotwiseError):
    """A feed could not be written to its table."""


class NoRowsError(LotwiseError):
    """The training or test set is empty."""


class MissingModelError(LotwiseError):
    """No saved model exists at the given path."""


class InvalidModelError(LotwiseError):
    """The artifact at the given path is not a valid utilisation model."""
