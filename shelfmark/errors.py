"""Exceptions raised when a job fails validation."""

from shelfmark.schema import REQUIRED_HEADERS

MISSING_HEADERS_MESSAGE = (
    f"a register file must have the headers {list(REQUIRED_HEADERS)}"
)


class ShelfmarkError(Exception):
    """Base class for expected job errors."""


class ConfigError(ShelfmarkError, ValueError):
    """A job parameter or session setting is missing or malformed."""


class NoInputError(ShelfmarkError, FileNotFoundError):
    """No input files were found at the given path."""


class MissingHeadersError(ShelfmarkError, KeyError):
    """A register file is missing a required header."""


class UnknownColumnError(ShelfmarkError, KeyError):
    """A requested column does not exist in the table."""


class DuplicateIdError(ShelfmarkError, IndexError):
    """An export would contain duplicate ids."""


class ExportMismatchError(ShelfmarkError):
    """Written exports do not match the expected records."""


class NothingToLearnError(ShelfmarkError):
    """A model has no training examples."""
