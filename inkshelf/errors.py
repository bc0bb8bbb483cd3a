"""Exceptions that abort a job. None of them leaves a table partially written."""


class InkshelfError(Exception):
    """Base class for errors that the CLI reports without a traceback."""


class TableNotFound(InkshelfError):
    """A required input table does not exist."""


class SchemaMismatch(InkshelfError):
    """A DataFrame or stored table does not match the declared schema."""


class ConstraintViolation(InkshelfError):
    """Rows contain duplicate keys or nulls in a required column."""


class EmptyBackfill(InkshelfError):
    """A backfill would have overwritten a table with an empty result."""


class MissingParameter(InkshelfError):
    """A required value for a SQL file or connection profile is missing."""


class ChecksFailed(InkshelfError):
    """At least one data quality check of severity ``error`` failed."""
