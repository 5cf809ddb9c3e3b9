"""Errors that stop a job before it publishes anything."""

from collections.abc import Iterable


class ValidationError(Exception):
    """Raised when validation fails. ``problems`` lists every failure."""

    def __init__(self, problems: Iterable[str]):
        self.problems = list(problems)
        super().__init__("; ".join(self.problems))


class SchemaMismatchError(ValidationError):
    """Raised when a source table column is missing or has the wrong data type."""


class TotalsMismatchError(ValidationError):
    """Raised when totals fail to reconcile."""
