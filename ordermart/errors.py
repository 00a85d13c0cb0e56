"""The errors that jobs raise on purpose."""


class OrderMartError(Exception):
    """Base of all errors raised by this library."""


class ConfigurationError(OrderMartError):
    """The session or its catalog is not set up as the job needs it."""


class MissingTableError(OrderMartError, KeyError):
    """A source lacks a table that the job reads."""

    def __str__(self) -> str:
        table, folder = self.args
        return f"{folder} has no table {table}."


class MissingColumnsError(OrderMartError, ValueError):
    """Delivered data lacks required columns."""


class EmptyStagingError(OrderMartError):
    """There are no staged lines, so a load would wipe the warehouse."""

    def __init__(
        self, message: str = "The staging table is empty; there is nothing to load."
    ):
        super().__init__(message)


class TooManyRejectsError(OrderMartError):
    """A load lost more of the staged lines than its caller allows, so it was not published."""


class IntegrityError(OrderMartError):
    """The tables would not fit together, so nothing was published."""


class ConcurrentUpdateError(OrderMartError):
    """Another job published to the warehouse while this one was at work."""


class ReportArgumentError(OrderMartError, ValueError):
    """A report was asked for something that the warehouse does not have."""
