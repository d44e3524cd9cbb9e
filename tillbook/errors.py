"""Exception types for failures that callers need to distinguish."""


class TillbookError(Exception):
    """Base class for errors raised by this package."""


class SchemaMismatchError(TillbookError):
    """A declared column is missing from a source table or has the wrong data type."""


class CalendarMismatchError(TillbookError):
    """A fact table is accessed with different period boundaries than it was built with."""


class TableNotFoundError(TillbookError):
    """A required fact table does not exist, and the job is not allowed to create it."""

    def __init__(self, table: str):
        super().__init__(f"there is no fact table {table}")


class SourceChangedError(TillbookError):
    """A single-file source was replaced after a stream started replaying it."""

    def __init__(self, table: str, stream: str):
        super().__init__(
            f"{table} has changed since {stream} replayed it; start over in a new target,"
            " and deliver a table that grows as a folder of files"
        )


class DatabaseUnavailableError(TillbookError):
    """A working database connection could not be established."""


class ReportNotFoundError(TillbookError, LookupError):
    """A merchant's report is withheld because one of its deals has expired."""

    def __init__(self, business_id: int):
        super().__init__(
            f"no daily deal report for business {business_id}: a deal has expired"
        )
        self.business_id = business_id
