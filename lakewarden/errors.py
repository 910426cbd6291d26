"""Custom exceptions raised by lakewarden jobs."""


class LakewardenError(Exception):
    """Base class for all lakewarden exceptions."""


class MissingColumnError(LakewardenError):
    """An input is missing a required column."""


class TableNotFoundError(LakewardenError):
    """The table directory is missing or empty."""


class SchemaMismatchError(LakewardenError):
    """Incoming rows do not match the data types or layout of the existing table."""


class ConcurrentWriteError(LakewardenError):
    """Another writer committed to the table during this write."""


class FeedRejectedError(LakewardenError):
    """A master data feed was rejected and cannot be applied to the dimension."""
