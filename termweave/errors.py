"""Exception types that callers may want to handle separately."""


class NotSearchableError(RuntimeError):
    """Raised when searching a table whose index is missing or incomplete."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits to a stored table first."""
