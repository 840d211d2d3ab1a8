"""Exceptions that callers are expected to handle."""


class FerrylaneError(Exception):
    """Base class for all exceptions intentionally raised by this library."""


class GateFailed(FerrylaneError):
    """Raised when a validation check for ``step`` fails; downstream steps must not run."""

    def __init__(self, step: str, reason: str):
        super().__init__(f"{step}: {reason}")
        self.step = step


class PhaseDependencyError(FerrylaneError):
    """Raised when a migration step starts before its upstream steps have completed."""


class ConcurrentCommitError(FerrylaneError):
    """Raised when another writer commits to the same warehouse first."""
