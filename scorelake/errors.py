"""Exceptions for expected job failures."""


class ScorelakeError(Exception):
    """Base exception that lets callers distinguish data errors from bugs."""


class MissingTableError(ScorelakeError):
    """An input table does not exist."""


class RuleViolationError(ScorelakeError):
    """A table violates a cleaning rule or fails the output quality gate."""


class FeedError(ScorelakeError):
    """A feed is missing a response that is required in strict mode."""


class StageFailed(ScorelakeError):
    """A refresh stage failed, so the downstream stages did not run."""


class ConvergenceError(ScorelakeError):
    """An iterative algorithm has stopped converging."""
