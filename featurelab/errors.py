"""Exceptions raised when a job's arguments or input data fail validation."""


class Refusal(ValueError):
    """Base class for non-retryable validation errors."""


class RequestError(Refusal):
    """A method name, model name or parameter is invalid."""


class InputError(Refusal):
    """The input data is unsuitable for the job, for example because one of two labels is missing."""


class NoExamplesError(InputError):
    """No training examples remain."""


class RejectedLinesError(InputError):
    """Strict validation found malformed lines."""
