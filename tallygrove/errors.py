"""Failures that are caused by the data or the set-up, and that the caller can act on."""


class TallygroveError(Exception):
    """Base of all errors raised by this library."""


class SetupError(TallygroveError):
    """The session or a stored output is not in the state that a job needs."""


class RejectedInputError(TallygroveError):
    """A strict job met input that it cannot use."""


class TrainingDataError(TallygroveError):
    """The rows cannot be encoded or do not suffice to train a classifier."""
