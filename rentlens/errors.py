"""Exceptions for user-actionable job failures."""


class RentLensError(Exception):
    """Base exception. The message describes the problem and how to fix it."""


class MissingInputError(RentLensError):
    """A table, file, model or published schema does not exist."""


class InvalidInput(RentLensError):
    """An input is missing required columns, or an argument has an unknown value."""


class DataMismatchError(RentLensError):
    """The data does not match the data used by an earlier run or a saved model."""


class DataIntegrityError(RentLensError):
    """Prepared training data failed its integrity checks."""


class StageFailedError(RentLensError):
    """A study stage failed. The original exception is chained as the cause."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage '{stage}' failed: {cause}")
        self.stage = stage
