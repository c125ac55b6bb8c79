"""Exceptions raised for expected job failures. All other errors propagate from Spark."""

from collections.abc import Iterable


class DemandLabError(Exception):
    """Base class of this package's errors."""


class MissingInputError(DemandLabError):
    """A required table, model or upstream stage does not exist."""


class MissingColumnsError(DemandLabError):
    """A table is missing columns required by a job or model; ``columns`` lists all of them."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"missing columns: {', '.join(self.columns)}")


class OutputConflictError(DemandLabError):
    """The output path already contains files that were not written by this package."""


class InsufficientDataError(DemandLabError):
    """The data has too few usable rows or too little variance to fit a model."""


class TooManyLevelsError(DemandLabError):
    """The categorical levels exceed the size limit for one-hot column names."""


class StageFailedError(DemandLabError):
    """A pipeline stage failed; ``stage`` holds its name."""

    def __init__(self, stage: str, cause: Exception):
        self.stage = stage
        super().__init__(f"stage {stage} failed: {cause}")
