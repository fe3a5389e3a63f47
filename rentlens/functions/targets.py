"""Target transforms for model training: ln(1 + rent), or untransformed rent."""

from typing import Literal

from rentlens.errors import InvalidInput

TargetTransform = Literal["log1p", "none"]
LOG_RENT, PLAIN_RENT = "log1p", "none"

# (forward, inverse) SQL functions that convert between rent in rupees and the target.
_TRANSFORM_FUNCTIONS = {LOG_RENT: ("log1p", "expm1"), PLAIN_RENT: ("double", "double")}


def to_target(transform: TargetTransform, rent: str) -> str:
    if transform not in _TRANSFORM_FUNCTIONS:
        raise InvalidInput(
            f"The target transform must be one of: {', '.join(_TRANSFORM_FUNCTIONS)}."
        )
    return f"{_TRANSFORM_FUNCTIONS[transform][0]}({rent})"


def to_rent(transform: TargetTransform, prediction: str) -> str:
    return f"{_TRANSFORM_FUNCTIONS[transform][1]}({prediction})"
