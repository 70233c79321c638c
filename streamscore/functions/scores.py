"""Reading a numeric score out of a model completion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamscore.functions.text import strip_ws

# One plain decimal number: optional sign, digits with an optional point (or a
# point and digits), optional exponent.  ASCII digits only.
SCORE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_score(completion: str | Column, fallback: float | None = 0.0) -> Column:
    """Score of a completion, or ``fallback`` when it is not one plain number.

    Takes the completion up to its first line feed, strips Unicode white space
    from both ends, and accepts it only if it matches :data:`SCORE_PATTERN` and
    is finite.  There is no range check.  ``fallback=None`` leaves failures
    null so that they stay out of averages.
    """
    col = F.col(completion) if isinstance(completion, str) else completion
    head = strip_ws(F.substring_index(col, "\n", 1))
    value = head.try_cast("double")
    parsed = F.when(
        head.rlike(SCORE_PATTERN) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))),
        value,
    )
    if fallback is None:
        return parsed
    return F.coalesce(parsed, F.lit(float(fallback)))
