"""Letter grades from GPA bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade bands: (letter, inclusive lower GPA bound), best first; below the
# last bound the grade is FALLBACK_GRADE.
GRADE_BANDS: tuple[tuple[str, float], ...] = (("A", 3.6), ("B", 3.2), ("C", 2.8))
FALLBACK_GRADE = "D"


def grade_of(gpa: Column, bands: Sequence[tuple[str, float]] = GRADE_BANDS,
             fallback: str = FALLBACK_GRADE) -> Column:
    """The band letter of ``gpa``; NaN takes the fallback grade, null stays null.

    NaN is tested first because Spark orders NaN above every number, so
    ``NaN >= 3.6`` would otherwise be true.
    """
    expr = F.when(gpa.isNull(), F.lit(None).cast("string")).when(F.isnan(gpa), F.lit(fallback))
    for letter, lower in bands:
        expr = expr.when(gpa >= F.lit(lower), F.lit(letter))
    return expr.otherwise(F.lit(fallback))
