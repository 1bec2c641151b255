"""Decoding of account codes and the student cohort."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender as written in the account file -> code.
GENDER_CODES = {"男": "M", "女": "F"}
# Student type as written in the account file -> code:
# undergraduate (U), master (M), PhD (P).
STUDENT_TYPE_CODES = {"本科": "U", "硕士": "M", "博士": "P"}


def decode(column: Column, codes: dict[str, str]) -> Column:
    """Exact lookup of ``column`` in ``codes``; NULL for any other or NULL value."""
    mapping = F.create_map(*[F.lit(x) for kv in codes.items() for x in kv])
    return F.try_element_at(mapping, column)


def cohort(student_type: Column, study_year: Column) -> Column:
    """'U1'..'U4' for undergraduates in years 1-4, 'M', 'P', otherwise 'W'."""
    return (
        F.when(
            (student_type == "U") & study_year.between(1, 4),
            F.concat(F.lit("U"), study_year.cast("string")),
        )
        .when(student_type == "M", F.lit("M"))
        .when(student_type == "P", F.lit("P"))
        .otherwise(F.lit("W"))
    )
