"""Row-level predicates for the synthetic population."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.settings import EMPLOYED_STATUSES, SCHOOL_STATUSES, UNIVERSITY_STATUSES


def at_school() -> Column:
    return F.col("student_status").isin(*SCHOOL_STATUSES)


def at_university() -> Column:
    return F.col("student_status").isin(*UNIVERSITY_STATUSES)


def is_employed() -> Column:
    return F.col("labour_force_status").isin(*EMPLOYED_STATUSES)
