"""Case conversion by a per-row flag, for the DataFrame API and for SQL.

Flag 0 lower-cases, flag 1 upper-cases, any other flag (or a null flag or a
null text) gives null. Spark's ``lower`` and ``upper`` apply the
locale-independent Unicode full mappings (``ß`` upper-cases to ``SS``, a final
capital sigma lower-cases to a final small sigma), so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LOWER = 0
UPPER = 1


def convert_case(text: Column | str, flag: Column | int | None = LOWER) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    if flag is None:
        return F.lit(None).cast("string")
    flag = F.lit(flag) if isinstance(flag, int) else flag
    return F.when(flag == LOWER, F.lower(text)).when(flag == UPPER, F.upper(text))


# SQL definition of convert_case with one or two arguments; the body is an
# inlined expression, so a SQL call costs the same as the DataFrame form.
CONVERT_CASE_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION convert_case(s STRING, flag INT DEFAULT 0)
RETURNS STRING
RETURN CASE WHEN flag = 0 THEN lower(s) WHEN flag = 1 THEN upper(s) END
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``convert_case(s)`` and ``convert_case(s, flag)`` callable from SQL."""
    spark.sql(CONVERT_CASE_FUNCTION_SQL)
