"""Staff table jobs: case conversion through a SQL function, catalog queries,
name buckets by initial.

``convert_case(s [, flag])`` lower-cases for flag 0 (the default) and
upper-cases for flag 1 with Unicode full case mappings; any other flag, a null
flag or a null name gives null. It is registered as a SQL function whose body
is an inlined expression, so SQL users pay no Python cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.functions.case import convert_case, register_sql_functions
from grist.sources.jdbc import read_jdbc
from grist.sources.tables import read_table

EMP_TABLE = "emp"


def register_emp(spark: SparkSession, data_dir: str, view: str = EMP_TABLE) -> DataFrame:
    """Register the staff table in the session catalog as ``view``."""
    emp = read_table(spark, data_dir, EMP_TABLE)
    emp.createOrReplaceTempView(view)
    return emp


def initial_bucket(name: str = "ename") -> F.Column:
    """0 when the name starts with an ASCII capital letter A-Z, else 1."""
    return F.when(F.col(name).rlike(r"\A[A-Z]"), 0).otherwise(1).cast("int")


def name_initial_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff names with their output file by initial; null names are left out."""
    emp = read_table(spark, data_dir, EMP_TABLE).where(F.col("ename").isNotNull())
    return emp.select("empno", "ename", initial_bucket().alias("bucket"))


def emp_case_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """``select ename, convert_case(ename) as low_ename from emp`` through the SQL function."""
    register_emp(spark, data_dir)
    register_sql_functions(spark)
    return spark.sql(f"SELECT ename, convert_case(ename) AS low_ename FROM {EMP_TABLE}")


def convert_case_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name converted as its row's ``case_flag`` asks."""
    emp = read_table(spark, data_dir, EMP_TABLE)
    return emp.select(
        "empno", "ename", "case_flag", convert_case(F.col("ename"), F.col("case_flag")).alias("converted")
    )


def sql_convert_case_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered function called with one and with two arguments from SQL."""
    register_emp(spark, data_dir)
    register_sql_functions(spark)
    return spark.sql(
        f"SELECT empno, convert_case(ename) AS lower_name, "
        f"convert_case(ename, case_flag) AS converted FROM {EMP_TABLE}"
    )


def emp_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``select ename from emp`` against the catalog."""
    register_emp(spark, data_dir)
    return spark.sql(f"SELECT ename FROM {EMP_TABLE}")


def emp_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first name returned by ``select ename from emp`` (no order; none when empty)."""
    return emp_names(spark, data_dir).limit(1)


def emp_jdbc_read(
    spark: SparkSession,
    url: str,
    user: str,
    password: str,
    table: str = EMP_TABLE,
    num_partitions: int = 8,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
) -> DataFrame:
    """The staff table read from a SQL server in ``num_partitions`` ranges of ``empno``.

    Without bounds, they are fetched first with one small
    ``min``/``max`` query pushed to the server.
    """
    if lower_bound is None or upper_bound is None:
        bounds = read_jdbc(
            spark,
            url,
            f"(SELECT MIN(empno) AS lo, MAX(empno) AS hi FROM {table}) b",
            user=user,
            password=password,
        ).first()
        lower_bound = int(bounds["lo"] or 0) if lower_bound is None else lower_bound
        upper_bound = int(bounds["hi"] or 0) if upper_bound is None else upper_bound
    return read_jdbc(
        spark,
        url,
        table,
        user=user,
        password=password,
        partition_column="empno",
        lower_bound=lower_bound,
        upper_bound=upper_bound + 1,
        num_partitions=num_partitions,
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the ``emp`` view.

NAME_INITIAL_BUCKETS_SQL = """
SELECT empno, ename, CASE WHEN regexp_matches(ename, '^[A-Z]') THEN 0 ELSE 1 END AS bucket
FROM emp WHERE ename IS NOT NULL
"""

EMP_NAMES_SQL = "SELECT ename FROM emp"
