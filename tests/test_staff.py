"""Case conversion (DataFrame and SQL), catalog queries and initial buckets."""

from grist.functions.case import convert_case, register_sql_functions
from grist.plans import staff


def _expected(s, flag):
    if s is None or flag is None:
        return None
    return s.lower() if flag == 0 else s.upper() if flag == 1 else None


# Names exercising full case mappings, made up for the test.
NAMES = [
    ("MiXed", 0), ("MiXed", 1), ("MiXed", 2), ("", 1), (None, 1), ("MiXed", None), ("straße", 1),
    ("ﬁne", 1), ("İstanbul", 0), ("ΟΔΟΣ", 0), ("Ǆemal", 0), ("ǆemal", 1), ("𐐷x", 1), ("x", -1),
]


def test_convert_case_dataframe(spark):
    df = spark.createDataFrame(NAMES, "s string, flag int")
    from pyspark.sql import functions as F

    got = [r.c for r in df.select(convert_case(F.col("s"), F.col("flag")).alias("c")).collect()]
    assert got == [_expected(s, f) for s, f in NAMES]


def test_convert_case_sql_both_arities(spark):
    register_sql_functions(spark)
    spark.createDataFrame(NAMES, "s string, flag int").createOrReplaceTempView("names_for_case")
    got = spark.sql("SELECT convert_case(s) AS a, convert_case(s, flag) AS b FROM names_for_case").collect()
    assert [(r.a, r.b) for r in got] == [(_expected(s, 0), _expected(s, f)) for s, f in NAMES]


def test_staff_queries_against_python(spark, sf001):
    emp = [(r.empno, r.ename, r.case_flag) for r in spark.read.parquet(f"{sf001}/emp.parquet").collect()]
    by_flag = {r.empno: r.converted for r in staff.convert_case_by_flag(spark, sf001).collect()}
    assert by_flag == {e: _expected(n, f) for e, n, f in emp}
    sql = {r.empno: (r.lower_name, r.converted) for r in staff.sql_convert_case_function(spark, sf001).collect()}
    assert sql == {e: (_expected(n, 0), _expected(n, f)) for e, n, f in emp}
    low = sorted((r.ename or "", r.low_ename or "") for r in staff.emp_case_conversion(spark, sf001).collect())
    assert low == sorted((n or "", _expected(n, 0) or "") for _, n, _ in emp)


def test_initial_buckets(spark):
    names = [(1, "Ann"), (2, "Zed"), (3, "bo"), (4, "7up"), (5, "Émile"), (6, ""), (7, " Al"), (8, None)]
    spark.createDataFrame(names, "empno bigint, ename string").createOrReplaceTempView("emp_initials")
    df = spark.table("emp_initials").where("ename IS NOT NULL").select("empno", staff.initial_bucket().alias("b"))
    assert {r.empno: r.b for r in df.collect()} == {1: 0, 2: 0, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1}


def test_first_name(spark, sf001):
    got = staff.emp_first_name(spark, sf001).collect()
    names = {r.ename for r in spark.read.parquet(f"{sf001}/emp.parquet").collect()}
    assert len(got) == 1 and got[0].ename in names
