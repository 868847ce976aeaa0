"""Staff reporting jobs over the ``employees`` table.

Rows that share an ``id`` are identical copies, so every job works on one row per id. Salaries
are doubles; a null salary counts toward head counts but not toward salary metrics.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchframe.functions.scalars import round_half_up, strict_date, tier
from searchframe.operators import aggs
from searchframe.operators.ranking import number_rows
from searchframe.session import run_dir
from searchframe.sources.tables import one_row_per_key, replace_table, scan_filtered, scan_table, write_keyed, write_table

STAFF_COLUMNS = ["id", "name", "department", "salary", "hire_date"]
SALARY_LEVELS = [(90000.0, "Senior"), (70000.0, "Mid")]
DEFAULT_LEVEL = "Junior"


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per employee id."""
    return one_row_per_key(scan_table(spark, data_dir, "employees").select(*STAFF_COLUMNS), ["id"])


def department_stats(df: DataFrame) -> DataFrame:
    """Head count, rounded mean and min/max salary per department, highest mean first."""
    out = df.groupBy("department").agg(
        F.count(F.lit(1)).alias("employee_count"), round_half_up(F.avg("salary"), 2).alias("avg_salary"),
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"))
    return out.orderBy(F.desc_nulls_last("avg_salary"), F.asc("department"))


def department_totals(df: DataFrame) -> DataFrame:
    """Head count, unrounded mean salary and salary total per department, highest mean first."""
    out = df.groupBy("department").agg(
        F.count(F.lit(1)).alias("count"), F.avg("salary").alias("avg_salary"),
        F.coalesce(F.sum("salary"), F.lit(0.0)).alias("total_salary"))
    return out.orderBy(F.desc_nulls_last("avg_salary"), F.asc("department"))


def enrich(df: DataFrame) -> DataFrame:
    """Add salary_level (inclusive thresholds, null salary is the lowest level) and annual_bonus."""
    return df.withColumns({
        "salary_level": tier("salary", SALARY_LEVELS, DEFAULT_LEVEL),
        "annual_bonus": F.col("salary") * F.lit(0.1),
    })


def department_listing(spark: SparkSession, view: str, department: str) -> DataFrame:
    """Staff of one department through a registered SQL view, numbered by salary descending."""
    selected = spark.sql(f"SELECT id, name, salary FROM {view} WHERE department = :dept",
                         args={"dept": department})
    numbered = number_rows(selected, [F.desc_nulls_last("salary"), F.asc("id")])
    return numbered.select("position", "id", "name", "salary")


def employee_write_keyed(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Store the staff table keyed by id at ``location``, replacing any earlier one, and read it back."""
    location = location or os.path.join(run_dir(spark, "employees"), "employees_keyed")
    return write_keyed(scan_table(spark, data_dir, "employees").select(*STAFF_COLUMNS), location, "id")


def employee_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_stats(staff(spark, data_dir))


def employee_department_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_totals(staff(spark, data_dir))


def employee_sql_filter_sort(spark: SparkSession, data_dir: str, department: str = "Research") -> DataFrame:
    staff(spark, data_dir).createOrReplaceTempView("employees_view")
    return department_listing(spark, "employees_view", department)


def employee_enrich_write_back(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Add salary level and bonus, and make the result the table at ``location``, keyed by id."""
    location = location or os.path.join(run_dir(spark, "employees"), "employees_enriched")
    return replace_table(enrich(staff(spark, data_dir)), location)


def employee_high_salary_read(spark: SparkSession, data_dir: str, min_salary: float = 75000.0) -> DataFrame:
    """Store the keyed table, then read it back with the salary filter pushed into the scan."""
    path = os.path.join(run_dir(spark, "employees"), "employees_keyed")
    write_keyed(scan_table(spark, data_dir, "employees").select(*STAFF_COLUMNS), path, "id")
    return scan_filtered(spark, path, F.col("salary") >= F.lit(min_salary)).select(*STAFF_COLUMNS)


def employee_hire_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires per year from valid yyyy-MM-dd dates, empty years between first and last filled."""
    df = staff(spark, data_dir).select(strict_date("hire_date").alias("hired"))
    hist = aggs.date_histogram(df, "hired", "year", "hire_day", "employee_count")
    return hist.select(F.year("hire_day").cast("int").alias("hire_year"), "employee_count")


def employee_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole staff job; returns the department totals of the stored table.

    Keyed write, read back and view registration, department statistics, enriched write-back and
    a salary-filtered read from the stored table. The side reports are produced as tables in the
    run folder; the returned DataFrame is the department totals.
    """
    base = run_dir(spark, "staff-job")
    keyed = write_keyed(scan_table(spark, data_dir, "employees").select(*STAFF_COLUMNS),
                        os.path.join(base, "employees_keyed"), "id")
    keyed.createOrReplaceTempView("employees_keyed")
    write_table(department_stats(spark.table("employees_keyed")), os.path.join(base, "department_stats"))
    write_table(enrich(keyed), os.path.join(base, "employees_enriched"))
    write_table(scan_filtered(spark, os.path.join(base, "employees_keyed"), F.col("salary") >= F.lit(75000.0)),
                os.path.join(base, "high_salary"))
    return department_totals(keyed)
