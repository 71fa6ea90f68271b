"""The college registry: Student, Teacher, Takes and Teaches from the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.setops import union_aligned
from dugout.sources.catalog import new_run_id, publish_tables
from dugout.sources.tables import Staging


def model_student(current_students: DataFrame, new_students: DataFrame) -> DataFrame:
    """Distinct union of current and new students; ``dob`` is text (new students' dates as ISO text).

    Text is compared exactly, so '6/9/1995' and the date 1995-06-09 stay two rows.
    """
    current = current_students.select("sid", "fname", "lname", F.col("dob").cast("string"))
    new = new_students.select("sid", "fname", "lname", F.date_format("dob", "yyyy-MM-dd").alias("dob"))
    return union_aligned(current, new)


def model_teacher(classes: DataFrame) -> DataFrame:
    """Distinct (tid, instructor, dept); a NULL tid is kept."""
    return classes.select("tid", "instructor", "dept").distinct()


def model_takes(current_students: DataFrame) -> DataFrame:
    """Distinct (sid, cno, grade) of enrolments with both a student and a course."""
    return (current_students.filter(F.col("sid").isNotNull() & F.col("cno").isNotNull())
            .select("sid", "cno", "grade").distinct())


def model_teaches(classes: DataFrame) -> DataFrame:
    """Distinct (tid, cno) of assignments with both a teacher and a course."""
    return (classes.filter(F.col("tid").isNotNull() & F.col("cno").isNotNull())
            .select("tid", "cno").distinct())


def student_model(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Staging(spark, data_dir)
    return model_student(s.current_students, s.new_students)


def teacher_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_teacher(Staging(spark, data_dir).classes)


def takes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_takes(Staging(spark, data_dir).current_students)


def teaches_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_teaches(Staging(spark, data_dir).classes)


def college_model_build(spark: SparkSession, data_dir: str, database: str = "college_modeled",
                        root: str | None = None) -> DataFrame:
    """Write Student, Teacher, Takes and Teaches (replacing earlier contents) and return their row counts."""
    s = Staging(spark, data_dir)
    tables = {
        "student": model_student(s.current_students, s.new_students),
        "teacher": model_teacher(s.classes),
        "takes": model_takes(s.current_students),
        "teaches": model_teaches(s.classes),
    }
    publish_tables(spark, {f"{database}.{k}": v for k, v in tables.items()}, root=root, run_id=new_run_id())
    return row_counts(spark, {k: f"{database}.{k}" for k in tables})


def row_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """(table_name, rows) for catalog tables; each count reads only Parquet footers where it can."""
    parts = [spark.table(full).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(short).alias("table_name"), "rows")
             for short, full in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


# Reference SQL (DuckDB over the staging tables).
MODEL_STUDENT_SQL = """
SELECT sid, fname, lname, dob FROM current_students
UNION
SELECT sid, fname, lname, strftime(dob, '%Y-%m-%d') AS dob FROM new_students
"""
MODEL_TEACHER_SQL = "SELECT DISTINCT tid, instructor, dept FROM classes"
MODEL_TAKES_SQL = """
SELECT DISTINCT sid, cno, grade FROM current_students WHERE sid IS NOT NULL AND cno IS NOT NULL
"""
MODEL_TEACHES_SQL = "SELECT DISTINCT tid, cno FROM classes WHERE tid IS NOT NULL AND cno IS NOT NULL"
