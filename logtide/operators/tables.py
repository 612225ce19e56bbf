"""Queries over the small people, student, info and order tables.

These are plain projections, filters, counts and ordered previews.  Ordered
previews sort by every column so the rows returned are repeatable, and Spark
plans sort-plus-limit as a distributed top-k (each task keeps its first n).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.sources.delimited import parse_delimited, schema_from_record

STUDENT_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("phone", T.StringType()), T.StructField("email", T.StringType())])

INFO_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType())])


@dataclass
class Info:
    """A row of the comma-separated info file."""
    id: int
    name: str
    age: int


def students(lines: DataFrame) -> DataFrame:
    """Pipe-separated student lines as (id, name, phone, email)."""
    return parse_delimited(lines, "|", STUDENT_SCHEMA)


def infos(lines: DataFrame, from_record: bool = False) -> DataFrame:
    """Comma-separated info lines as (id, name, age), declared field by field or from a record."""
    schema = schema_from_record(Info) if from_record else INFO_SCHEMA
    return parse_delimited(lines, ",", schema)


def names_and_emails_first(students_df: DataFrame, n: int = 30) -> DataFrame:
    """Name and email of the first n students by name, then email."""
    return students_df.select("name", "email").orderBy("name", "email").limit(n)


def blank_names(students_df: DataFrame) -> DataFrame:
    """Students named '' or the lower-case text 'null' (a SQL NULL does not match)."""
    return students_df.where(F.col("name").isin("", "null"))


def names_starting_with(students_df: DataFrame, letter: str = "A") -> DataFrame:
    """Students whose name starts with the given character (case-sensitive)."""
    return students_df.where(F.col("name").startswith(letter))


def older_than(people: DataFrame, threshold: int = 30) -> DataFrame:
    """Rows with age strictly above the threshold."""
    return people.where(F.col("age") > threshold)


def older_than_sql(spark: SparkSession, people: DataFrame, threshold: int = 30,
                   view: str = "infos") -> DataFrame:
    """The same selection as SQL over a temporary view."""
    people.createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view} WHERE age > :threshold", args={"threshold": threshold})


PEOPLE_COLUMNS = (
    ("name", "string"), ("age", "bigint"), ("email", "string"),
    ("address", "struct<city: string, zip: string>"))


def people_columns(people: DataFrame) -> DataFrame:
    """The people table in its documented column order.

    A field that no line of the file holds is not inferred at all; it is
    added as NULL with its documented type so the table shape is stable.
    """
    return people.select(*[F.col(name) if name in people.columns else F.lit(None).cast(kind).alias(name)
                           for name, kind in PEOPLE_COLUMNS])


def names(people: DataFrame) -> DataFrame:
    return people.select("name")


def age_plus(people: DataFrame, years: int = 10) -> DataFrame:
    """Each person's name with the age ``years`` on (NULL stays NULL)."""
    return people.select("name", (F.col("age") + years).alias("age2"))


def age_counts(people: DataFrame) -> DataFrame:
    """People per age; an unknown age is a group of its own."""
    return people.groupBy("age").count()


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows when sorted by every column ascending, NULL first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


# Check SQL (DuckDB) for the student and info queries.
_STUDENTS = """(SELECT CAST(f[1] AS INTEGER) AS id, f[2] AS name, f[3] AS phone, f[4] AS email
               FROM (SELECT string_split(value, '|') AS f FROM student_lines))"""
_INFOS = """(SELECT CAST(f[1] AS INTEGER) AS id, f[2] AS name, CAST(f[3] AS INTEGER) AS age
            FROM (SELECT string_split(value, ',') AS f FROM info_lines))"""

STUDENT_TOP30_SQL = f"SELECT name, email FROM {_STUDENTS} ORDER BY name, email LIMIT 30"
STUDENT_BLANK_NAMES_SQL = f"SELECT * FROM {_STUDENTS} WHERE name IN ('', 'null')"
STUDENT_NAMES_A_SQL = f"SELECT * FROM {_STUDENTS} WHERE substr(name, 1, 1) = 'A'"
INFO_TABLE_SQL = f"SELECT * FROM {_INFOS}"
INFO_OVER_30_SQL = f"SELECT * FROM {_INFOS} WHERE age > 30"
