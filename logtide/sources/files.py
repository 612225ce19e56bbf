"""JSON Lines and CSV files with inferred schemas.

Both readers infer types from every line of every file under the folder,
subfolders included.  The JSON reader keeps lines that are not complete JSON
objects out of the table and stores them aside, so one broken line does not
fail or blank the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.session import new_run_dir
from logtide.sinks.files import write_text_by_kind


def with_json_kind(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``kind``: 'objects' for text that is exactly one complete JSON object, else 'others'.

    The JSON parser ignores what follows a first value.  So each line is parsed
    once, as the first item of a list that ends with a checksum of the line: text
    that closes the list early can't hold its own checksum.
    """
    mark = F.xxhash64(value)
    listed = lines.withColumn("_list", F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(","), mark.cast("string"), F.lit("]"))))
    alone = F.try_variant_get("_list", "$[1]", "bigint") == mark
    is_object = F.schema_of_variant(F.try_variant_get("_list", "$[0]", "variant")).startswith("OBJECT")
    return listed.withColumn("kind", F.when(alone & is_object, "objects").otherwise("others")).drop("_list")


def load_json_table(spark: SparkSession, path: str, table_path: str, malformed_path: str) -> DataFrame:
    """Store the lines that are one JSON object each as a Parquet table; return the table.

    Types are inferred from all of these lines.  All other lines go to
    ``malformed_path`` as ``value``, blank ones excepted.  One pass over the files
    parses every line once and stores both kinds apart.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).where(F.trim("value") != "")
    sorted_lines = f"{new_run_dir(spark, 'json-lines')}/lines"
    write_text_by_kind(with_json_kind(lines), sorted_lines, text="value", kinds=("objects", "others"))
    spark.read.text(f"{sorted_lines}/kind=others").write.mode("errorifexists").parquet(malformed_path)
    spark.read.option("samplingRatio", 1.0).json(f"{sorted_lines}/kind=objects").write.mode("errorifexists").parquet(table_path)
    return spark.read.parquet(table_path)


def read_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV files whose first line is a header, with column types inferred from the data."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("samplingRatio", 1.0).option("recursiveFileLookup", True).csv(path))
