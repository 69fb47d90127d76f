"""Seed data: headed CSV files of reference data loaded into typed tables.

Lines are parsed with Spark expressions, so files of any size split across
tasks.  A line is split on commas outside double quotes; a quoted field loses
its quotes (and a doubled quote inside becomes one).  Lines that do not
parse go to a quarantine with their file, line number and raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a people seed file, in file order.
PEOPLE_COLUMNS = ["id", "first_name", "last_name", "email", "ip_address", "created_at", "is_active"]
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# One field and its comma: wrapped in double quotes, or without commas.
FIELD = r'("[^"]*(?:""[^"]*)*"|[^,]*),'


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Fields of one CSV line, quotes removed from quoted fields."""
    raw = F.regexp_extract_all(F.concat(strip_one_cr(line), F.lit(",")), F.lit(FIELD), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def _null_if_empty(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def parse_people(lines: DataFrame) -> DataFrame:
    """Parse people CSV lines (file_name, line_no, line) into typed rows and a validity flag.

    Each file's line 1 is its header and is dropped.  A data line is valid when
    it has exactly seven fields, ``id`` is a non-empty integer, ``created_at``
    is empty or a real calendar time written YYYY-MM-DD HH:MM:SS, and
    ``is_active`` is empty or true/false in any case.  Other empty fields
    become NULL; text is kept as it is.
    """
    data = lines.where(F.col("line_no") != 1).withColumn("__f", split_fields(F.col("line")))
    f = [F.get(F.col("__f"), i) for i in range(len(PEOPLE_COLUMNS))]
    fid, created, active = f[0], f[5], f[6]
    parsed_time = F.try_to_timestamp(created, F.lit(TIMESTAMP_FORMAT))
    created_ok = (created == "") | (created.rlike(TIMESTAMP_PATTERN) & parsed_time.isNotNull())
    active_ok = (active == "") | F.lower(active).isin("true", "false")
    id_ok = fid.rlike(INTEGER_PATTERN) & fid.try_cast("bigint").isNotNull()
    valid = (F.size("__f") == len(PEOPLE_COLUMNS)) & id_ok & created_ok & active_ok
    return data.select(
        F.when(valid, fid.try_cast("bigint")).alias("id"),
        *[_null_if_empty(f[i]).alias(PEOPLE_COLUMNS[i]) for i in range(1, 5)],
        F.when(valid & (created != ""), F.to_timestamp_ntz(created, F.lit(TIMESTAMP_FORMAT))).alias("created_at"),
        F.when(valid & (active != ""), F.lower(active) == "true").alias("is_active"),
        "file_name",
        "line_no",
        "line",
        F.coalesce(valid, F.lit(False)).alias("__valid"),
    )


def typed_people(parsed: DataFrame) -> DataFrame:
    return parsed.where("__valid").select(*PEOPLE_COLUMNS, "file_name", "line_no")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("__valid")).select("file_name", "line_no", "line")


def read_seed_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read headed CSV seed files as a table (types from ``schema`` or inferred)."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


PEOPLE_SCHEMA = (
    "id bigint, first_name string, last_name string, email string, ip_address string, "
    "created_at timestamp_ntz, is_active boolean"
)


def load_seed(spark: SparkSession, path: str, store, table: str, schema: str | None = None) -> int:
    """Load headed CSV seed files into ``table`` of a store, replacing its contents; returns rows written.

    Timestamps are read as ``timestamp_ntz`` in the form YYYY-MM-DD HH:MM:SS.
    """
    reader = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    )
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return store.overwrite(table, reader.csv(path))
