"""Importing tables from a database's text export.

An export has one line for each row and a tab between columns; NULL is ``\\N``,
and a backslash stands before every backslash, tab and newline within a value.
A value may therefore run over several lines of the file.  Lines are read in
parallel and put together afterwards, also where a file was divided between
two tasks: all that one part of a file has to know of the parts before it is one
row for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

NULL_TEXT = r"\N"
UNSET_DATE = "0000-00-00"
REASON = "reason"


def is_open(text: Column) -> Column:
    """Whether ``text`` ends with a backslash that escapes what follows."""
    return (F.length(text) - F.length(F.rtrim(text, F.lit("\\")))) % 2 == 1


def read_records(lines: DataFrame) -> DataFrame:
    """Put the lines (file, block, place, value) of export files together to whole records.

    ``place`` orders the lines of a block, a part of a file that one task read,
    and no two lines share one.
    """
    lines = lines.withColumn("open", is_open(F.col("value")))
    within = Window.partitionBy("file", "block").orderBy("place")
    lines = lines.withColumn("continues", F.lag("open").over(within))
    # one row for each block: does its first line continue a record, and where did that start?
    in_file = Window.partitionBy("file").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "block").agg(
        F.max_by("open", "place").alias("last_open"), F.min("place").alias("first"),
        F.max(F.when(~F.col("continues"), F.col("place"))).alias("later_start"))
        .withColumn("first_continues", F.coalesce(F.lag("last_open").over(in_file), F.lit(False)))
        .withColumn("own_start", F.coalesce("later_start", F.when(~F.col("first_continues"), F.col("first"))))
        .select("file", "block", "first_continues", F.last("own_start", True).over(before).alias("carried")))
    started = F.last(F.when(~F.col("continues"), F.col("place")), True).over(within)
    placed = (lines.join(blocks, ["file", "block"])
              .withColumn("continues", F.coalesce("continues", "first_continues"))
              .withColumn("start", F.coalesce(started, "carried")))
    whole = placed.where("not open and not continues").select(F.col("value").alias("record"))
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "value")))
    divided = placed.where("open or continues").groupBy("start").agg(parts.alias("parts"))
    return whole.unionByName(divided.select(F.array_join("parts.value", "\n").alias("record")))


def fields_of(record: Column) -> Column:
    """The columns of a record, still escaped: cut at every tab that is not escaped itself."""
    def add(fields: Column, piece: Column) -> Column:
        last = F.get(fields, F.size(fields) - 1)
        joined = F.concat(F.slice(fields, 1, F.greatest(F.size(fields) - 1, F.lit(0))),
                          F.array(F.concat(last, F.lit("\t"), piece)))
        return F.when(is_open(last), joined).otherwise(F.concat(fields, F.array(piece)))

    return F.aggregate(F.split(record, "\t"), F.array().cast("array<string>"), add)


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Give ``records`` the columns of ``schema`` and a ``reason``, null where a record is right."""
    values, faults = [], []
    for i, field in enumerate(schema):
        raw = F.get("fields", F.lit(i))
        text = F.when(raw != NULL_TEXT, F.regexp_replace(raw, r"(?s)\\(.)", "$1"))
        if isinstance(field.dataType, DateType):
            text = F.when(text != UNSET_DATE, text)
        value = text if isinstance(field.dataType, StringType) else text.try_cast(field.dataType)
        values.append(value.alias(field.name))
        kind = field.dataType.simpleString()
        faults.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{field.name} is no {kind}")))
    count = F.size("fields")
    reason = F.coalesce(
        F.when(count != len(schema), F.format_string(f"%d columns instead of {len(schema)}", count)),
        F.when(is_open(F.get("fields", count - 1)), F.lit("ends within a value")), *faults)
    return records.withColumn("fields", fields_of(F.col("record"))).select(
        "record", *values, reason.alias(REASON))


def import_text_export(spark: SparkSession, source: str, schema: StructType, target: str) -> DataFrame:
    """Import the export files in ``source`` and return the imported table.

    ``target`` gets two tables: ``table``, with the columns of ``schema``, and
    ``quarantine``, with each ``record`` that has too few or too many columns or a
    value of the wrong type, and the ``reason``.  Values come back exactly as
    they were; only the date 0000-00-00, which stands for an unset one, is NULL.
    """
    lines = spark.read.option("lineSep", "\n").text(source).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value")
    lines.write.mode("overwrite").parquet(f"{target}/_lines")
    records = read_records(spark.read.parquet(f"{target}/_lines"))
    parse_records(records, schema).write.mode("overwrite").parquet(f"{target}/_parsed")
    parsed = spark.read.parquet(f"{target}/_parsed")
    parsed.where(F.col(REASON).isNotNull()).select("record", REASON).write.mode("overwrite").parquet(
        f"{target}/quarantine")
    parsed.where(F.col(REASON).isNull()).select(*schema.names).write.mode("overwrite").parquet(f"{target}/table")
    return spark.read.schema(schema).parquet(f"{target}/table")
