"""Typed loading of exported payment records from JSON lines.

The schema is declared, so Spark neither samples the files to infer one
nor changes types from one export to the next.  Lines are read as text and
parsed as variants: a line that is not a JSON object, or that has a
field of the wrong type, keeps its text in a quarantine frame, and loaded
rows plus quarantined lines always equal the lines read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.functions.dates import local_datetime_or_date
from cartwise.session import ensure_checkpoint_dir

PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("orderId", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("createTime", T.StringType()),
        T.StructField("updateTime", T.StringType()),
        T.StructField("cityName", T.StringType()),
        T.StructField("areaName", T.StringType()),
        T.StructField("status", T.LongType()),
        T.StructField("needPayAmount", T.DoubleType()),
        T.StructField("newOrder", T.BooleanType()),
    ]
)

# Types that a JSON value may have, as variants name them, for each column type.
_JSON_TYPES = {
    T.StringType: "STRING",
    T.LongType: "BIGINT",
    T.DoubleType: "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)",
    T.BooleanType: "BOOLEAN",
}


def checked_json_lines(lines: DataFrame, schema: T.StructType = PAYMENT_SCHEMA) -> DataFrame:
    """``lines`` with the typed fields of column ``line``, and a ``reason`` where it is no record.

    A record is one JSON object, with white space around it at most, whose fields
    are missing, ``null`` or of their column's own type: text is never read as a
    number, nor a number as text.  The fields of other lines are NULL, and ``reason``
    is ``not_an_object`` or ``bad_field``; it is NULL for records.  Each line is parsed
    once and each field read once.
    """
    others = [c for c in lines.columns if c != "line"]
    # The parser stops after the first value.  With the line inside an object whose last
    # field is the line's checksum, text after the record makes the whole fail or differ.
    check = F.crc32(F.col("line").cast("binary"))
    whole = F.concat(F.lit('{"r":'), "line", F.lit(',"end":'), check.cast("string"), F.lit("}"))
    parsed = lines.select(*others, "line", whole.alias("whole"), check.alias("check")).select(
        *others, "line", "whole", "check", F.try_parse_json("whole").alias("v")
    )
    found = parsed.select(
        *others,
        "line",
        (
            (F.try_variant_get("v", "$.end", "bigint") == F.col("check"))
            & (F.size(F.json_object_keys("whole")) == 2)
            & F.schema_of_variant(F.try_variant_get("v", "$.r", "variant")).startswith("OBJECT")
        ).alias("one_object"),
        *(F.try_variant_get("v", f"$.r.{f.name}", "variant").alias(f.name) for f in schema.fields),
    )
    typed = F.lit(True)
    for f in schema.fields:
        typed &= F.coalesce(F.schema_of_variant(f.name).rlike(f"^({_JSON_TYPES[type(f.dataType)]}|VOID)$"), F.lit(True))
    one_object = F.coalesce("one_object", F.lit(False))
    reason = F.when(~one_object, F.lit("not_an_object")).when(~typed, F.lit("bad_field"))
    judged = found.select("*", reason.alias("reason"))
    values = [
        F.when(F.col("reason").isNull(), F.try_variant_get(f.name, "$", f.dataType.simpleString())).alias(f.name)
        for f in schema.fields
    ]
    return judged.select(*others, *values, "line", "reason")


def parse_json_lines(lines: DataFrame, schema: T.StructType = PAYMENT_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Typed records of column ``line``, and a quarantine of the lines that are no record.

    Every line is in exactly one of the two frames.  ``quarantine`` has the columns
    ``line`` (the text as read) and ``reason``.  Both read one checkpoint, so the lines
    are parsed once.
    """
    checked = checked_json_lines(lines, schema).checkpoint()
    return checked.where("reason IS NULL").select(*schema.names), checked.where("reason IS NOT NULL").select("line", "reason")


def load_json_with_quarantine(
    spark: SparkSession, path: str, schema: T.StructType = PAYMENT_SCHEMA
) -> tuple[DataFrame, DataFrame]:
    """:func:`parse_json_lines` of the text files at ``path``."""
    ensure_checkpoint_dir(spark)
    return parse_json_lines(spark.read.text(path).withColumnRenamed("value", "line"), schema)


def with_create_ts(payments: DataFrame) -> DataFrame:
    """Add ``create_ts``: ``createTime`` as a timestamp, NULL when malformed."""
    return payments.withColumn(
        "create_ts", local_datetime_or_date("createTime").cast("timestamp")
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, replacing ``path``; NULL fields are left out."""
    df.write.mode("overwrite").json(path)
