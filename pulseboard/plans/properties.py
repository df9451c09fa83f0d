"""What the JSON properties of events hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lets objects repeat a key instead of taking them for malformed. Read when a query starts.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _json_type(variant: Column) -> Column:
    """The JSON name of a value's type; Spark tells several kinds of numbers apart."""
    found = F.schema_of_variant(variant)
    return (F.when(found.startswith("OBJECT"), "object").when(found.startswith("ARRAY"), "array")
            .when(found == "STRING", "string").when(found == "BOOLEAN", "boolean").when(found == "VOID", "null")
            .otherwise("number"))


def profile_properties(events: DataFrame, json_col: str = "props", by: str = "event_type") -> DataFrame:
    """(event_type, key, value_type, occurrences): how many events of a type have a property,
    per type of its value.

    Of a repeated key the last value counts; the session is set to parse JSON that way. Texts that are not JSON objects count under a
    null key, as `missing`, `malformed` or `no_object`. An empty object adds nothing.
    """
    spark = events.sparkSession
    spark.conf.set(REPEATED_KEYS, "true")
    text = F.col(json_col)
    # Spark's parser stops behind the first value. Whatever follows it breaks the list or the
    # object into which the text is put here.
    parsed = events.select(
        F.col(by).alias("event_type"), text.isNull().alias("missing"),
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).alias("listed"),
        F.try_parse_json(F.concat(F.lit('{"":'), text, F.lit("}"))).isNotNull().alias("whole"))
    parsed = parsed.select("event_type", F.when(F.col("missing"), "missing")
                           .when(~F.col("whole") | F.col("listed").isNull(), "malformed").alias("fault"),
                           F.try_variant_get("listed", "$[0]", "variant").alias("props"))
    fault = F.coalesce("fault", F.when(_json_type(F.col("props")) != "object", "no_object"))
    parsed = parsed.select("event_type", fault.alias("fault"), "props")
    entries = parsed.where(F.col("fault").isNull()).lateralJoin(spark.tvf.variant_explode(F.col("props").outer()))
    return (entries.select("event_type", "key", _json_type(F.col("value")).alias("value_type"))
            .unionByName(parsed.where(F.col("fault").isNotNull()).select(
                "event_type", F.lit(None).cast("string").alias("key"), F.col("fault").alias("value_type")))
            .groupBy("event_type", "key", "value_type").agg(F.count(F.lit(1)).alias("occurrences")))
