"""Detect spelling variants that would create duplicate lookup members."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, pandas_udf, regexp_replace

from starloom.functions.cells import trim_whitespace
from starloom.model import NAME_LOOKUPS
from starloom.operators.frames import join_aggregate
from starloom.operators.lookups import read_all_members, extract_lookup_names
from starloom.sources.feed import open_feed, parse_lines
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import open_tables


def normalize_name(column: str) -> Column:
    """Normalise a name's case, whitespace and Unicode form, preserving accents."""

    # Spark has no built-in Unicode normalisation. The UDF is defined locally so that executors
    # do not need this package installed.
    @pandas_udf("string")
    def to_lowercase_nfc(values: pd.Series) -> pd.Series:
        return values.str.lower().str.normalize("NFC")

    return to_lowercase_nfc(
        regexp_replace(expr(trim_whitespace(column)), r"[ \t\r\n]+", " ")
    )


def lookup_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored and incoming names that have variants, along with the preferred spelling.

    Stored spellings take priority, then the most frequent. Only distinct spellings are normalised.
    """
    incoming_df = extract_lookup_names(
        parse_lines(open_feed(spark, data_dir)), NAME_LOOKUPS
    )
    stored_df = read_all_members(open_tables(spark, data_dir), NAME_LOOKUPS)
    spellings_df = materialize(
        incoming_df.unionByName(stored_df, allowMissingColumns=True)
        .groupBy("dimension", col("name").alias("spelling"))
        .agg(
            expr("count(member_id) > 0 AS is_stored"),
            expr("coalesce(sum(lines), 0) AS lines"),
        )
        .withColumn("folded", normalize_name("spelling"))
    )
    variant_groups_df = (
        spellings_df.groupBy("dimension", "folded")
        .agg(
            count("*").alias("variants"),
            expr(
                "min_by(spelling, struct(NOT is_stored, -lines, spelling)) AS preferred"
            ),
        )
        .where("variants > 1")
    )
    return join_aggregate(
        spellings_df, variant_groups_df, ["dimension", "folded"]
    ).drop("folded", "variants")
