"""The month manifest: every month of an inclusive year range, with its file.

The manifest is the plan of a load: one row per month, labelled ``YY-MM`` and
naming the monthly file ``yellow_tripdata_YYYY-MM.parquet`` and its URL under a
base.  It is generated by Spark from the two years, never typed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_COLUMNS = ["year", "month", "filename", "file_name", "url"]


def month_manifest(spark: SparkSession, start_year: int, end_year: int, base_url: str = "",
                   min_year: int | None = None, max_year: int | None = None) -> DataFrame:
    """All 12 months of each year from ``start_year`` to ``end_year`` inclusive."""
    if end_year < start_year:
        raise ValueError(f"end year {end_year} precedes start year {start_year}")
    if min_year is not None and start_year < min_year:
        raise ValueError(f"start year {start_year} is before {min_year}")
    if max_year is not None and end_year > max_year:
        raise ValueError(f"end year {end_year} is after {max_year}")
    months = F.explode(F.sequence(F.make_date(F.lit(start_year), F.lit(1), F.lit(1)),
                                  F.make_date(F.lit(end_year), F.lit(12), F.lit(1)),
                                  F.expr("INTERVAL 1 MONTH"))).alias("m")
    m = F.col("m")
    file_name = F.concat(F.lit("yellow_tripdata_"), F.date_format(m, "yyyy-MM"), F.lit(".parquet"))
    return (spark.range(1).select(months)
            .select(F.year(m).alias("year"), F.month(m).alias("month"),
                    F.date_format(m, "yy-MM").alias("filename"), file_name.alias("file_name"),
                    F.concat(F.lit(base_url), file_name).alias("url")))
