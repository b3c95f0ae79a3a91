"""farebox: load, check and analyse monthly trip files with Spark.

The library is a set of DataFrame-to-DataFrame operators and a thin table layer
over Parquet, composed into load, rollup and export jobs. Everything runs through
the public DataFrame and SQL APIs, so Catalyst and adaptive execution pick the
physical plan.
"""

__version__ = "0.1.0"
