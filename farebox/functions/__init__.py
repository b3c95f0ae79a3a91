"""Column functions: batch labels, time buckets and value checks."""

from farebox.functions.labels import batch_label, label_month_start, monthly_file_name
from farebox.functions.time_bucket import bucket_start, time_bucket, to_utc_instant

__all__ = [
    "batch_label",
    "bucket_start",
    "label_month_start",
    "monthly_file_name",
    "time_bucket",
    "to_utc_instant",
]
