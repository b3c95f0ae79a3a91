"""Batch labels.

A monthly trip file is named ``yellow_tripdata_YYYY-MM.parquet``; its batch label
is ``YY-MM``.  The label names the file, not the months of the trips inside it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHLY_FILE_PATTERN = r"^yellow_tripdata_(\d{4})-(0[1-9]|1[0-2])\.parquet\z"
"""A whole file name of a monthly yellow-taxi file: four-digit year, month 01-12."""

SEGMENT_PATTERN = r"(?:^|/)(?:[^/=]+=)?(yellow_tripdata_\d{4}-(?:0[1-9]|1[0-2])\.parquet)(?:/|\z)"
LABEL_PATTERN = r"\d{2}-(0[1-9]|1[0-2])"
_LABEL_REWRITE = r"^yellow_tripdata_\d{2}(\d{2})-(0[1-9]|1[0-2])\.parquet\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def batch_label(file_name: Column | str) -> Column:
    """``YY-MM`` for an exact monthly file name, else NULL.

    Matching is case-sensitive and nothing is trimmed, so other fleets, upper
    case, one-digit months, temporary uploads and leading blanks give NULL.
    """
    name = _col(file_name)
    # One regular expression per row: a match is rewritten to its label, anything else is left as it was.
    cut = F.regexp_replace(name, _LABEL_REWRITE, "$1-$2")
    return F.when(cut != name, cut)


def monthly_file_name(path: Column | str) -> Column:
    """The monthly file name inside a storage path, '' when there is none.

    A file landed by a Spark writer is a folder named like the file (or a
    ``key=`` partition folder); this finds that segment whether the path ends at
    it or runs on to a part file.
    """
    return F.regexp_extract(_col(path), SEGMENT_PATTERN, 1)


def label_month_start(label: Column | str) -> Column:
    """First day of the label's month, reading ``YY`` as ``20YY``."""
    return F.to_date(F.concat(F.lit("20"), _col(label), F.lit("-01")), "yyyy-MM-dd")


def label_for(year: int, month: int) -> str:
    """The label of a calendar month, as a Python string."""
    return f"{year % 100:02d}-{month:02d}"


def file_name_for(year: int, month: int) -> str:
    return f"yellow_tripdata_{year:04d}-{month:02d}.parquet"


def check_label(label: str) -> str:
    """Return ``label`` if it is a well-formed ``YY-MM`` label, else raise."""
    import re

    if not isinstance(label, str) or not re.fullmatch(LABEL_PATTERN, label):
        raise ValueError(f"not a batch label (YY-MM): {label!r}")
    return label
