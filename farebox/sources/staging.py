"""Staging: fetch each manifest month's file from the store into shared storage.

A month is *available* when the store's listing holds exactly its file name with
a positive size, else *missing*; a missing month is reported, never an error.
Available files are copied on executors, one task per file, each to its own
staged path, so months load in parallel and never share a local file.  A copy
that fails is reported as *failed*, apart from missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from farebox.session import checkpointed

STAGE_SCHEMA = ("filename string, file_name string, status string, bytes bigint, staged_path string, "
                "copied_bytes bigint, error string")


def availability(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest months with the listing's size and URL; exact name match only."""
    objs = listing.select(F.col("file_name"), F.col("size_bytes"), F.col("url").alias("_store_url"))
    # The manifest has 12 rows per year: stream the listing past it, then join the few matches.
    matches = objs.join(F.broadcast(manifest.select("file_name")), "file_name", "left_semi")
    joined = manifest.join(F.broadcast(matches), "file_name", "left")
    available = F.col("size_bytes").isNotNull() & (F.col("size_bytes") > 0)
    return joined.select("filename", "file_name", F.coalesce("_store_url", "url").alias("url"),
                         F.when(available, "available").otherwise("missing").alias("status"),
                         F.when(available, F.col("size_bytes")).alias("bytes"))


def _fetch_batches(staging_dir: str):
    """The per-partition copier; self-contained so executors need only pandas and pyarrow."""
    base = staging_dir.rstrip("/")
    if "://" not in base:
        base = "file://" + base

    def uri(path: str) -> str:
        import re

        if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:/[^/]", path):  # Hadoop's scheme:/path
            scheme, rest = path.split(":", 1)
            return f"{scheme}://{rest}"
        return path if "://" in path else "file://" + path

    def size(filesystem, path) -> int:
        from pyarrow import fs

        info = filesystem.get_file_info(path)
        if info.type == fs.FileType.Directory:
            return sum(f.size or 0 for f in filesystem.get_file_info(fs.FileSelector(path, recursive=True))
                       if f.type == fs.FileType.File)
        return info.size or 0

    def copy(url: str, dest: str) -> int:
        """Copy one object; return the bytes that arrived, raising if any went missing."""
        import urllib.request

        from pyarrow import fs

        dst_fs, dst_path = fs.FileSystem.from_uri(uri(dest))
        if url.startswith(("http://", "https://")):
            with urllib.request.urlopen(url, timeout=60) as resp, dst_fs.open_output_stream(dst_path) as out:
                expected = resp.headers.get("Content-Length")
                while chunk := resp.read(1 << 20):
                    out.write(chunk)
            got = size(dst_fs, dst_path)
            if expected is not None and int(expected) != got:
                raise OSError(f"short transfer: {got} of {expected} bytes")
            return got
        src_fs, src_path = fs.FileSystem.from_uri(uri(url))
        kind = src_fs.get_file_info(src_path).type
        if kind == fs.FileType.NotFound:
            raise FileNotFoundError(url)
        # A folder (as Spark writers produce) is copied whole into its own staged folder.
        dst_fs.create_dir(dst_path if kind == fs.FileType.Directory else dst_path.rsplit("/", 1)[0], recursive=True)
        fs.copy_files(src_path, dst_path, source_filesystem=src_fs, destination_filesystem=dst_fs)
        expected, got = size(src_fs, src_path), size(dst_fs, dst_path)
        if expected != got:
            raise OSError(f"short transfer: {got} of {expected} bytes")
        return got

    def run(batches):
        import pandas as pd

        for pdf in batches:
            staged, status, copied, errors = [], [], [], []
            for url, name, st in zip(pdf["url"], pdf["file_name"], pdf["status"]):
                if st != "available":
                    staged.append(None)
                    status.append(st)
                    copied.append(None)
                    errors.append(None)
                    continue
                dest = f"{base}/{name}"
                try:
                    copied.append(copy(url, dest))
                    staged.append(dest)
                    status.append("available")
                    errors.append(None)
                except Exception as exc:
                    staged.append(None)
                    status.append("failed")
                    copied.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"filename": pdf["filename"], "file_name": pdf["file_name"], "status": status,
                                "bytes": pdf["bytes"], "staged_path": staged,
                                "copied_bytes": pd.array(copied, dtype="Int64"), "error": errors})
    return run


def stage_sources(manifest: DataFrame, listing: DataFrame, staging_dir: str) -> DataFrame:
    """Copy every available month to ``staging_dir/<run>/<file_name>``; report each month.

    Each call stages into a folder of its own, so neither an earlier version of a month
    nor what a broken transfer left can get mixed with what is fetched now.

    Columns: filename, file_name, status (available, missing or failed), bytes
    (the listed size), staged_path, copied_bytes (what arrived, checked against
    the source) and error.  The copies run once, here: the
    report is checkpointed, so reading it again never fetches again.  A retried
    task simply copies its file again to the same place.
    """
    plan = availability(manifest, listing)
    n = max(1, plan.count())  # one task per month; the manifest has 12 rows a year
    return checkpointed(plan.repartition(n).mapInPandas(_fetch_batches(f"{staging_dir.rstrip('/')}/{uuid.uuid4().hex}"), STAGE_SCHEMA))
