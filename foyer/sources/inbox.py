"""The inbox: raw files waiting to be loaded.

Files are rows of a listing with ``path`` (relative to the landing area),
``modified_at``, ``length`` and ``content`` (bytes); ``binary_listing`` turns
a folder into such a listing with Spark's binary-file source.  Statement
files sit directly under ``to_process/``; files in subfolders, partial
downloads and other extensions are not candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INBOX = "to_process/"
# File kinds the inbox accepts, by extension (any case).
KINDS = ("ofx", "csv")


def extension(path: Column) -> Column:
    """Lower-cased text after the last dot of the file name, '' when none."""
    return F.lower(F.regexp_extract(path, r"\.([^./]*)$", 1))


def _directly_under(prefix: str) -> Column:
    """Whether ``path`` is ``prefix`` and a file name without a further slash."""
    rest = F.substr(F.col("path"), F.lit(len(prefix) + 1))
    return F.col("path").startswith(prefix) & (rest != "") & ~rest.contains("/")


def scan_inbox(landed: DataFrame, with_content: bool = False) -> DataFrame:
    """Statement and broker files waiting directly in the inbox folder.

    Returns ``path, kind, modified_at, length`` (and ``content`` on request).
    """
    ext = extension(F.col("path"))
    in_inbox = _directly_under(INBOX)
    cols = ["path", ext.alias("kind"), "modified_at", "length"] + (["content"] if with_content else [])
    return landed.filter(in_inbox & ext.isin(*KINDS)).select(*cols)


def inbox_files(landed: DataFrame, kind: str) -> DataFrame:
    """Inbox files of one kind with their content decoded as text.

    ``valid_utf8`` tells whether the bytes are valid UTF-8; ``text`` is only
    meaningful when they are.
    """
    files = scan_inbox(landed, with_content=True).filter(F.col("kind") == kind)
    text = F.col("content").cast("string")
    return files.select("path", "modified_at", "content", text.alias("text"),
                        F.is_valid_utf8(text).alias("valid_utf8"))


def files_under(landed: DataFrame, folder: str, ext: str) -> DataFrame:
    """Files directly under ``folder`` with the given extension (any case), as text."""
    prefix = folder.rstrip("/") + "/"
    in_folder = _directly_under(prefix)
    text = F.col("content").cast("string")
    return landed.filter(in_folder & (extension(F.col("path")) == ext)).select(
        "path", "modified_at", text.alias("text"), F.is_valid_utf8(text).alias("valid_utf8"))


def binary_listing(spark: SparkSession, landing_root: str) -> DataFrame:
    """List a landing folder as ``path, modified_at, length, content`` rows.

    Paths are made relative to ``landing_root``.  Spark's binary-file source
    reads the files on the executors, one row per file.
    """
    root = landing_root.rstrip("/") + "/"
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root))
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(root.lstrip("/")), "")
    return raw.select(rel.alias("path"), F.col("modificationTime").alias("modified_at"),
                      "length", "content")


def _escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\-" else c for c in text)
