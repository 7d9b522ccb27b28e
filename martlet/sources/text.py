"""Text corpora: a table of whole files (``path, content``) or a folder of files on storage.

Lines are numbered per file, so every line keeps its identity
``(path, line_no)``.  Folder selection matches what Spark's file listing does for
a directory: files directly inside it, skipping subfolders and hidden files
whose name starts with ``_`` or ``.``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.text import split_lines


def folder_files(text_files: DataFrame, folder: str = "corpus/") -> DataFrame:
    """Rows of files directly inside ``folder`` that are not hidden."""
    prefix = folder if folder.endswith("/") else folder + "/"
    pattern = "^" + re.escape(prefix) + r"[^/_.][^/]*$"
    # The plain prefix reaches the scan, the pattern does not.
    return text_files.where(F.col("path").startswith(prefix) & F.col("path").rlike(pattern))


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Whole files of a folder on storage as ``path, content``.

    Spark lists only the files directly inside the folder and skips names
    starting with ``_`` or ``.``.
    """
    return (
        spark.read.option("recursiveFileLookup", "false")
        .text(folder, wholetext=True)
        .select(F.input_file_name().alias("path"), F.col("value").alias("content"))
    )


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines (``value``) of a folder's files, whatever their size.

    Reads the same files as ``read_text_folder``, but line by line: a large file
    is split between tasks and no file has to fit in one row.
    """
    return spark.read.option("recursiveFileLookup", "false").text(folder)


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of every file: ``path, line_no`` (1-based) and the line text as ``value``."""
    return files.select("path", F.posexplode(split_lines(F.col("content"))).alias("pos", "value")).select(
        "path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value"
    )


def text_lines(text_files: DataFrame, folder: str = "corpus/") -> DataFrame:
    """Lines of the files directly inside ``folder``."""
    return file_lines(folder_files(text_files, folder))


def nonempty_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not the empty string; blank lines of only white space stay."""
    return lines.where(F.col("value") != "")
