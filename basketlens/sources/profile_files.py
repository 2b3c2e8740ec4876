"""Read plain CSV profile files as text lines, so that large files can be split across tasks."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.files import StoragePath
from basketlens.sources.small import create_small_dataframe

_FILE_LINES_SCHEMA = (
    "file_name string, part string, place struct<split: long, row: long>, line string"
)


def read_profile_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the ``file_name`` of every file at the path, and the non-empty lines of the '.csv' files.

    The path is a file or a directory of files. A directory whose name ends in '.csv' is treated as one multi-part
    file. Each line has its ``part`` file path and a ``place`` sort key within that part. Lines end with LF or CRLF.
    """
    location = StoragePath(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"{path} is missing")
    if location.is_folder() and not location.name.endswith(".csv"):
        paths = {
            name: f"{path}/{name}"
            for name in location.children()
            if not name.startswith(("_", "."))
        }
        depth = location.depth + 1
    else:
        paths, depth = {location.name: path}, location.depth
    file_names_df = create_small_dataframe(spark, zip(paths), "file_name string")

    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", paths[name])
        for name in paths
        if name.endswith(".csv")
    ]
    if not escaped_paths:
        return file_names_df, create_small_dataframe(spark, [], _FILE_LINES_SCHEMA)
    part_path = F.col("_metadata.file_path")
    encoded_file_name = F.split(F.parse_url(part_path, F.lit("PATH")), "/")[depth]
    lines_df = spark.read.text(
        escaped_paths, lineSep="\n", recursiveFileLookup=True
    ).select(
        F.url_decode(F.replace(encoded_file_name, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        part_path.alias("part"),
        F.expr(
            "(_metadata.file_block_start AS split, monotonically_increasing_id() AS row) AS place"
        ),
        F.expr(
            "IF(endswith(value, '\\r'), left(value, length(value) - 1), value) AS line"
        ),
    )
    return file_names_df, lines_df.filter("line != ''")
