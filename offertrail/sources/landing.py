"""Line-based readers for landing directories.

``landing`` is the path of one landing directory or a glob such as ``/landing/*``. The directory
name identifies the delivery. Empty files are skipped. Lines end with LF or CRLF; a carriage
return anywhere else is part of the line.

Large files are split into blocks and read in parallel. A line number is the line's position in
its block plus the line count of all preceding blocks, so numbering does not shuffle the text.

To support parallel writes, a file may also arrive as a directory of the same name, in the layout
Spark's text writer produces when partitioning by ``part``: ``pays.csv/part=0/part-*``,
``pays.csv/part=1/part-*`` and so on. Each part is a single file of complete lines. Parts are read
in numeric order from 0 as one logical file with one header. Other subdirectories are skipped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
)

from offertrail import storage
from offertrail.operators.copies import count_row_occurrences, replicate_rows
from offertrail.operators.frames import union_all
from offertrail.operators.joins import lookup_join, materialize_lookup
from offertrail.operators.landing import (
    CSV,
    JSON,
    LANDING_FILE_KEYS,
    is_blank,
    filter_by_route,
)
from offertrail.schemas import LANDING_LINES, SCHEMAS
from offertrail.sources.files import create_empty_df

BLOCK_KEYS = (*LANDING_FILE_KEYS, "block")

_BLOCK_LINES_SCHEMA = (
    "delivery string, file_name string, block bigint, line_text string"
)

_DATA_FILE_GLOB = f"*.{{{JSON},{CSV}}}"

# Spark's readers skip file names that start with a dot or an underscore, so these files are read
# from copies with this prefix added to the name.
_COPY_PREFIX = "c"
_HIDDEN_FILE_PATTERN = re.compile(r"/[._][^/]*\Z")

_GLOB_CHARACTER_PATTERN = re.compile(r"[\\*?\[\]{}]")

# Matches the scheme and optional host at the start of a file URI.
_URI_PREFIX_PATTERN = r"\A[^/]*+(?://[^/]*+)?+"

# The path suffix of a part file, and the byte offset range reserved for each part.
_PART_FILE_PATTERN = r"/part=([0-9]++)/part-[^/]++\z"
_PART_OFFSET_BYTES = 1 << 40


def list_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Recursively list the ``delivery`` and ``file_name`` of every file without opening it."""
    if not storage.has_content(spark, landing):
        return create_empty_df(spark, SCHEMAS[LANDING_LINES]).select(*LANDING_FILE_KEYS)
    path_pattern = rf"{_URI_PREFIX_PATTERN}(?:/([^/]+)){{{storage.path_depth(spark, landing)}}}/(.+)"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing)
    )
    uri = regexp_replace("_metadata.file_path", _PART_FILE_PATTERN, "")
    listing_df = files.where(uri.rlike(path_pattern)).select(
        _percent_decode(regexp_extract(uri, path_pattern, 1)).alias("delivery"),
        _percent_decode(regexp_extract(uri, path_pattern, 2)).alias("file_name"),
    )
    return listing_df.distinct()


def list_data_file_paths(spark: SparkSession, landing: str) -> list[str]:
    """Return the sorted paths of top-level JSON Lines and CSV files in the landing directories."""
    return storage.glob_paths(spark, f"{landing}/{_DATA_FILE_GLOB}")


def is_landing_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file or the directory of a multipart file."""
    return storage.is_file(spark, path) or storage.exists(spark, f"{path}/part=0")


def has_landing_lines(spark: SparkSession, landing: str) -> bool:
    """Return whether there is any data for :func:`read_blocks` to read."""
    return storage.has_content(spark, f"{landing}/{_DATA_FILE_GLOB}")


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Read lines with :func:`read_blocks` and assign each its ``line_no``."""
    if not has_landing_lines(spark, landing):
        return create_empty_df(spark, SCHEMAS[LANDING_LINES])
    lines = storage.materialize(with_serials(read_blocks(spark, landing)))
    joined_df = lookup_join(lines, compute_block_offsets(lines), BLOCK_KEYS)
    return joined_df.selectExpr(
        *LANDING_FILE_KEYS, "serial + shift AS line_no", "line_text"
    )


def read_landing_records(spark: SparkSession, landing: str) -> DataFrame:
    """Read ``delivery, file_name, line_text``, excluding blank lines and CSV headers.

    Omitting line numbers avoids materializing the lines. Instead, lines identical to their file's
    header are counted and exactly one occurrence is dropped.
    """
    columns = [*LANDING_FILE_KEYS, "line_text"]
    if not has_landing_lines(spark, landing):
        return create_empty_df(spark, SCHEMAS[LANDING_LINES]).select(columns)
    lines = read_blocks(spark, landing)
    headers = materialize_lookup(get_header_lines(lines))
    non_blank_df = lines.where(~is_blank()).select(columns)
    header_counts = count_row_occurrences(
        headers.join(filter_by_route(non_blank_df, CSV), columns, "semi")
    )
    return union_all(
        [
            filter_by_route(non_blank_df, JSON),
            headers.join(filter_by_route(non_blank_df, CSV), columns, "anti"),
            replicate_rows(header_counts.withColumn("copies", col("copies") - 1)),
        ]
    )


def read_blocks(spark: SparkSession, landing: str) -> DataFrame:
    """Read the files from :func:`list_data_file_paths` as ``delivery, file_name, block, line_text``.

    ``block`` is the starting byte offset of the line's block, plus 1 TiB per preceding part.
    Filtering on any of the first three columns prunes entire files or blocks.
    """
    return read_file_blocks(spark, list_data_file_paths(spark, landing))


def read_file_blocks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read a subset of :func:`list_data_file_paths` in the same format as :func:`read_blocks`.

    This is cheaper than a file name filter, which Spark re-evaluates for every line.
    """
    lines = _read_lines_by_block(
        spark, [path for path in paths if not _HIDDEN_FILE_PATTERN.search(path)]
    )
    hidden_paths = [
        path
        for path in paths
        if _HIDDEN_FILE_PATTERN.search(path) and is_landing_file(spark, path)
    ]
    if not hidden_paths:
        return lines
    staging_dir = storage.new_temp_path(spark, "hidden-landing")
    for path in hidden_paths:
        delivery, name = path.split("/")[-2:]
        storage.copy_file(spark, path, f"{staging_dir}/{delivery}/{_COPY_PREFIX}{name}")
    staged_lines = _read_lines_by_block(
        spark, list_data_file_paths(spark, f"{staging_dir}/*")
    )
    original_name = substr("file_name", lit(len(_COPY_PREFIX) + 1))
    return lines.union(staged_lines.withColumn("file_name", original_name))


def with_serials(lines: DataFrame) -> DataFrame:
    """Add an increasing ``serial`` ID to lines of complete blocks. Unstable until materialized."""
    return lines.withColumn("serial", monotonically_increasing_id())


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the first ``line_text`` of each CSV file in the output of :func:`read_blocks`."""
    first_blocks = with_serials(filter_by_route(lines, CSV).where("block = 0"))
    return first_blocks.groupBy(*LANDING_FILE_KEYS).agg(
        expr("min_by(line_text, serial) AS line_text")
    )


def compute_block_offsets(lines: DataFrame, *aggregations: Column) -> DataFrame:
    """Compute each block's serial-to-line-number offset (``shift``) and any extra aggregations.

    ``lines`` must already be materialized.
    """
    last_line_no = F.sum("lines").over(
        Window.partitionBy(*LANDING_FILE_KEYS).orderBy("block")
    )
    return (
        lines.groupBy(*BLOCK_KEYS)
        .agg(
            count("*").alias("lines"),
            F.max("serial").alias("last_serial"),
            *aggregations,
        )
        .repartition("delivery")
        .withColumn("shift", last_line_no - col("last_serial"))
        .drop("lines", "last_serial")
    )


def _read_lines_by_block(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    if not paths:
        return create_empty_df(spark, _BLOCK_LINES_SCHEMA)
    # Spark re-parses the path for every line and in every filter, so split it on slashes.
    # A regex over the full path would cost more than parsing the line itself.
    path_col = "_metadata.file_path"
    segment_count = f"{storage.path_depth(spark, paths[0]) + 1} + IF(contains({path_col}, '://'), 2, 0)"
    uri = expr(f"substring_index({path_col}, '/', {segment_count})")
    suffix = expr(f"cast({path_col} AS binary)").substr(
        octet_length(uri) + 1, octet_length(path_col)
    )
    suffix = suffix.cast("string")
    # A regular file has no part number, so it defaults to part 0.
    part_no = concat(
        lit("0"), substring_index(substring_index(suffix, "/", 2), "=", -1)
    )
    text_df = spark.read.text(
        [_GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", path) for path in paths],
        lineSep="\n",
        pathGlobFilter=f"{{{_DATA_FILE_GLOB},part-*}}",
        recursiveFileLookup=True,
    )
    return text_df.where(suffix.rlike(rf"\A(?:\z|{_PART_FILE_PATTERN})")).select(
        _percent_decode(substring_index(substring_index(uri, "/", -2), "/", 1)).alias(
            "delivery"
        ),
        _percent_decode(substring_index(uri, "/", -1)).alias("file_name"),
        (
            part_no.cast("long") * _PART_OFFSET_BYTES
            + col("_metadata.file_block_start")
        ).alias("block"),
        expr(
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
        ),
    )


def _percent_decode(uri_part: Column) -> Column:
    """Decode a percent-encoded path. Unlike in form encoding, plus signs are literal."""
    return url_decode(replace(uri_part, lit("+"), lit("%2B")))
