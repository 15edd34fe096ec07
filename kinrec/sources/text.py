"""Read ratings from text files, and read and write neighbour models as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    collect_list,
    every,
    format_string,
    get,
    lit,
    posexplode,
    replace,
    sort_array,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)

from kinrec.functions import text
from kinrec.operators.neighbors import collect_neighbor_lists
from kinrec.operators.skew import with_group_totals
from kinrec.sources.export import export, locate
from kinrec.sources.files import Folder
from kinrec.sources.scratch import materialize

STATUS_OK = "ok"


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read a text file, or all text files in a folder, as ``(file_name, raw_line)`` rows.

    A subfolder of part files, as written by Spark or Hadoop, is treated as one file named after the subfolder.
    Lines are split on any line break unless ``line_sep`` specifies the separator.
    """
    return _with_file_name(
        spark.read.text(str(path), lineSep=line_sep, recursiveFileLookup=True), path
    )


def read_lines_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int = 1000,
    line_sep: str | None = None,
) -> DataFrame:
    """Stream text files from a folder, with the same output as ``read_lines``."""
    reader = spark.readStream.options(maxFilesPerTrigger=files_per_batch)
    return _with_file_name(
        reader.text(str(path), lineSep=line_sep, recursiveFileLookup=True), path
    )


def _with_file_name(lines: DataFrame, path: str) -> DataFrame:
    relative_path = substr(
        "_metadata.file_path", lit(len(Folder(lines.sparkSession, path).uri) + 2)
    )
    first_segment = substring_index(relative_path, "/", 1)
    encoded_name = when(first_segment == "", col("_metadata.file_name")).otherwise(
        first_segment
    )
    file_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    return lines.select(file_name.alias("file_name"), col("value").alias("raw_line"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line``, adding ``status``, ``user_id``, ``item_id`` and ``score`` columns.

    The status is ``ok`` or the first parse error; the three values are null unless it is ``ok``.
    """
    fields = text.split_rating_fields("raw_line")
    parsed_cols = {
        "user_id": text.parse_id(get(fields, 0)),
        "item_id": text.parse_id(get(fields, 1)),
        "score": text.parse_score(get(fields, 2)),
    }
    status = when(get(fields, 2).isNull(), "too_few_fields")
    for name in parsed_cols:
        status = status.when(col(name).isNull(), f"bad_{name}")
    return (
        lines.withColumns(parsed_cols)
        .withColumn("status", status.otherwise(STATUS_OK))
        .withColumns(
            {name: when(col("status") == STATUS_OK, col(name)) for name in parsed_cols}
        )
    )


def parsed_ratings(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the successfully parsed ratings, along with ``extra_cols``."""
    return parsed_df.filter(col("status") == STATUS_OK).select(
        *extra_cols, "user_id", "item_id", "score"
    )


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their raw text and status."""
    return parsed_df.filter(col("status") != STATUS_OK).drop(
        "user_id", "item_id", "score"
    )


def read_ratings_text(
    spark: SparkSession,
    path: str,
    skip_bad_files: bool = False,
    line_sep: str | None = None,
) -> DataFrame:
    """Ratings from ``user item score`` lines, where one unreadable line spoils its whole file.

    The first such line fails the job and is named in the error, unless ``skip_bad_files`` leaves its file out.
    """
    parsed_df = parse_lines(read_lines(spark, path, line_sep))
    if skip_bad_files:
        parsed_df = materialize(parsed_df.drop("raw_line"))
        valid_df = with_group_totals(
            parsed_df, "file_name", "n_lines", clean=every(col("status") == STATUS_OK)
        ).filter("clean")
    else:
        error_message = format_string(
            "%s in %s: '%s'", "status", "file_name", "raw_line"
        )
        valid_df = parsed_df.filter(
            assert_true(col("status") == STATUS_OK, error_message).isNull()
        )
    return valid_df.select("user_id", "item_id", "score")


def write_neighbors(model: DataFrame, path: str, file_format: str = "text") -> None:
    """Export a model as one ranked neighbour list per id: as text lines, or as arrays in another Spark format."""
    neighbor_lists = collect_neighbor_lists(model)
    export(
        (
            format_neighbor_lines(neighbor_lists)
            if file_format == "text"
            else neighbor_lists
        ),
        path,
        file_format,
    )


def read_neighbors(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(id, neighbor_id, rank, weight)`` from ``write_neighbors`` text output, always one complete model."""
    return parse_neighbor_lines(spark.read.text(locate(spark, path)))


def write_recommendations(recommendations: DataFrame, path: str) -> None:
    """Export recommendations as text, formatted by ``format_recommendation_lines``."""
    export(format_recommendation_lines(recommendations), path, "text")


def format_recommendation_lines(recommendations: DataFrame) -> DataFrame:
    """Format one ``user<TAB>[(item,score), ...]`` line per user, with items in rank order."""
    entry = struct(
        "rank", col("item_id").alias("neighbor_id"), col("score").alias("weight")
    )
    ranked_lists = (
        recommendations.groupBy("user_id")
        .agg(sort_array(collect_list(entry)))
        .toDF("id", "neighbors")
    )
    return format_neighbor_lines(ranked_lists)


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(user_id, item_id, rank, score)`` from ``write_recommendations`` output."""
    return read_neighbors(spark, path).toDF("user_id", "item_id", "rank", "score")


def format_neighbor_lines(neighbor_lists: DataFrame) -> DataFrame:
    """Format each ``(id, neighbors)`` row as a line of text."""
    return neighbor_lists.select(
        text.format_neighbor_line(col("id"), col("neighbors")).alias("value")
    )


def parse_neighbor_lines(lines: DataFrame) -> DataFrame:
    """Parse the output of ``format_neighbor_lines`` into ``(id, neighbor_id, rank, weight)`` rows."""
    entries = lines.select(
        text.parse_neighbor_line_id("value").alias("id"),
        posexplode(text.parse_neighbor_line_entries("value")).alias(
            "position", "entry"
        ),
    )
    return entries.select(
        "id", "entry.neighbor_id", (col("position") + 1).alias("rank"), "entry.weight"
    )
