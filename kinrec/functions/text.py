"""The two line formats: ``user item score`` going in and ``id<TAB>[(neighbour,weight), ...]`` coming out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

# Validation patterns for rating fields. A plain cast would also accept surrounding whitespace, "NaN" and "1d".
ID_PATTERN = r"^[+-]?[0-9]++\z"
SCORE_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
MAX_SCORE = 3.4e38

ENTRY_PATTERN = r"\(([^,]+),([^)]+)\)"


def split_rating_fields(line: Column | str) -> Column:
    """Split a line on single spaces into user, item and score, with any remainder as a fourth field."""
    return split(line, " ", 4)


def parse_id(field: Column) -> Column:
    """Parse a signed 64-bit integer, returning null if the field is invalid."""
    return when(field.rlike(ID_PATTERN), field.try_cast("long"))


def parse_score(field: Column) -> Column:
    """Parse a decimal number, returning null if the field is invalid or outside the 32-bit float range."""
    score = field.try_cast("double")
    return when(field.rlike(SCORE_PATTERN) & (F.abs(score) <= MAX_SCORE), score)


def format_neighbor_line(entity_id: Column, neighbors: Column) -> Column:
    """Format a neighbour list as a text line. Null weights are written as ``NaN``."""

    def format_entry(neighbor: Column) -> Column:
        weight = coalesce(neighbor.weight.cast("string"), lit("NaN"))
        return concat(
            lit("("), neighbor.neighbor_id.cast("string"), lit(","), weight, lit(")")
        )

    return concat(
        entity_id.cast("string"),
        lit("\t["),
        array_join(transform(neighbors, format_entry), ", "),
        lit("]"),
    )


def parse_neighbor_line_id(line: Column | str) -> Column:
    """Parse the user or item id at the start of a neighbour line."""
    return substring_index(line, "\t", 1).cast("long")


def parse_neighbor_line_entries(line: Column | str) -> Column:
    """Parse the ``(neighbor_id, weight)`` entries of a neighbour line, preserving their order."""
    ids, weights = (
        regexp_extract_all(line, lit(ENTRY_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        ids,
        weights,
        lambda neighbor_id, weight: struct(
            neighbor_id.cast("long").alias("neighbor_id"),
            when(weight != "NaN", weight.cast("double")).alias("weight"),
        ),
    )
