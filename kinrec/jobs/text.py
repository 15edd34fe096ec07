"""Jobs that read ratings from text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from kinrec.jobs.intake import (
    QUARANTINE,
    parse_and_validate_lines,
    build_settings_metadata,
)
from kinrec.operators.neighbors import build_model, collect_neighbor_lists
from kinrec.operators.recommend import ItemRecommender
from kinrec.operators.skew import skew_safe_join, salted_join
from kinrec.params import Axis, ModelParams, RecommendParams
from kinrec.sources import text
from kinrec.sources.export import export_tables, require_exportable
from kinrec.sources.files import Folder
from kinrec.sources.scratch import materialize
from kinrec.sources.store import Store

RATINGS = "ratings"
FILES = "files"


def publish_text_model(
    lines: DataFrame,
    output: Store,
    axis: Axis,
    params: ModelParams = ModelParams(),
    strict: bool = False,
    model_path: str | None = None,
) -> None:
    """Build a model from rating lines and export it as text, overwriting any previous export.

    ``model_path`` defaults to ``model`` under the output store. The store also holds the quarantine table and records
    the number of exported lines under the ``model_size`` metadata key.
    """
    model_path = _resolve_export_path(output, model_path, "model")
    with output.update() as draft:
        text.write_neighbors(
            build_model(parse_and_validate_lines(draft, lines, strict), axis, params),
            model_path,
        )
        line_count = output.spark.read.text(model_path).count()
        draft.notes.update(
            settings=build_settings_metadata(params),
            model_path=model_path,
            model_size=line_count,
        )


def publish_text_recommendations(
    lines: DataFrame,
    output: Store,
    model_params: ModelParams = ModelParams(),
    params: RecommendParams = RecommendParams(),
    strict: bool = False,
    model_path: str | None = None,
    lists_path: str | None = None,
) -> None:
    """Build the item model and per-user recommendations from rating lines and export both as text.

    A rerun overwrites both exports or neither. The paths default to ``model`` and ``recommendations`` under the
    output store, which also holds the quarantine table.
    """
    model_path = _resolve_export_path(output, model_path, "model")
    lists_path = _resolve_export_path(output, lists_path, "recommendations")
    if (
        Folder(output.spark, model_path).location
        == Folder(output.spark, lists_path).location
    ):
        raise ValueError("the model and the recommendations need different folders")
    with output.update() as draft:
        recommender = ItemRecommender.fit(
            parse_and_validate_lines(draft, lines, strict), model_params, params
        )
        model_lines = text.format_neighbor_lines(
            collect_neighbor_lists(recommender.model)
        )
        recommendation_lines = text.format_recommendation_lines(
            recommender.recommendations()
        )
        export_tables(
            {model_path: model_lines, lists_path: recommendation_lines}, "text"
        )
        draft.notes.update(
            settings=build_settings_metadata(model_params, params),
            model_path=model_path,
            lists_path=lists_path,
        )


def _resolve_export_path(output: Store, path: str | None, default_subdir: str) -> str:
    """Resolve and validate the export path, so that a job can fail before doing any work."""
    path = str(path or f"{output.path}/{default_subdir}")
    require_exportable(output.spark, path)
    return path


def ingest_lines(lines: DataFrame, output: Store) -> None:
    """Split lines into a typed ``ratings`` table and a ``quarantine`` table, keeping the lineage columns in both."""
    lineage_columns = [name for name in lines.columns if name != "raw_line"]
    with output.update() as draft:
        parsed = materialize(text.parse_lines(lines))
        draft.replace(RATINGS, text.parsed_ratings(parsed, *lineage_columns))
        draft.replace(QUARANTINE, text.malformed_lines(parsed))


def build_ingest_audit(store: Store) -> DataFrame:
    """Return one row per line passed to ``ingest_lines``, whether it was loaded or quarantined."""
    snapshot = store.snapshot()
    loaded = snapshot.read(RATINGS).withColumn("status", lit(text.STATUS_OK))
    return loaded.unionByName(snapshot.read(QUARANTINE), allowMissingColumns=True)


def load_clean_files(lines: DataFrame, output: Store) -> None:
    """Append to ``ratings`` every file that has no malformed lines and has not already been loaded.

    The ``files`` table records each file's load status, with a sample malformed line for rejected files. Rejected
    files are revalidated on the next run in case they have been corrected.
    """
    with output.update() as draft:
        if FILES in draft:
            lines = skew_safe_join(
                lines,
                draft.read(FILES).filter("accepted").select("file_name"),
                "file_name",
                "left_anti",
            )
        parsed = materialize(text.parse_lines(lines))
        errors = text.malformed_lines(parsed).groupBy("file_name")
        errors = errors.agg(
            count("*").alias("n_bad_lines"),
            F.min(struct("raw_line", "status")).alias("offending"),
        )
        file_status = materialize(
            parsed.groupBy("file_name")
            .agg(count("*").alias("n_lines"))
            .join(errors, "file_name", "left")
            .withColumn("accepted", col("n_bad_lines").isNull())
        )
        ratings = text.parsed_ratings(parsed, "file_name")
        accepted = salted_join(
            ratings, file_status.filter("accepted"), "file_name", "n_lines"
        ).select(*ratings.columns)
        loaded_counts = (
            draft.append(RATINGS, accepted)
            .groupBy("file_name")
            .agg(count("*").alias("n_loaded"))
        )
        draft.merge(
            FILES,
            file_status.join(loaded_counts, "file_name", "left").fillna(0),
            ["file_name"],
        )
