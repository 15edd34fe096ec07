"""Jobs that store a subset or summary of a large table and compute results from it alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, hll_union_agg

from kinrec.jobs.intake import validate_ratings, build_settings_metadata
from kinrec.operators import sketches
from kinrec.operators.ranking import merge_top_k, top_k_per_group
from kinrec.operators.ratings import filter_ratings, valid_ratings
from kinrec.params import ModelParams
from kinrec.sources.store import Store

ORIGINS = ("campaign", "editorial", "search")
FILTERED = "filtered_ratings"
MERGED = "merged_lists"
SKETCHES = "visitor_sketches"
REACH = "category_reach"


def publish_filtered_ratings(
    raw_ratings: DataFrame,
    output: Store,
    params: ModelParams = ModelParams(),
    strict: bool = False,
) -> None:
    """Publish the ratings that a model with these parameters would be built from."""
    with output.update() as draft:
        draft.replace(
            FILTERED,
            filter_ratings(validate_ratings(draft, raw_ratings, strict), params),
        )
        draft.notes["settings"] = build_settings_metadata(params)


def publish_merged_lists(
    candidates: DataFrame,
    output: Store,
    top_k: int = 30,
    origins: Sequence[str] = ORIGINS,
) -> None:
    """Publish each origin's top-k candidates per user as ``top_<origin>``, then merge those into ``merged_lists``."""
    order_by: list[Column] = [desc("score"), asc("item_id"), asc("origin")]
    with output.update() as draft:
        top_lists = []
        for origin in origins:
            origin_candidates = valid_ratings(candidates).filter(
                col("origin") == origin
            )
            top_lists.append(
                draft.replace(
                    f"top_{origin}",
                    top_k_per_group(origin_candidates, "user_id", order_by, top_k),
                )
            )
        merged = merge_top_k(top_lists, "user_id", order_by, top_k)
        draft.replace(
            MERGED, merged.select("user_id", "rank", "item_id", "score", "origin")
        )


def publish_category_reach(
    visits: DataFrame, catalog: DataFrame, output: Store
) -> None:
    """Merge visits into the stored monthly HyperLogLog sketches idempotently and publish ``category_reach``."""
    group_keys = ["category", "period"]
    with output.update() as draft:
        monthly_sketches = sketches.visitor_sketches(visits, catalog)
        if SKETCHES in draft:
            all_sketches = monthly_sketches.unionByName(draft.read(SKETCHES))
            monthly_sketches = all_sketches.groupBy(*group_keys).agg(
                hll_union_agg("sketch").alias("sketch")
            )
        draft.replace(
            REACH, sketches.category_reach(draft.replace(SKETCHES, monthly_sketches))
        )
