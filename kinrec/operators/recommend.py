"""Recommendations from a neighbour model: ``(user_id, item_id, rank, score)``.

A user's highest positive ratings are their *seeds*, and the remaining positive ratings are their *overflow*. Every
rated item that is not overflow is a *source*, which contributes to its neighbours' scores according to their weights.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    arrays_zip,
    asc,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    sum_distinct,
    when,
)

from kinrec.functions.numeric import rounded
from kinrec.operators import pairing, skew
from kinrec.operators.neighbors import nearest_neighbors
from kinrec.operators.ranking import top_k_per_group
from kinrec.operators.ratings import (
    RATING_KEY,
    RATING_COLUMNS,
    filter_ratings,
    partition_eligible_ratings,
    filter_by_eligible_items,
    positive_ratings,
)
from kinrec.operators.skew import skew_safe_join, repartition_small_input, task_count
from kinrec.operators.vectors import vector_cells
from kinrec.operators.waves import WavePredicate, run_in_waves, wave_count
from kinrec.params import ITEMS, USERS, ModelParams, RecommendParams
from kinrec.sources.files import input_bytes
from kinrec.sources.scratch import bucket_count, materialize, materialize_by


def split_preferences(eligible_ratings: DataFrame, max_seeds: int) -> DataFrame:
    """Rank each user's positive ratings as ``pref_rank``, best first, and flag the top ``max_seeds`` as ``is_seed``.

    Eligibility caps the number of positive rows per user, which bounds the window size.
    """
    rank = row_number().over(Window.partitionBy("user_id").orderBy(*score_order()))
    ranked = positive_ratings(eligible_ratings).select(
        "user_id", rank.alias("pref_rank"), "item_id", "score"
    )
    return ranked.withColumn("is_seed", col("pref_rank") <= max_seeds)


def overflow_preferences(preferences: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id)`` for the positive ratings that are not seeds."""
    return preferences.filter(~col("is_seed")).select(*RATING_KEY)


def source_ratings(eligible_ratings: DataFrame, preferences: DataFrame) -> DataFrame:
    """Return the ratings whose item is not overflow for their user. Zero and negative scores never count as overflow."""
    return skew_safe_join(
        eligible_ratings, overflow_preferences(preferences), RATING_KEY, "left_anti"
    )


def distinct_sources(sources: DataFrame, scoring: str) -> DataFrame:
    """Deduplicate sources to ``(user_id, item_id, factor, liked)``, where ``factor`` scales the neighbour weights.

    Rows that would make identical contributions count once, so the factor is the sum of the item's distinct scores,
    or 1 with boolean scoring.
    """
    factor = sum_distinct("score") if scoring == "weighted" else lit(1.0)
    return sources.groupBy(*RATING_KEY).agg(
        factor.alias("factor"), F.max(col("score") > 0).alias("liked")
    )


def user_partition_count(ratings: DataFrame) -> int | None:
    """Return the partition count for partitioning by user, or None if any user has too many rows for one task."""
    hot_users = (
        ratings.groupBy("user_id").count().filter(col("count") > pairing.CROWD_SIZE)
    )
    return (
        (bucket_count(ratings) or task_count(ratings)) if hot_users.isEmpty() else None
    )


def _collect_field_arrays(fields: list[str]) -> Column:
    """Aggregate a group's rows into a struct of arrays, which is half the size of an array of structs."""
    sorted_rows = sort_array(collect_list(struct(*fields)))
    return struct(*(sorted_rows[name].alias(name) for name in fields))


def _explode_field_arrays(struct_col: str, fields: list[str]) -> Column:
    return inline(arrays_zip(*(col(struct_col)[name] for name in fields))).alias(
        *fields
    )


def expand_candidates(
    sources: DataFrame,
    model: DataFrame,
    *extra_cols: str,
    tasks: int | None = None,
    by_user: bool = True,
) -> DataFrame:
    """Return ``(user_id, source_item_id, item_id, weight, *extra_cols, contribution)`` per source and neighbour.

    Neighbour lists are repartitioned by user before they are exploded, so most contributions are aggregated before
    they are shuffled. Only liked sources are bounded per user; the rest are salted by source item. With ``tasks`` from
    ``user_partition_count`` nothing is salted, and per-user sums and rankings need no further shuffle.

    If ``by_user`` is false, the lists are not repartitioned. Copies of a list then stay together and compress well.
    """
    fields = ["item_id", "weight", *extra_cols]
    edges = model.select(
        col("id").alias("source_item_id"),
        col("neighbor_id").alias("item_id"),
        *fields[1:],
    )
    neighbor_lists = edges.groupBy("source_item_id").agg(
        _collect_field_arrays(fields).alias("neighbors")
    )
    joined = skew_safe_join(
        sources.withColumnRenamed("item_id", "source_item_id"),
        neighbor_lists,
        "source_item_id",
    )
    if by_user:
        salt_cols = [] if tasks else [when(~col("liked"), col("source_item_id"))]
        joined = joined.repartition(tasks or task_count(sources), "user_id", *salt_cols)
    return (
        joined.select(
            "user_id",
            "source_item_id",
            "factor",
            _explode_field_arrays("neighbors", fields),
        )
        .withColumn("contribution", col("weight") * col("factor"))
        .drop("factor")
    )


def exclude_seen(
    candidates: DataFrame, seen: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return the candidates whose ``(user_id, item_id)`` is not in ``seen``.

    With ``tasks`` from ``user_partition_count``, candidates keep their partitioning and each user's seen items are
    joined as one array.
    """
    if not tasks:
        return candidates.join(
            seen.select(*RATING_KEY).distinct(), RATING_KEY, "left_anti"
        )
    seen_by_user = seen.select(col("user_id").alias("_user"), "item_id").repartition(
        tasks, "_user"
    )
    seen_by_user = seen_by_user.groupBy("_user").agg(
        collect_set("item_id").alias("_seen")
    )
    is_seen = (col("user_id") == col("_user")) & array_contains("_seen", col("item_id"))
    unseen = candidates.join(seen_by_user.hint("shuffle_hash"), is_seen, "left_anti")
    return unseen.select(
        *RATING_KEY, *(name for name in candidates.columns if name not in RATING_KEY)
    )


def candidate_scores(candidates: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, score)``, where the score is the rounded, unnormalized sum of contributions."""
    return candidates.groupBy(*RATING_KEY).agg(
        rounded(F.sum("contribution")).alias("score")
    )


def score_order() -> list[Column]:
    """Return the ranking order: descending score, with ties broken by ascending item id."""
    return [desc("score"), asc("item_id")]


def top_n_recommendations(scores: DataFrame, top_n: int) -> DataFrame:
    """Return each user's ``top_n`` items with their ``rank``. No minimum score is applied."""
    ranked = top_k_per_group(scores, "user_id", score_order(), top_n)
    return ranked.select(
        *RATING_KEY,
        "rank",
        *(name for name in scores.columns if name not in RATING_KEY),
    )


@dataclass(frozen=True)
class ItemRecommender:
    """Item-based recommender holding an item model and the ratings of the eligible users it serves."""

    eligible: DataFrame
    model: DataFrame
    params: RecommendParams = RecommendParams()

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        model_params: ModelParams = ModelParams(),
        params: RecommendParams = RecommendParams(),
    ) -> ItemRecommender:
        """Build the item model from valid ratings and return a recommender for the eligible users."""
        eligible_ratings = materialize_eligible_ratings(ratings, model_params)
        cells = vector_cells(
            filter_by_eligible_items(eligible_ratings, ratings, model_params), ITEMS
        )
        return cls(
            eligible_ratings,
            materialize(nearest_neighbors(cells, ITEMS, model_params)),
            params,
        )

    @cached_property
    def tasks(self) -> int | None:
        """The ``user_partition_count`` of the eligible users' ratings."""
        return user_partition_count(self.eligible)

    def preferences(self) -> DataFrame:
        """Return seeds and overflow. They are selected before cold items are removed, so a cold item can be a seed."""
        return split_preferences(self.eligible, self.params.max_seeds)

    def excluded(self) -> DataFrame:
        """Return the user-item pairs to exclude from recommendations."""
        return (
            self.preferences().filter("is_seed")
            if self.params.exclude == "seeds"
            else self.eligible
        )

    def sources(self) -> DataFrame:
        """Return each user's source items. Cold items have no neighbours, so they need not be filtered out."""
        ratings = (
            self.eligible.repartition(self.tasks, "user_id")
            if self.tasks
            else self.eligible
        )
        return exclude_seen(
            distinct_sources(ratings, self.params.scoring),
            overflow_preferences(self.preferences()),
            self.tasks,
        )

    def candidates(self, by_user: bool = True) -> DataFrame:
        """Return all contributions before exclusions. Disable ``by_user`` partitioning if they will only be stored."""
        return expand_candidates(
            self.sources(), self.model, tasks=self.tasks, by_user=by_user
        )

    def scores(self) -> DataFrame:
        """Return the score of every item that can be recommended to each user."""
        return exclude_seen(
            candidate_scores(self.candidates()), self.excluded(), self.tasks
        )

    def recommendations(self) -> DataFrame:
        """Return the top-N recommendations for each user."""
        return top_n_recommendations(self.scores(), self.params.top_n)

    def explanations(self) -> DataFrame:
        """Return recommendations with ``n_sources`` and the top source as ``because_item_id`` and ``because_score``."""
        source_sort_key = struct(
            (-rounded("contribution")).alias("loss"), "source_item_id"
        )
        scores = (
            self.candidates()
            .groupBy(*RATING_KEY)
            .agg(
                rounded(F.sum("contribution")).alias("score"),
                count("*").alias("n_sources"),
                F.min(source_sort_key).source_item_id.alias("because_item_id"),
                (0.0 - F.min(source_sort_key).loss).alias("because_score"),
            )
        )
        return top_n_recommendations(
            exclude_seen(scores, self.excluded(), self.tasks), self.params.top_n
        )


def materialize_eligible_ratings(
    ratings: DataFrame, params: ModelParams = ModelParams()
) -> DataFrame:
    """Materialize the ratings of eligible users for reuse by downstream steps.

    Unless the input is small or an eligible user is hot, they are bucketed by user so those steps avoid a shuffle.
    """
    eligible_ratings, num_partitions = partition_eligible_ratings(
        ratings.select(*RATING_COLUMNS), params
    )
    if num_partitions and input_bytes(ratings) > skew.TINY_INPUT:
        return materialize_by(eligible_ratings, "user_id", num_partitions)
    return materialize(repartition_small_input(eligible_ratings, RATING_KEY))


def recommend(
    ratings: DataFrame,
    model_params: ModelParams = ModelParams(),
    params: RecommendParams = RecommendParams(),
) -> DataFrame:
    """Fit an item model on valid ratings and return its recommendations."""
    return ItemRecommender.fit(ratings, model_params, params).recommendations()


@dataclass(frozen=True)
class UserRecommender:
    """User-based recommender holding a user model and the ``vector_cells`` of its users."""

    cells: DataFrame
    model: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, params: ModelParams = ModelParams()
    ) -> UserRecommender:
        """Build the user model from valid ratings."""
        cells = materialize(vector_cells(filter_ratings(ratings, params), USERS))
        return cls(cells, nearest_neighbors(cells, USERS, params))

    def recommendations(self, top_n: int = 100) -> DataFrame:
        """Return each user's top unrated items, scored by the weighted sum of their neighbours' ratings.

        Profiles are shuffled as arrays, like the lists in ``expand_candidates``. Eligibility bounds only the positive
        part of a profile, so if ``user_partition_count`` returns None, each non-positive cell gets its own array.
        Large workloads are processed in waves of users.
        """
        rated_items = self.cells.select(
            col("id").alias("user_id"), col("feature").alias("item_id")
        )
        num_partitions = user_partition_count(rated_items)
        salt_cols = (
            {}
            if num_partitions
            else {"scatter": when(col("value") <= 0, col("feature"))}
        )
        fields = ["item_id", "value"]
        cells = self.cells.withColumns(salt_cols).withColumnRenamed(
            "feature", "item_id"
        )
        profiles = cells.groupBy(col("id").alias("neighbor_id"), *salt_cols).agg(
            _collect_field_arrays(fields).alias("opinions")
        )
        edges = materialize(
            self.model.select(col("id").alias("user_id"), "neighbor_id", "weight")
        )
        num_cells, num_users = rated_items.agg(
            count("*"), approx_count_distinct("user_id")
        ).first()
        num_waves = wave_count(edges.count() * num_cells / max(num_users, 1))
        if num_waves > 1:
            profiles = materialize(profiles)

        def recommend_for_wave(in_wave: WavePredicate) -> DataFrame:
            candidates = (
                skew_safe_join(
                    edges.filter(in_wave("user_id")), profiles, "neighbor_id"
                )
                .repartition(
                    num_partitions or task_count(profiles), "user_id", *salt_cols
                )
                .select("user_id", "weight", _explode_field_arrays("opinions", fields))
                .withColumn("contribution", col("weight") * col("value"))
            )
            unrated_items = exclude_seen(
                candidate_scores(candidates),
                rated_items.filter(in_wave("user_id")),
                num_partitions,
            )
            return top_n_recommendations(unrated_items, top_n)

        return run_in_waves(recommend_for_wave, num_waves)
