"""Parameters for the neighbour models and recommendations, validated on construction."""

from __future__ import annotations

from dataclasses import dataclass
from numbers import Integral, Real

SCORING_MODES = ("weighted", "boolean")
EXCLUSION_MODES = ("seeds", "rated")


def require_count(name: str, value: object, minimum: int) -> None:
    """Raise ``ValueError`` unless ``value`` is an integer of at least ``minimum``."""
    if isinstance(value, bool) or not isinstance(value, Integral) or value < minimum:
        raise ValueError(
            f"{name} must be a whole number of at least {minimum}, not {value!r}"
        )


def require_positive(name: str, value: object) -> None:
    """Raise ``ValueError`` unless ``value`` is a positive number."""
    if not (isinstance(value, Real) and value > 0):
        raise ValueError(f"{name} must be above 0, not {value!r}")


def require_choice(name: str, value: object, choices: tuple[str, ...]) -> None:
    """Raise ``ValueError`` unless ``value`` is one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")


@dataclass(frozen=True)
class Axis:
    """The axis of the user-item matrix whose vectors are compared for similarity.

    Attributes:
        name: the entity type, such as item or user.
        id_col: the column that identifies a vector.
        feature_col: the column that identifies a dimension of a vector.
        strict: whether a similarity must be strictly greater than the threshold.
    """

    name: str
    id_col: str
    feature_col: str
    strict: bool

    def __repr__(self) -> str:
        return self.name


ITEMS = Axis("item", "item_id", "user_id", strict=False)
USERS = Axis("user", "user_id", "item_id", strict=True)


@dataclass(frozen=True)
class ModelParams:
    """Eligibility thresholds and neighbourhood size for a neighbour model. All count limits are inclusive.

    Attributes:
        min_user_prefs: minimum positive ratings per user; users with fewer are considered new.
        max_user_prefs: maximum positive ratings per user; users with more are considered over-active.
        min_item_ratings: minimum ratings per item, of any score; items with fewer are considered cold.
        top_k: number of neighbours kept per item or user.
        min_similarity: cosine similarity threshold, inclusive for items and exclusive for users.
    """

    min_user_prefs: int = 2
    max_user_prefs: int = 500
    min_item_ratings: int = 1
    top_k: int = 30
    min_similarity: float = 0.4

    def __post_init__(self) -> None:
        require_count("min_user_prefs", self.min_user_prefs, 0)
        require_count(
            "max_user_prefs", self.max_user_prefs, max(self.min_user_prefs, 1)
        )
        require_count("min_item_ratings", self.min_item_ratings, 0)
        require_count("top_k", self.top_k, 1)
        if (
            not isinstance(self.min_similarity, Real)
            or not -1 <= self.min_similarity <= 1
        ):
            raise ValueError(
                f"min_similarity must lie between -1 and 1, not {self.min_similarity!r}"
            )


@dataclass(frozen=True)
class RecommendParams:
    """Parameters for generating item recommendations from a user's ratings.

    Attributes:
        max_seeds: maximum number of a user's top ratings to use as seeds.
        top_n: maximum number of recommendations per user.
        scoring: ``weighted`` multiplies neighbour weights by the rating, ``boolean`` ignores the rating.
        exclude: ``seeds`` excludes only the seed items, ``rated`` excludes every item the user rated.
    """

    max_seeds: int = 30
    top_n: int = 100
    scoring: str = "weighted"
    exclude: str = "seeds"

    def __post_init__(self) -> None:
        require_count("max_seeds", self.max_seeds, 1)
        require_count("top_n", self.top_n, 1)
        require_choice("scoring", self.scoring, SCORING_MODES)
        require_choice("exclude", self.exclude, EXCLUSION_MODES)
