"""Neighbourhood collaborative filtering on Spark."""

from kinrec.operators.neighbors import (
    item_neighbors,
    collect_neighbor_lists,
    user_neighbors,
)
from kinrec.operators.ratings import as_ratings, valid_ratings
from kinrec.operators.recommend import ItemRecommender, UserRecommender, recommend
from kinrec.params import ITEMS, USERS, ModelParams, RecommendParams
from kinrec.sources.store import Store
from kinrec.sources.text import (
    read_neighbors,
    read_ratings_text,
    write_neighbors,
    write_recommendations,
)

__all__ = [
    "ITEMS",
    "USERS",
    "ItemRecommender",
    "ModelParams",
    "RecommendParams",
    "Store",
    "UserRecommender",
    "as_ratings",
    "read_neighbors",
    "read_ratings_text",
    "recommend",
    "valid_ratings",
    "write_recommendations",
]
