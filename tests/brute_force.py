"""Brute-force reference implementations in plain Python, used to compute expected test results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

from kinrec.params import ITEMS, ModelParams, RecommendParams


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def is_finite_score(score) -> bool:
    return score is not None and math.isfinite(score)


def eligible(ratings, params=ModelParams()):
    pref_counts = Counter(user for user, _, score in ratings if score > 0)
    return [
        row
        for row in ratings
        if max(params.min_user_prefs, 1) <= pref_counts[row[0]] <= params.max_user_prefs
    ]


def kept(ratings, params=ModelParams()):
    item_counts = Counter(item for _, item, _ in ratings)
    return [
        row
        for row in eligible(ratings, params)
        if item_counts[row[1]] >= params.min_item_ratings
    ]


def similar_pairs(ratings, axis, threshold):
    """Compute ``(id_a, id_b, sq_a, sq_b, n_shared, dot, similarity)`` rows by comparing all pairs of vectors."""
    entries_by_id = group_by_key(
        (i, (u, s)) if axis is ITEMS else (u, (i, s)) for u, i, s in ratings
    )
    vectors = {key: group_by_key(entries) for key, entries in entries_by_id.items()}
    sq_norms = {
        key: sum(score**2 for _, score in entries)
        for key, entries in entries_by_id.items()
    }
    pairs = []
    for a, b in combinations(sorted(key for key in vectors if sq_norms[key]), 2):
        shared = vectors[a].keys() & vectors[b].keys()
        dot = sum(
            sum({x * y for x in vectors[a][key] for y in vectors[b][key]})
            for key in shared
        )
        similarity = dot / math.sqrt(sq_norms[a] * sq_norms[b])
        if shared and (
            round(similarity, 9) > threshold
            or round(similarity, 9) == threshold
            and not axis.strict
        ):
            pairs.append((a, b, sq_norms[a], sq_norms[b], len(shared), dot, similarity))
    return pairs


def model(ratings, axis, params=ModelParams()):
    return rank_pairs(
        similar_pairs(kept(ratings, params), axis, params.min_similarity), params.top_k
    )


def rank_pairs(pairs, top_k):
    neighbors = group_by_key(
        edge for a, b, *_, sim in pairs for edge in ((a, (b, sim)), (b, (a, sim)))
    )
    result = []
    for source_id, edges in neighbors.items():
        top_edges = sorted(edges, key=lambda edge: (-round(edge[1], 9), edge[0]))[
            :top_k
        ]
        max_sim = max(sim for _, sim in top_edges)
        for rank, (neighbor_id, sim) in enumerate(top_edges, 1):
            result.append(
                (source_id, neighbor_id, rank, sim, sim / max_sim if max_sim else None)
            )
    return result


def recommendations(
    ratings, model_params=ModelParams(), params=RecommendParams(), item_model=None
):
    neighbors = group_by_key(
        (row[0], (row[1], row[4]))
        for row in item_model or model(ratings, ITEMS, model_params)
    )
    result = []
    for user, user_ratings in group_by_key(
        (u, (i, s)) for u, i, s in eligible(ratings, model_params)
    ).items():
        ranked_items = [
            item
            for item, score in sorted(user_ratings, key=lambda r: (-r[1], r[0]))
            if score > 0
        ]
        excluded = (
            ranked_items[: params.max_seeds]
            if params.exclude == "seeds"
            else dict(user_ratings)
        )
        excess_items = ranked_items[params.max_seeds :]
        seeds = {
            (i, s if params.scoring == "weighted" else 1)
            for i, s in user_ratings
            if i not in excess_items
        }
        contributions = group_by_key(
            (neighbor, weight * factor)
            for item, factor in seeds
            for neighbor, weight in neighbors[item]
        )
        scores = sorted(
            (-round(sum(values), 9), item)
            for item, values in contributions.items()
            if item not in excluded
        )
        result += [
            (user, item, rank, -neg_score)
            for rank, (neg_score, item) in enumerate(scores[: params.top_n], 1)
        ]
    return result


def counts_as_change(event) -> bool:
    _, user, item, change_type, score, event_ts, _ = event
    return None not in (user, item, event_ts) and (
        change_type == "unrate" or change_type == "rate" and is_finite_score(score)
    )


def replay_events(ratings, events):
    """Replay events in event-time order and return ``(user_id, item_id, score, last_event_id)`` rows."""
    state = group_by_key(((user, item), (score, None)) for user, item, score in ratings)
    for event_id, user, item, change_type, score, *_ in sorted(
        filter(counts_as_change, events), key=lambda e: (e[5], e[0])
    ):
        state[user, item] = [(score, event_id)] if change_type == "rate" else []
    return [(*key, *entry) for key, entries in state.items() for entry in entries]


def ratings_after_events(ratings, events):
    return [row[:3] for row in replay_events(ratings, events)]


def timed_visits(visits):
    valid_visits = {
        visit
        for visit in visits
        if None not in (visit.user_id, visit.item_id, visit.visit_ts)
    }
    return sorted(
        valid_visits, key=lambda visit: (visit.user_id, visit.visit_ts, visit.visit_id)
    )


def sessions(visits):
    """Group visits into sessions, each a list of visits in event-time order."""
    result = []
    for visit in timed_visits(visits):
        last = result[-1][-1] if result else None
        if (
            not last
            or last.user_id != visit.user_id
            or visit.visit_ts - last.visit_ts > timedelta(minutes=30)
        ):
            result.append([])
        result[-1].append(visit)
    return result
