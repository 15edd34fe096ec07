"""Job input validation: quarantine invalid rows and check that stored state matches the settings."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from kinrec.operators.ratings import RATING_COLUMNS, invalid_ratings, valid_ratings
from kinrec.sources import text
from kinrec.sources.scratch import materialize
from kinrec.sources.store import Draft, Snapshot

QUARANTINE = "quarantine"


class InvalidInputError(ValueError):
    """Raised when a job encounters an invalid row in strict mode."""


def validate_ratings(
    draft: Draft, raw_ratings: DataFrame, strict: bool = False
) -> DataFrame:
    """Return the valid ratings and quarantine the rest. If ``strict``, any invalid row fails the run."""
    raw_ratings = raw_ratings.select(*RATING_COLUMNS)
    _quarantine(draft, invalid_ratings(raw_ratings), strict)
    return valid_ratings(raw_ratings)


def parse_and_validate_lines(
    draft: Draft, lines: DataFrame, strict: bool = False
) -> DataFrame:
    """Parse text lines into ratings and quarantine malformed lines. If ``strict``, any such line fails the run."""
    parsed = materialize(text.parse_lines(lines))
    _quarantine(draft, text.malformed_lines(parsed), strict)
    return text.parsed_ratings(parsed)


def _quarantine(draft: Draft, rejected: DataFrame, strict: bool) -> None:
    rejected = draft.replace(QUARANTINE, rejected)
    if strict and (example := rejected.first()):
        (folder,) = draft.folders(QUARANTINE)
        raise InvalidInputError(
            f"invalid input such as {example.asDict()}; all of it is in {folder}"
        )


def build_settings_metadata(*params: object, **extra: object) -> dict:
    """Merge parameter dataclasses and extra values into one dictionary for the store's metadata."""
    return {
        name: value for param_set in params for name, value in asdict(param_set).items()
    } | extra


def require_matching_settings(snapshot: Snapshot, settings: dict) -> None:
    """Raise ``ValueError`` if the stored state was built with different settings."""
    stored = snapshot.notes.get("settings", settings)
    mismatched_keys = sorted(
        key
        for key in stored.keys() | settings.keys()
        if stored.get(key) != settings.get(key)
    )
    if mismatched_keys:
        details = ", ".join(f"{key}={stored.get(key)!r}" for key in mismatched_keys)
        raise ValueError(
            f"the stored state was made with {details}; use those settings or another output folder"
        )
