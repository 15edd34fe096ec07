"""Deduplicate long passages using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram with the smallest hash in every ``min_words``
window as an *anchor*, so documents that share a window share an anchor. Each occurrence of an anchor is joined only to
the earliest one, avoiding an all-pairs join, and the match is extended word by word in both directions.

The earliest document with an anchor may lack a window that two later ones share. The few unmatched windows around
shared anchors therefore seed a second pass, in which the earliest occurrence contains the whole window.
Documents are split into overlapping *segments* to bound the amount of text shuffled for each match.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from kinrec.llm.arrays import bounds_of, expand, run_bounds, sliding_min
from kinrec.llm.corpus import SPANS, attach, merge_spans, settle, select_texts
from kinrec.llm.tasks import Batches, list_column, map_batches, text_slices
from kinrec.llm.words import Words, hash_ngrams
from kinrec.operators.skew import salted_join, task_count
from kinrec.params import require_count

SEGMENT_WORDS = 512
# Anchor length as a fraction of the window. Longer anchors match less often by chance, but more of them are needed.
ANCHOR_FRACTION = 0.4
SEGMENTS_PER_BATCH = 256
SEGMENT = ["doc_id", "first"]
SOURCE = ["source_id", "source_first"]
MATCH_TYPE = pa.struct(
    {
        "source_id": pa.int64(),
        "shift": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
EXTENDED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "first": pa.int32(),
        "words": pa.binary(),
        "seeds": pa.list_(pa.struct({"key": pa.binary(), "at": pa.int32()})),
        "matches": pa.list_(MATCH_TYPE),
    }
)


def find_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Find word spans that also occur in a document with a smaller id.

    Returns ``(doc_id, start, end, source_id, source_start)``. Positions are word offsets, and every span is at least
    ``min_words`` long. A span extends as far as the two documents match, or until a span from another source takes
    over. Together, the spans cover every such duplicate window in a document.
    """
    require_count("min_words", min_words, 1)
    schema = (
        "doc_id long, first int, words binary, seeds array<struct<key: long, at: int>>"
    )
    segments = settle(
        map_batches(select_texts(docs), partial(_winnow, min_words), schema)
    )
    anchor_pass = _seed_and_extend(segments, min_words, segments)
    window_pass = _seed_and_extend(anchor_pass, min_words)

    matches = anchor_pass.union(window_pass).select("doc_id", inline("matches"))
    merged = merge_spans(matches, ["doc_id", "source_id", "shift"]).select(
        "*", inline("spans")
    )
    source_start = (col("start") + col("shift")).alias("source_start")
    return settle(
        merged.select("doc_id", "start", "end", "source_id", source_start),
        anchor_pass,
        window_pass,
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every window of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Returns ``(doc_id, n_words, spans, text)`` for every document: the removed word spans, and the text without those
    spans or their trailing whitespace. Words are compared exactly, ignoring the ASCII whitespace between them.
    Repeats within a document are kept, and null text has no words. See ``kinrec.llm`` for other edge cases.
    """
    texts = select_texts(docs)
    with_spans = attach(
        texts, merge_spans(find_repeats(texts, min_words), ["doc_id"]), how="left"
    )
    with_spans = with_spans.withColumn("spans", coalesce("spans", array().cast(SPANS)))
    return map_batches(
        with_spans,
        _remove_word_spans,
        f"doc_id long, n_words long, spans {SPANS}, text string",
    )


def _anchor_words(min_words: int) -> int:
    return max(1, int(min_words * ANCHOR_FRACTION))


def _winnow(min_words: int, batches: Batches) -> Batches:
    """Split documents into segments with their anchors. A segment contains every window around each of its anchors."""
    margin = min_words - _anchor_words(min_words)
    for doc_ids, texts in text_slices(batches):
        words = Words(texts)
        hashes = hash_ngrams(words.hashes(), _anchor_words(min_words))
        window_mins = sliding_min(
            hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64), margin + 1
        )
        doc_idx, window_starts = expand(
            np.maximum(np.diff(words.bounds) - min_words + 1, 0)
        )
        if not len(window_starts):
            continue
        min_positions = (
            window_mins[words.bounds[doc_idx] + window_starts] & 0xFFFFFFFF
        ).astype(np.int64)
        distinct_idx = run_bounds(min_positions)[:-1]
        anchors = min_positions[distinct_idx]
        doc_idx = doc_idx[distinct_idx]

        doc_starts = words.bounds[doc_idx]
        block_starts = anchors - (anchors - doc_starts) % SEGMENT_WORDS
        segment_starts = np.maximum(block_starts - margin, doc_starts)
        segment_ends = np.minimum(
            block_starts + SEGMENT_WORDS + min_words - 1, words.bounds[doc_idx + 1]
        )
        bounds = run_bounds(doc_idx, segment_starts)
        first_idx, last_idx = bounds[:-1], bounds[1:] - 1

        joined_text = pc.binary_join(
            list_column(words.values, [0, len(words.values)]), b" "
        )[0].as_py()
        byte_offsets = bounds_of(pc.binary_length(words.values).to_numpy() + 1)
        spans = zip(
            byte_offsets[segment_starts[first_idx]].tolist(),
            byte_offsets[segment_ends[last_idx]].tolist(),
        )
        seeds = {
            "key": hashes[anchors].view(np.int64),
            "at": (anchors - segment_starts).astype(np.int32),
        }
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_idx[first_idx]],
                "first": (segment_starts - doc_starts)[first_idx].astype(np.int32),
                "words": [joined_text[start : end - 1] for start, end in spans],
                "seeds": list_column(seeds, bounds),
            }
        )


def _seed_and_extend(
    segments: DataFrame, min_words: int, *to_release: DataFrame
) -> DataFrame:
    """Extend each seed shared by multiple documents against its earliest occurrence.

    Returns the segments containing those seeds, with their ``matches`` and with unmatched windows as the new seeds.
    Joins are salted to handle skew from hot seeds and from segments that are the source of many others.
    """
    seeds = segments.select(*SEGMENT, inline("seeds"))
    location = struct(*SEGMENT, "at")
    groups = seeds.groupBy("key").agg(
        F.min(location).alias("source"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("n"),
    )
    hits = salted_join(
        seeds, groups.where("last_id > source.doc_id"), "key", "n"
    ).where(location != col("source"))
    link_keys = [
        *SEGMENT,
        col("source.doc_id").alias("source_id"),
        col("source.first").alias("source_first"),
    ]
    offset_pairs = sort_array(
        collect_list(struct("at", col("source.at").alias("source_at")))
    )
    links = hits.groupBy(*link_keys).agg(offset_pairs.alias("pairs"))
    links = settle(links.select(*SEGMENT, *SOURCE, "pairs.at", "pairs.source_at"))

    ref_counts = links.select(*SEGMENT, lit(0).alias("readers")).union(
        links.select(*SOURCE, lit(1))
    )
    ref_counts = ref_counts.groupBy(*SEGMENT).agg(F.sum("readers").alias("readers"))
    texts = settle(
        attach(segments.select(*SEGMENT, "words"), ref_counts, SEGMENT), *to_release
    )

    candidates = salted_join(
        links,
        texts.where("readers > 0").toDF(*SOURCE, "words", "readers"),
        SOURCE,
        "readers",
    )
    sources = sort_array(
        collect_list(struct(*SOURCE, "words", "at", "source_at"))
    ).alias("sources")
    candidates = (
        candidates.repartition(task_count(texts), *SEGMENT)
        .groupBy(*SEGMENT)
        .agg(sources)
    )

    def extend(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), SEGMENTS_PER_BATCH):
                rows = batch.slice(start, SEGMENTS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [_extend_segment(row, min_words) for row in rows], EXTENDED_SCHEMA
                )

    extended = map_batches(
        candidates.join(texts.drop("readers"), SEGMENT),
        extend,
        from_arrow_schema(EXTENDED_SCHEMA),
    )
    return settle(extended, links, texts)


def _extend_segment(segment: dict, min_words: int) -> dict:
    """Extend a segment's seeds, earliest source first, and collect the unmatched windows around them as new seeds."""
    words = segment["words"].split()
    segment_start = segment["first"]
    margin = min_words - _anchor_words(min_words)
    seeded, covered = np.zeros((2, len(words) - min_words + 1), bool)
    matches = []
    for source in segment["sources"]:
        source_words = source["words"].split()
        end_by_shift = {}
        for pos, source_pos in zip(source["at"], source["source_at"]):
            seed_windows = slice(max(pos - margin, 0), pos + 1)
            shift = source_pos - pos
            seeded[seed_windows] = True
            if (
                source["source_id"] == segment["doc_id"]
                or pos < end_by_shift.get(shift, 0)
                or covered[seed_windows].all()
            ):
                continue
            start, end = _extend_match(words, source_words, pos, shift)
            end_by_shift[shift] = end
            if end - start >= min_words:
                covered[start : end - min_words + 1] = True
                document_shift = source["source_first"] + shift - segment_start
                matches.append(
                    (
                        source["source_id"],
                        document_shift,
                        segment_start + start,
                        segment_start + end,
                    )
                )
    unmatched_starts = np.flatnonzero(seeded & ~covered).tolist()
    seeds = [
        (xxh3_128_digest(b" ".join(words[pos : pos + min_words])), pos)
        for pos in unmatched_starts
    ]
    return segment | {
        "words": segment["words"] if seeds else None,
        "seeds": seeds,
        "matches": matches,
    }


def _extend_match(
    words: list[bytes], source_words: list[bytes], pos: int, shift: int
) -> tuple[int, int]:
    """Return the longest span around ``pos`` in which ``words[i] == source_words[i + shift]``."""
    start, end = pos, pos
    min_start = max(0, -shift)
    max_end = min(len(words), len(source_words) - shift)
    while start > min_start and words[start - 1] == source_words[start - 1 + shift]:
        start -= 1
    while end < max_end and words[end] == source_words[end + shift]:
        end += 1
    return start, end


def _remove_word_spans(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), SEGMENTS_PER_BATCH):
            rows = batch.slice(start, SEGMENTS_PER_BATCH)
            counts = []
            deduped_texts = []
            for text, spans in zip(
                rows["text"].cast(pa.binary()).to_pylist(), rows["spans"].to_pylist()
            ):
                data = np.frombuffer(b" " + text, np.uint8)
                is_whitespace = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
                is_word_start = is_whitespace[:-1] > is_whitespace[1:]
                counts.append(np.count_nonzero(is_word_start))
                if spans:
                    byte_offsets = np.append(np.flatnonzero(is_word_start), len(text))
                    bounds = [
                        0,
                        *(
                            byte_offsets[span[field]]
                            for span in spans
                            for field in ("start", "end")
                        ),
                        len(text),
                    ]
                    text = b"".join(
                        text[a:b] for a, b in zip(bounds[::2], bounds[1::2])
                    )
                deduped_texts.append(text)
            texts = pa.array(deduped_texts, pa.string())
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_words": counts,
                    "spans": rows["spans"],
                    "text": texts,
                }
            )
