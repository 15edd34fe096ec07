"""Plain Python reference implementations of the corpus operators. Texts are passed as ``{doc_id: text}``."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations, groupby

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kinrec.llm.alignment import SENTENCEPIECE_MODEL_FILE
from kinrec.llm.tokenizer import default_tokenizer


@cache
def library(path: str | None = None) -> Tokenizer:
    return Tokenizer.from_file(path or default_tokenizer())


def token_ids(text, path: str | None = None) -> list[int]:
    return library(path).encode(text or "", add_special_tokens=False).ids


def split_words(text) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def lower_ascii(text) -> str:
    return (text or "").encode().lower().decode()


def repeated_spans(sequences: dict, width: int) -> dict[int, list[tuple[int, int]]]:
    """Return each sequence's maximal spans covered by windows seen in earlier sequences, in input order."""
    seen, result = set(), {}
    for doc_id, sequence in sequences.items():
        windows = [
            sequence[start : start + width]
            for start in range(len(sequence) - width + 1)
        ]
        covered = [False] * len(sequence)
        for start, window in enumerate(windows):
            if window in seen:
                covered[start : start + width] = [True] * width
        seen.update(windows)
        runs = (
            list(run)
            for is_covered, run in groupby(range(len(sequence)), covered.__getitem__)
            if is_covered
        )
        result[doc_id] = [(run[0], run[-1] + 1) for run in runs]
    return result


def remove_spans(sequence, spans):
    bounds = [0, *(offset for span in spans for offset in span), len(sequence)]
    return type(sequence)(
        element
        for start, end in zip(bounds[::2], bounds[1::2])
        for element in sequence[start:end]
    )


def shingles(text, width: int = 5) -> frozenset:
    words = split_words(lower_ascii(text))
    return frozenset(
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard_pairs(
    sets: dict, threshold_percent: int = 80
) -> dict[tuple[int, int], float]:
    similarities = {}
    for a, b in combinations(sorted(sets), 2):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a]) + len(sets[b]) - intersection_size
        if union_size and 100 * intersection_size >= threshold_percent * union_size:
            similarities[a, b] = intersection_size / union_size
    return similarities


def connected_components(ids, edges) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in ids}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def shingle_cosine(item: list[bytes], span: list[bytes], width: int) -> float:
    """Return the cosine similarity of two shingle multisets, weighting each shingle by its byte length."""
    return [0, *_prefix_cosines(item, span, width)][-1]


def max_span_cosine(item: list[bytes], words: list[bytes], width: int) -> float:
    """Return the maximum ``shingle_cosine`` between ``item`` and any contiguous span of ``words``."""
    return max(
        (
            cosine
            for i in range(len(words))
            for cosine in _prefix_cosines(item, words[i:], width)
        ),
        default=0,
    )


def _prefix_cosines(item: list[bytes], words: list[bytes], width: int):
    item_shingles, text_shingles = (
        zip(*(seq[i:] for i in range(min(width, len(item))))) for seq in (item, words)
    )
    item_shingles, counts, dot, norm_sq = Counter(item_shingles), Counter(), 0, 0
    item_norm_sq = sum(
        (count * len(b"".join(shingle))) ** 2
        for shingle, count in item_shingles.items()
    )
    for shingle in text_shingles:
        weight_sq = len(b"".join(shingle)) ** 2
        counts[shingle] += 1
        dot = dot + weight_sq * item_shingles[shingle]
        norm_sq = norm_sq + weight_sq * (
            counts[shingle] ** 2 - (counts[shingle] - 1) ** 2
        )
        yield dot / math.sqrt(item_norm_sq * norm_sq)


def line_keep_masks(texts: dict, params) -> dict[int, list[bool]]:
    """Return a boolean mask per document marking the lines retained after deduplication."""
    keys = {
        n: [line.strip(" \t\v\f\r") for line in lower_ascii(text).split("\n")]
        for n, text in texts.items()
    }
    postings = defaultdict(dict)
    for doc_id, doc_keys in keys.items():
        for pos, key in enumerate(doc_keys):
            postings[key].setdefault(doc_id, pos)
    keep_ids = {
        key: (min if params.keep == "smallest" else max)(doc_ids)
        for key, doc_ids in postings.items()
    }

    def should_keep(doc_id, pos, key):
        is_canonical = doc_id == keep_ids[key] and (
            params.keep_repeats or pos == postings[key][doc_id]
        )
        return (
            is_canonical
            or len(key) < params.min_chars
            or len(postings[key]) < params.min_documents
        )

    return {
        doc_id: [should_keep(doc_id, pos, key) for pos, key in enumerate(doc_keys)]
        for doc_id, doc_keys in keys.items()
    }


@cache
def plain_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_level = Tokenizer.from_file(default_tokenizer())
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(
        model_file=default_tokenizer(SENTENCEPIECE_MODEL_FILE)
    )


def token_ranges(text) -> tuple[list, list]:
    """Return ``(id, start, end)`` byte ranges for both tokenizers, or empty lists if the text does not round-trip."""
    byte_level, model = plain_tokenizers()
    encoding = byte_level.encode(f" {text}", add_special_tokens=False)
    ids = model.encode(text or "")
    pieces = [model.id_to_piece(n).replace("▁", " ") for n in ids]
    decoded = [
        bytes([int(piece[1:-1], 16)]) if model.is_byte(n) else piece.encode()
        for n, piece in zip(ids, pieces)
    ]
    if not text or b"".join(decoded) != f" {text}".encode():
        return [], []
    tokenizations = (encoding.ids, encoding.tokens), (ids, decoded)
    return tuple(
        [
            (n, end - len(token), end)
            for n, token, end in zip(encoded_ids, tokens, accumulate(map(len, tokens)))
        ]
        for encoded_ids, tokens in tokenizations
    )


def alignments(texts: dict) -> dict[int, dict]:
    """Return the alignment statistics and serialized token groups for each document."""
    result, links = {}, {}
    for doc_id, text in texts.items():
        ids_a, ids_b = (
            {end: token_id for token_id, _, end in tokens}
            for tokens in token_ranges(text)
        )
        boundaries = sorted(ids_a.keys() & ids_b.keys())
        groups = (
            "|".join(
                ",".join(str(ids[n]) for n in range(start + 1, end + 1) if n in ids)
                for ids in (ids_a, ids_b)
            )
            for start, end in zip([0, *boundaries], boundaries)
        )
        links[doc_id] = [(ids_a[end], ids_b[end]) for end in boundaries]
        result[doc_id] = {
            "n_a": len(ids_a),
            "n_b": len(ids_b),
            "n_groups": len(boundaries),
            "groups": ";".join(groups),
        }
    counts = Counter(link for doc_links in links.values() for link in doc_links)
    max_counts = {id_b: count for (_, id_b), count in reversed(counts.most_common())}
    for doc_id, doc_links in links.items():
        n_best = sum(counts[link] == max_counts[link[1]] for link in doc_links)
        result[doc_id] |= {
            "n_links": len(doc_links),
            "n_best": n_best,
            "count_sum": sum(map(counts.get, doc_links)),
        }
    return result


def phrase_counts(rows, max_words: int) -> Counter:
    """Count n-grams in ``(lang, text)`` rows, keyed by ``(lang, words)``. The empty n-gram holds the word count."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, words[start:end]) for end in ends
                )
    return counts


def collocations(rows, params) -> list[tuple]:
    """Return the top collocations as ``(lang, rank, phrase, count, left count, right count, total, score)``."""
    counts = phrase_counts(rows, params.max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= params.min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start, end in combinations(range(len(words) + 1), 2)
        if end - start < len(words)
        and 100 * count >= params.absorb_percent * counts[lang, words[start:end]]
    }
    by_lang = defaultdict(list)
    for lang, words in candidates.keys() - subsumed:
        count, total = counts[lang, words], counts[lang, ()]
        split_counts = [
            (counts[lang, words[:i]], counts[lang, words[i:]])
            for i in range(1, len(words))
        ]
        score, best_split = min(
            (1000 * count * total // (left * right), i)
            for i, (left, right) in enumerate(split_counts)
        )
        by_lang[lang].append(
            (" ".join(words), count, *split_counts[best_split], total, score)
        )
    ranked = {
        lang: sorted(phrases, key=lambda row: (-row[5], -row[1], row[0].encode()))
        for lang, phrases in by_lang.items()
    }
    return [
        (lang, rank, *row)
        for lang, phrases in ranked.items()
        for rank, row in enumerate(phrases[: params.top_k], 1)
    ]
