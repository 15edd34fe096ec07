"""Queries that run the corpus operators on a directory of tables, returning hashes instead of text and token ids.

Where a query can be expressed in SQL, the equivalent DuckDB SQL is defined next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    flatten,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    when,
)

from kinrec.llm.alignment import align_tokens, with_groups, with_link_support
from kinrec.llm.chat import format_chats, parse_turns, unescape
from kinrec.llm.collocations import PhraseParams, collocations
from kinrec.llm.corpus import read_table, settle
from kinrec.llm.decontamination import find_leaks
from kinrec.llm.exact_dedup import exact_duplicates
from kinrec.llm.jaccard import near_duplicate_groups
from kinrec.llm.language import LanguageModel
from kinrec.llm.line_dedup import LineParams, remove_common_lines
from kinrec.llm.packing import PackingParams, pack_sequences, unpack_pieces
from kinrec.llm.substring_dedup import remove_repeated_passages
from kinrec.llm.suffix_dedup import remove_repeated_bytes
from kinrec.llm.token_counts import count_tokens
from kinrec.llm.token_store import TokenStore
from kinrec.sources.scratch import scratch_path

CONTEXT_TOKENS = 1024

LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table."""
    return read_table(spark, data_dir, "documents")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that also occur in an earlier document."""
    return remove_repeated_bytes(documents(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read each one back by id."""
    docs = documents(spark, data_dir)
    path = scratch_path(spark)
    TokenStore.write(docs, path, end_id=2)
    fetched = TokenStore.open(path, spark).read(docs)
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return count_tokens(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    return exact_duplicates(
        documents(spark, data_dir), keep="largest", ignore_case=True
    )


EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {LOWERED_SQL} AS lowered FROM documents)
WINDOW equal AS (PARTITION BY lowered)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages that also occur in an earlier document."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    single_spaced = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(documents(spark, data_dir), min_words=50).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        sha2(single_spaced, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {WORD_PATTERN_SQL}) AS words FROM documents),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT doc_id, unnest(range(place, place + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and best match."""
    best_match = get("matches", 0)
    return find_leaks(
        documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        coalesce(best_match["similarity"], lit(0.0)).alias("similarity"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    pieces = unpack_pieces(
        pack_sequences(
            documents(spark, data_dir), PackingParams(CONTEXT_TOKENS, end_id=0)
        )
    )
    ids_crc32 = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", ids_crc32, "doc_tokens", "sequence_id", "offset"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the quarter marked ``held_out`` from training."""
    docs = documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Hash each conversation's turns and loss target text, both reconstructed from the formatted windows alone.

    The hashes cannot be computed per window, so unlike formatting, this requires each conversation to fit in one row.
    """
    windows = format_chats(turns)
    new_turns = F.filter(
        parse_turns(col("text")), lambda turn, index: index >= col("n_repeated")
    )
    lines = transform(
        new_turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    targets = transform(
        "loss_spans",
        lambda span: unescape(
            substring("text", span["start"] + 1, span["end"] - span["start"])
        ),
    )
    parsed_window = struct("window", lines.alias("lines"), targets.alias("targets"))
    conversations = windows.groupBy("conv_id").agg(
        sort_array(collect_list(parsed_window)).alias("windows"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    all_lines = flatten("windows.lines")
    loss_text = array_join(flatten("windows.targets"), "")
    return conversations.select(
        "conv_id",
        size(all_lines).cast("long").alias("n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        size("windows").cast("long").alias("n_windows"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at a Jaccard threshold of 80% on five-word shingles."""
    return near_duplicate_groups(documents(spark, data_dir))


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({LOWERED_SQL}, {WORD_PATTERN_SQL}) AS words FROM documents),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS id_a, b.doc_id AS id_b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT id_a, id_b FROM common JOIN sizes a ON a.doc_id = id_a JOIN sizes b ON b.doc_id = id_b
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, id_b FROM reached JOIN links ON id_a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating long lines found in five or more documents, keeping the last."""
    deduped = remove_common_lines(
        documents(spark, data_dir),
        LineParams(min_chars=40, min_documents=5, keep="largest"),
    )
    return settle(
        deduped.select(
            "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
        )
    )


COMMON_LINES_SQL = rf"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS text FROM texts),
keyed AS (SELECT *, regexp_replace({LOWERED_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER equal >= 5 AND doc_id < max(doc_id) OVER equal AS goes
    FROM keyed WINDOW equal AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report how frequent its alignment links are."""
    alignments = align_tokens(documents(spark, data_dir))
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    columns = [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        digest,
        "n_overlaps",
    ]
    return settle(
        with_groups(with_link_support(alignments)).select(*columns), alignments
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 phrases per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``n`` is the word total.
    """
    params = PhraseParams(max_words=5, min_count=100, absorb_percent=100, top_k=2000)
    top_phrases = collocations(documents(spark, data_dir), params).withColumn(
        "rank", col("rank").cast("long")
    )
    return top_phrases.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "total": "n"}
    )


TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex({LOWERED_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
suffixes AS (SELECT lang, unnest([words[place:place + 4] FOR place IN range(1, len(words) + 1)]) AS words FROM split),
totals AS (SELECT lang, count(*) AS n FROM suffixes GROUP BY lang),
prefixes AS (SELECT lang, unnest([words[:size] FOR size IN range(1, len(words) + 1)]) AS words FROM suffixes),
frequent AS (SELECT lang, words, count(*) AS f FROM prefixes GROUP BY ALL HAVING f >= 100),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM frequent),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * c.f * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored s
WHERE NOT EXISTS (
    FROM scored longer WHERE longer.lang = s.lang AND longer.a = s.a AND longer.phrase != s.phrase
    AND contains(' ' || longer.phrase || ' ', ' ' || s.phrase || ' ')
)
QUALIFY rank <= 2000
"""
