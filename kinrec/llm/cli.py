"""Run a corpus operator on Parquet files and write the result to a new directory."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from kinrec.llm.alignment import align_tokens, link_counts
from kinrec.llm.chat import ChatParams, format_chats
from kinrec.llm.collocations import PhraseParams, collocations
from kinrec.llm.decontamination import LeakParams, find_leaks
from kinrec.llm.exact_dedup import exact_duplicates
from kinrec.llm.jaccard import near_duplicate_groups
from kinrec.llm.language import LanguageModel
from kinrec.llm.line_dedup import LineParams, remove_common_lines
from kinrec.llm.native_bpe import TokenCounter
from kinrec.llm.packing import PackingParams, pack_sequences
from kinrec.llm.partenum import JaccardParams
from kinrec.llm.substring_dedup import remove_repeated_passages
from kinrec.llm.suffix_dedup import remove_repeated_bytes
from kinrec.llm.token_counts import count_tokens
from kinrec.llm.token_store import TokenStore
from kinrec.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per operator. Each ``run`` handler takes the input DataFrame and parsed args."""
    parser = argparse.ArgumentParser(prog="python -m kinrec.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, handler, **defaults
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("--input", required=True, help="Parquet files")
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        for option, default in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            arg_type = str if default is None else type(default)
            subparser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
        subparser.set_defaults(run=handler)
        return subparser

    def run_language_detection(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
        labelled_docs = docs.sparkSession.read.parquet(args.labelled or args.input)
        return LanguageModel.fit(labelled_docs, args.sample_per_language).predict(docs)

    def run_leak_detection(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
        params = LeakParams(args.shingle_words, args.min_similarity, args.radius)
        return find_leaks(docs, docs.sparkSession.read.parquet(args.benchmark), params)

    def run_packing(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
        params = PackingParams(
            args.capacity, args.end_id, args.pad_id, args.classes, args.max_waste
        )
        return pack_sequences(docs, params, args.tokenizer)

    def run_chat_formatting(turns: DataFrame, args: argparse.Namespace) -> DataFrame:
        params = ChatParams(args.budget, args.history, args.section_budgets)
        return format_chats(
            turns, params, args.tokens_column or TokenCounter(args.tokenizer)
        )

    def run_line_dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
        return remove_common_lines(
            docs,
            LineParams(args.min_chars, args.min_documents, args.keep, not args.once),
        )

    def run_alignment(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
        return align_tokens(docs, args.tokenizer_a, args.tokenizer_b)

    def run_collocations(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
        return collocations(
            docs,
            PhraseParams(
                args.max_words, args.min_count, args.absorb_percent, args.top_k
            ),
        )

    add_command(
        "languages",
        "Name the language of each document.",
        run_language_detection,
        labelled=None,
        sample_per_language=1_000,
    )
    add_command(
        "exact-copies",
        "Group the documents with equal texts.",
        lambda docs, args: exact_duplicates(docs, args.keep, args.ignore_case),
        keep="smallest",
    ).add_argument("--ignore-case", action="store_true", help="lower-case A to Z first")
    add_command(
        "near-duplicates",
        "Group the documents that share most of their shingles.",
        lambda docs, args: near_duplicate_groups(
            docs, JaccardParams(args.shingle_words, args.percent)
        ),
        **vars(JaccardParams()),
    )
    add_command(
        "cut-passages",
        "Remove the runs of words that an earlier document has.",
        lambda docs, args: remove_repeated_passages(docs, args.min_words),
        min_words=50,
    )
    add_command(
        "cut-bytes",
        "Remove the strings of bytes that an earlier document has.",
        lambda docs, args: remove_repeated_bytes(
            docs, args.min_bytes, args.batches
        ).drop("kept"),
        min_bytes=50,
        batches=4,
    )
    add_command(
        "cut-lines",
        "Remove the lines that many texts have.",
        run_line_dedup,
        min_chars=40,
        min_documents=5,
        keep="smallest",
    ).add_argument(
        "--once",
        action="store_true",
        help="keep such a line only once, even within its document",
    )
    add_command(
        "phrases",
        "List each language's strongest collocations.",
        run_collocations,
        **vars(PhraseParams()),
    )
    add_command(
        "align-tokens",
        "Align two tokenizers on each document.",
        run_alignment,
        tokenizer_a=None,
        tokenizer_b=None,
    )
    add_command(
        "count-links",
        "Count the linked id pairs in the output of align-tokens.",
        lambda alignments, _: link_counts(alignments),
    )
    add_command(
        "leaks",
        "Find benchmark items in documents.",
        run_leak_detection,
        **vars(LeakParams()),
    ).add_argument(
        "--benchmark", required=True, help="Parquet files of item_id and text"
    )
    add_command(
        "count-tokens",
        "Count the tokens of each document.",
        lambda docs, args: count_tokens(docs, args.tokenizer),
        tokenizer=None,
    )
    add_command(
        "store-tokens",
        "Write token ids as binary shards with an index.",
        lambda docs, args: TokenStore.write(
            docs, args.output, args.end_id, args.tokenizer
        ),
        tokenizer=None,
    ).add_argument(
        "--end-id", type=int, required=True, help="the id that follows every document"
    )
    add_command(
        "pack",
        "Pack documents into training sequences.",
        run_packing,
        tokenizer=None,
        **vars(PackingParams()),
    )
    add_command(
        "format-chats",
        "Format conversations as windows with loss masks.",
        run_chat_formatting,
        tokenizer=None,
        tokens_column=None,
        **vars(ChatParams()),
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    result = args.run(
        build_session(f"kinrec {args.command}").read.parquet(args.input), args
    )
    if isinstance(result, DataFrame):
        result.write.parquet(args.output)
