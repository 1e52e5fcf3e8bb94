"""The command line of the corpus operators: Parquet in, Parquet or token files out."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmpanel.llm.benchmark_index import benchmark_coverage
from firmpanel.llm.chat import format_conversations
from firmpanel.llm.decontamination import drop_contaminated
from firmpanel.llm.hard_negatives import Mining, mine_hard_negatives
from firmpanel.llm.language import fit_language_model, identify_languages
from firmpanel.llm.licenses import scan_licenses
from firmpanel.llm.mixing import Recipe, mix_sources
from firmpanel.llm.near_duplicates import Similarity, drop_near_duplicates
from firmpanel.llm.quality import evaluate_quality
from firmpanel.llm.quality_classifier import Training, fit_quality_model, score_quality
from firmpanel.llm.secret_scan import scan_secrets
from firmpanel.llm.spelling import (
    Variants,
    find_spelling_variants,
    extract_word_occurrences,
)
from firmpanel.llm.substrings import remove_repeated_passages
from firmpanel.llm.token_files import write_token_files
from firmpanel.session import build_session
from firmpanel.sources.sinks import write_new_table

Settings = TypeVar("Settings")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one operator on a table, and store what it returns in a new folder."""
    args = _build_parser().parse_args(arguments)
    result = args.run(build_session().read.parquet(args.input), args)
    if result is not None:
        write_new_table(result, args.output)


def _languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's language, as learned from a table of text and lang."""
    return identify_languages(
        docs, fit_language_model(docs.sparkSession.read.parquet(args.labelled))
    )


def _quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Judge each document by the standard quality rules."""
    return evaluate_quality(docs)


def _classify(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's quality score, as learned from a table of doc_id and quality."""
    labels = docs.sparkSession.read.parquet(args.labels)
    return score_quality(
        docs, fit_quality_model(docs, labels, Training(args.max_examples))
    )


def _spelling(docs: DataFrame, args: Namespace) -> DataFrame:
    """List the words of the documents, each with the more usual spelling that it stands for."""
    return find_spelling_variants(
        extract_word_occurrences(docs), _settings_from_args(Variants, args)
    )


def _negatives(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Mine training triples from vec_id, embedding and label; --anchors is an SQL condition."""
    return mine_hard_negatives(
        embeddings, F.expr(args.anchors), _settings_from_args(Mining, args)
    )


def _licenses(docs: DataFrame, args: Namespace) -> DataFrame:
    """List the licences that each document names or carries."""
    return scan_licenses(docs)


def _secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    """List where each document has keys, passwords or other random strings."""
    return scan_secrets(docs, args.ranks)


def _dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each class of exact and near copies."""
    return drop_near_duplicates(docs, Similarity(args.threshold))


def _passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Cut out every passage that occurs more than once."""
    return remove_repeated_passages(docs, args.words)


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that overlap a table of item_id and text."""
    return drop_contaminated(docs, docs.sparkSession.read.parquet(args.benchmark))


def _coverage(benchmark: DataFrame, args: Namespace) -> DataFrame:
    """Tell for each item of a benchmark how decontamination can find it."""
    return benchmark_coverage(benchmark)


def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Repeat and thin out documents to meet a table of source and weight."""
    return mix_sources(
        docs,
        docs.sparkSession.read.parquet(args.weights),
        _settings_from_args(Recipe, args),
    )


def _chat(turns: DataFrame, args: Namespace) -> DataFrame:
    """Turn rows of conv_id, turn, role and text into training texts with a loss mask."""
    return format_conversations(turns)


def _tokenize(docs: DataFrame, args: Namespace) -> None:
    """Store the documents as token files."""
    write_token_files(docs, args.output, args.tokenizer, args.end_id)


def _settings_from_args(kind: type[Settings], args: Namespace) -> Settings:
    return kind(**{name: getattr(args, name) for name in vars(kind())})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="firmpanel.llm", description="Training corpora on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, **options: type | int | float) -> None:
        """An option is given by its default, or by its type if it is required."""
        subparser = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        subparser.add_argument("input")
        subparser.add_argument("output")
        for name, option in options.items():
            flag = f"--{name.replace('_', '-')}"
            if isinstance(option, type):
                subparser.add_argument(flag, type=option, required=True)
            else:
                subparser.add_argument(
                    flag, type=type(option), default=option, help=f"[{option}]"
                )

    command(_languages, labelled=str)
    command(_quality)
    command(_classify, labels=str, max_examples=Training.max_examples)
    command(_spelling, **vars(Variants()))
    command(_negatives, anchors=str, **vars(Mining()))
    command(_licenses)
    command(_secrets, ranks=str)
    command(_dedup, threshold=Similarity.threshold)
    command(_passages, words=35)
    command(_decontaminate, benchmark=str)
    command(_coverage)
    command(_mix, weights=str, **vars(Recipe()))
    command(_chat)
    command(_tokenize, tokenizer=str, end_id=int)
    return parser
