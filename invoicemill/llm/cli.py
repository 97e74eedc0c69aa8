"""Command-line interface for the text operators. Commands read Parquet and write a new table."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from invoicemill.llm.class_model import ClassModel
from invoicemill.llm.merkle import changed_documents, fingerprint_documents
from invoicemill.llm.neighbours import ForestIndex
from invoicemill.llm.pieces import PieceModel, decode_documents, encode_documents
from invoicemill.llm.quality import QualityClassifier
from invoicemill.llm.repeats import remove_repeats
from invoicemill.llm.simhash import drop_near_duplicates
from invoicemill.llm.toxicity import ToxicityClassifier
from invoicemill.session import build_session, scratch_scope
from invoicemill.sources.files import require_no_overlap


def _drop_toxic(
    documents: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    return ToxicityClassifier.fit(documents, labels).drop_toxic(documents, threshold)


def _score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    return QualityClassifier.fit(documents, labels).score(documents)


def _score_perplexity(
    documents: DataFrame, training: DataFrame, classes: int = 32
) -> DataFrame:
    return ClassModel.fit(training, classes).score(documents)


def _encode(documents: DataFrame, model_file: str) -> DataFrame:
    return encode_documents(documents, PieceModel.load(model_file))


def _decode(encoded: DataFrame, model_file: str) -> DataFrame:
    return decode_documents(encoded, PieceModel.load(model_file))


def _neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    return ForestIndex.build(embeddings, neighbours=k).search(queries, k)


COMMANDS = {
    "drop-toxic": (
        _drop_toxic,
        "Drop toxic texts, learning from labels in which 1 is toxic.",
    ),
    "drop-near-duplicates": (
        drop_near_duplicates,
        "Keep one text of each group of near copies.",
    ),
    "remove-repeats": (remove_repeats, "Cut out passages that a smaller id has too."),
    "score-quality": (
        _score_quality,
        "Score texts, learning from labels in which 1 is good.",
    ),
    "score-perplexity": (
        _score_perplexity,
        "Score texts by a model of the training texts.",
    ),
    "fingerprint": (fingerprint_documents, "Record the Merkle tree of every text."),
    "find-edits": (
        changed_documents,
        "Locate the edits between two tables of fingerprints.",
    ),
    "encode": (_encode, "Add the token ids of every text under a SentencePiece model."),
    "decode": (_decode, "Add the text that the token ids stand for."),
    "neighbours": (_neighbours, "Find the nearest embeddings of every query."),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per operator.

    Each takes its operator's parameters, with paths in place of DataFrames, followed by `output`.
    """
    parser = argparse.ArgumentParser(
        "invoicemill.llm", description="Text for training, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (operator, summary) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in inspect.signature(operator).parameters.values():
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, type=parameter.annotation, default=parameter.default
                )
        subparser.add_argument(
            "output", help="a Parquet folder that does not exist yet"
        )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command in the given Spark session and clean up its scratch tables."""
    operator, _ = COMMANDS[args.command]
    operator_args = []
    for parameter in inspect.signature(operator).parameters.values():
        value = getattr(args, parameter.name)
        if parameter.annotation is DataFrame:
            require_no_overlap(spark, value, args.output)
            value = spark.read.parquet(value)
        operator_args.append(value)
    with scratch_scope(spark):
        operator(*operator_args).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    with build_session(f"invoicemill {args.command}") as spark:
        execute(spark, args)
