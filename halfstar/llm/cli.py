"""Apply one corpus operator to Parquet tables. Cluster settings come from spark-submit."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.catalog import get_module_queries
from halfstar.commands import add_command, add_queries, run_command
from halfstar.llm import queries
from halfstar.llm.leaks.decontamination import drop_contaminated
from halfstar.llm.leaks.items import split_items
from halfstar.llm.near_duplicates.classes import drop_near_duplicates
from halfstar.llm.near_duplicates.sketches import SimilarityConfig
from halfstar.llm.repeats.removal import remove_repeated_substrings
from halfstar.llm.shards.files import verify_shards, write_shards
from halfstar.llm.tokens.codec import encode
from halfstar.llm.tokens.vocabulary import Vocabulary

_DOCS_HELP = "Parquet table of doc_id, text and any further columns"
_QUERY_OPTIONS = {
    "vocabulary": {
        "help": "BPE file of the tokenizers library; a relative path starts at $TOKENIZER_DIR"
    },
    "limit": {"type": int, "help": "mark documents of more tokens than this"},
    "n_shards": {"type": int, "help": "number of shards"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and print or save its result. Exit with status 1 on a failed check or an invalid path."""
    parser = argparse.ArgumentParser(prog="halfstar.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    dedup_parser = _add_transform_command(
        subparsers,
        "dedup",
        _dedup,
        "keep one document of each class of exact and near copies",
    )
    dedup_parser.add_argument(
        "--threshold",
        type=float,
        help="similarity from which two texts are near copies",
    )

    repeats_parser = _add_transform_command(
        subparsers,
        "cut-repeats",
        _remove_repeats,
        "cut out later copies of long repeated strings",
    )
    repeats_parser.add_argument(
        "--min-bytes",
        type=int,
        help="length of the shortest string that counts as a repeat",
    )

    decontaminate_parser = _add_transform_command(
        subparsers,
        "decontaminate",
        _decontaminate,
        "drop the documents that hold test items",
    )
    decontaminate_parser.add_argument(
        "benchmark_path",
        help="Parquet table of (item_id, question, answer) or (item_id, text)",
    )

    encode_parser = _add_transform_command(
        subparsers, "encode", _encode, "turn each document into its token ids"
    )
    encode_parser.add_argument("vocabulary", **_QUERY_OPTIONS["vocabulary"])

    shard_parser = add_command(
        subparsers,
        "shard",
        _shard,
        "write the documents as shards of nearly equal bytes",
    )
    shard_parser.add_argument("docs_path", help=_DOCS_HELP)
    shard_parser.add_argument(
        "path", help="new folder for the shards and their manifest"
    )
    shard_parser.add_argument("--n-shards", required=True, **_QUERY_OPTIONS["n_shards"])
    shard_parser.add_argument(
        "--group",
        help="column whose equal values stay in one shard, instead of the text",
    )

    verify_parser = add_command(
        subparsers,
        "verify-shards",
        verify_shards,
        "compare written shards with their manifest",
    )
    verify_parser.add_argument("path", help="folder that holds the shards")

    add_queries(subparsers, get_module_queries(queries), _QUERY_OPTIONS)
    run_command(parser, argv)


def _add_transform_command(
    subparsers, name: str, job: Callable[..., DataFrame], summary: str
) -> argparse.ArgumentParser:
    parser = add_command(subparsers, name, job, summary)
    parser.add_argument("docs_path", help=_DOCS_HELP)
    parser.add_argument(
        "--save",
        required=True,
        metavar="PATH",
        help="new Parquet folder for the result",
    )
    return parser


def _dedup(spark: SparkSession, docs_path: str, **options) -> DataFrame:
    return drop_near_duplicates(
        spark.read.parquet(docs_path), SimilarityConfig(**options)
    )


def _remove_repeats(spark: SparkSession, docs_path: str, **options) -> DataFrame:
    return remove_repeated_substrings(spark.read.parquet(docs_path), **options)


def _decontaminate(
    spark: SparkSession, docs_path: str, benchmark_path: str
) -> DataFrame:
    items = spark.read.parquet(benchmark_path)
    return drop_contaminated(
        spark.read.parquet(docs_path),
        items if "answer" in items.columns else split_items(items),
    )


def _encode(spark: SparkSession, docs_path: str, vocabulary: str) -> DataFrame:
    return encode(spark.read.parquet(docs_path), Vocabulary.load(vocabulary))


def _shard(spark: SparkSession, docs_path: str, **options) -> DataFrame:
    return write_shards(spark.read.parquet(docs_path), **options)
