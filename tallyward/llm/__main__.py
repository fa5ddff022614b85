"""``python -m tallyward.llm JOB --input TABLE --output FOLDER``: run an operator on Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyward.llm.html_text import extract_main_text
from tallyward.llm.language import identify_languages
from tallyward.llm.near_duplicates import drop_near_duplicates
from tallyward.llm.packing import (
    PackingConfig,
    tokenize_and_split,
    assemble_sequences,
    pack_pieces,
)
from tallyward.llm.quality import evaluate_quality, plan_cascade
from tallyward.llm.queries import (
    BYTE_TOKENIZER,
    END_ID,
    train_language_model,
    mix_documents,
)
from tallyward.llm.token_counts import count_tokens
from tallyward.llm.token_store import write_token_store
from tallyward.llm.tokenizing import resolve_tokenizer_path
from tallyward.llm.url_filter import classify_urls
from tallyward.llm.url_rules import ALLOW, BLOCK, UrlRule
from tallyward.llm.vector_search import quantize, top_inner_products
from tallyward.session import cluster_session


def _tokenizer(options: argparse.Namespace) -> str:
    return options.tokenizer or resolve_tokenizer_path(BYTE_TOKENIZER)


def _build_sequences(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    capacity = options.sequence_tokens
    pieces_df = tokenize_and_split(
        docs, _tokenizer(options), end_id=options.end_id, capacity=capacity
    )
    return assemble_sequences(pack_pieces(pieces_df, PackingConfig(capacity)))


def _classify_page_urls(pages: DataFrame, options: argparse.Namespace) -> DataFrame:
    patterns_by_action = {ALLOW: options.allow, BLOCK: options.block}
    rules = [
        UrlRule.parse(action, pattern)
        for action, patterns in patterns_by_action.items()
        for pattern in patterns
    ]
    return classify_urls(pages.select("page_id", "url"), rules)


def _find_neighbours(data: DataFrame, options: argparse.Namespace) -> DataFrame:
    queries_df = (
        data.sparkSession.read.parquet(options.queries) if options.queries else data
    )
    columns = "vec_id", quantize(col("embedding"), options.scale).alias("vector")
    return top_inner_products(
        queries_df.select(*columns), data.select(*columns), options.top
    )


_TABLE_JOBS = {
    "judge-urls": _classify_page_urls,
    "extract-text": lambda pages, _: extract_main_text(pages).drop("html"),
    "identify-languages": lambda docs, _: identify_languages(
        docs, train_language_model(docs)
    ),
    "judge-quality": lambda docs, _: evaluate_quality(docs, plan_cascade(docs)),
    "drop-near-duplicates": lambda docs, _: drop_near_duplicates(docs),
    "mix": lambda docs, _: mix_documents(docs).filter("selected").select("row.*"),
    "count-tokens": lambda docs, options: count_tokens(docs, _tokenizer(options)),
    "pack": _build_sequences,
    "search-vectors": _find_neighbours,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. The output directory must not already exist."""
    parser = argparse.ArgumentParser(prog="tallyward.llm", description=__doc__)
    parser.add_argument("job", choices=[*_TABLE_JOBS, "store-tokens"])
    parser.add_argument(
        "--input", required=True, help="Parquet documents, pages or embeddings"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument("--tokenizer", help=f"tokenizer file; else {BYTE_TOKENIZER}")
    parser.add_argument(
        "--end-id", type=int, default=END_ID, help="id that ends a document"
    )
    parser.add_argument("--sequence-tokens", type=int, default=PackingConfig.capacity)
    for action in (ALLOW, BLOCK):
        parser.add_argument(
            f"--{action}",
            action="append",
            default=[],
            metavar="HOST[/PATH]",
            help="a URL rule",
        )
    parser.add_argument(
        "--queries", help="Parquet embeddings to search for; else the input"
    )
    parser.add_argument("--top", type=int, default=5, help="results for each query")
    parser.add_argument(
        "--scale", type=int, default=256, help="integer steps per unit of a vector"
    )
    options = parser.parse_args(argv)
    input_df = (SparkSession.getActiveSession() or cluster_session()).read.parquet(
        options.input
    )
    if options.job in _TABLE_JOBS:
        _TABLE_JOBS[options.job](input_df, options).write.parquet(options.output)
    else:
        write_token_store(
            input_df, options.output, _tokenizer(options), end_id=options.end_id
        )


if __name__ == "__main__":
    main()
