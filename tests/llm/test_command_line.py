"""Tests for running jobs from the command line."""

from tallyward.llm.__main__ import main
from tallyward.llm.queries import BYTE_TOKENIZER
from tallyward.llm.token_store import read_token_store
from tests.llm.support import (
    collect_sorted,
    documents,
    unpack_token_ids,
    reference_token_ids,
    table,
)


def test_pack_and_store_tokens_write_same_token_ids(spark, tmp_path):
    texts = ["one two three", "four"]
    documents(spark, texts).write.parquet(f"{tmp_path}/in")
    for job in ("pack", "store-tokens"):
        main(
            [job, f"--input={tmp_path}/in", f"--output={tmp_path}/{job}", "--end-id=7"]
        )

    first_ids, second_ids = (
        [*reference_token_ids(BYTE_TOKENIZER, text), 7] for text in texts
    )
    [sequence] = spark.read.parquet(f"{tmp_path}/pack").collect()
    assert (unpack_token_ids(sequence.ids), sequence.offsets) == (
        first_ids + second_ids,
        [0, len(first_ids)],
    )
    stored_rows = collect_sorted(read_token_store(spark, f"{tmp_path}/store-tokens"))
    assert [unpack_token_ids(row["ids"]) for row in stored_rows] == [
        first_ids,
        second_ids,
    ]


def test_judge_urls_applies_allow_and_block_rules(spark, tmp_path):
    urls = ["http://a.test/", "http://www.a.test/ads/1"]
    table(spark, "page_id long, url string", enumerate(urls)).write.parquet(
        f"{tmp_path}/in"
    )
    rules = ["--allow=test", "--block=a.test/ads/"]
    main(["judge-urls", f"--input={tmp_path}/in", f"--output={tmp_path}/out", *rules])
    verdicts = spark.read.parquet(f"{tmp_path}/out").select("rule", "verdict")
    assert dict(verdicts.collect()) == {"test/": "allow", "a.test/ads/": "block"}


def test_search_vectors_reads_queries_from_separate_table(spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.5, 0.5])]
    table(spark, schema, rows).write.parquet(f"{tmp_path}/in")
    table(spark, schema, [(9, [0.0, 1.0])]).write.parquet(f"{tmp_path}/queries")
    options = [f"--queries={tmp_path}/queries", "--top=2", "--scale=2"]
    main(
        [
            "search-vectors",
            f"--input={tmp_path}/in",
            f"--output={tmp_path}/out",
            *options,
        ]
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/out").collect()) == [
        (9, 1, 2, 4),
        (9, 2, 3, 2),
    ]
