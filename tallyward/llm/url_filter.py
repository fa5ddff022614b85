"""Filter URLs by the likelihood ratio of two character n-gram models, using only the DataFrame API.

One Markov model is trained on accepted URLs and one on rejected URLs. Each interpolates contexts of
all lengths up to its order with Witten-Bell smoothing, so rarely observed contexts get less weight.
A URL's score is its per-character log-likelihood under the rejected model minus that under the
accepted model. A holdout set calibrates scores into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    md5,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    struct,
    to_json,
    try_divide,
    unhex,
    var_pop,
    when,
)

from tallyward.llm.expressions import ascii_lower, temp_column_name, uniform_draw
from tallyward.llm.url_rules import (
    ALLOW,
    BLOCK,
    UrlRule,
    match_longest_rule,
    url_host,
    url_path,
)
from tallyward.operators.joins import join_group_aggregates, join_lookup
from tallyward.workspace import materialize

MARKOV_ORDER = 4
HOLDOUT_FRACTION = 0.2

# Model alphabet. Digits are normalized to 0 and unlisted characters to ``_OTHER``.
_ALPHABET = ascii_lowercase + "0./:?#&=%_+~@-"
_OTHER, _START, _END = "*", "<", ">"
_CLASSES = ("accepted", "rejected")


@dataclass(frozen=True)
class UrlModel:
    """Per-class n-gram counts and the linear calibration from score to log odds."""

    counts: DataFrame
    order: int
    slope: float = 1.0
    intercept: float = 0.0


def fit_url_model(
    examples: DataFrame,
    *,
    order: int = MARKOV_ORDER,
    held_out_share: float = HOLDOUT_FRACTION,
) -> UrlModel:
    """Fit a model on ``url`` and ``rejected``, dropping duplicate and unlabelled rows.

    Contexts have up to ``order`` characters. Calibration assumes each class's holdout scores are
    normally distributed with a shared variance. If the holdout set is too small, the raw score is
    used as the log odds.
    """
    labelled = examples.filter(col("rejected").isNotNull()).select(
        coalesce("url", lit("")).alias("url"), "rejected"
    )
    labelled = materialize(labelled.distinct())
    is_held_out = uniform_draw(0, col("url")) < held_out_share
    model = UrlModel(
        materialize(_count_ngrams(labelled.filter(~is_held_out), order)), order
    )

    class_stats = (
        _with_scores(labelled.filter(is_held_out), model)
        .groupBy("rejected")
        .agg(
            count("*").alias("n"),
            avg("score").alias("mean"),
            var_pop("score").alias("var"),
        )
        .collect()
    )
    if len(class_stats) < 2 or not any(row.var for row in class_stats):
        return model
    accepted, rejected = sorted(class_stats)
    pooled_variance = (accepted.n * accepted.var + rejected.n * rejected.var) / (
        accepted.n + rejected.n
    )
    slope = max(0.0, rejected.mean - accepted.mean) / pooled_variance
    intercept = (
        math.log(rejected.n / accepted.n) - slope * (accepted.mean + rejected.mean) / 2
    )
    return replace(model, slope=slope, intercept=intercept)


def score_urls(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``score`` and ``block_probability`` to distinct rows with a ``url`` column.

    If either class has no training examples, every URL scores 0.
    """
    log_odds = model.slope * col("score") + model.intercept
    return _with_scores(urls, model).withColumn(
        "block_probability", 1 / (1 + exp(-log_odds))
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``.

    The longest matching rule takes precedence. An unmatched URL is blocked if its probability under
    ``model`` exceeds ``block_threshold``. By default the model is trained on the rule-matched URLs,
    which generalizes the rules to similar URLs. Null URLs are treated as empty strings. Each
    distinct URL is scored once, without truncation, and ``key`` salts the join for skewed URLs.
    """
    url_col = col("url")
    packed_pages = pages.select(
        struct("*").alias("row"),
        col(key).alias("key"),
        coalesce(col(url).cast("string"), lit("")).alias("url"),
    )
    urls = materialize(
        packed_pages.groupBy("url")
        .agg(count("*").alias("n_pages"))
        .withColumns({"host": url_host(url_col), "path": url_path(url_col)})
        .withColumn("ruling", match_longest_rule(col("host"), col("path"), rules))
    )
    examples = urls.withColumn("rejected", col("ruling.verdict") == BLOCK)
    scores = score_urls(urls.select("url"), model or fit_url_model(examples))

    model_verdict = when(col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    output_cols = ["host", "path", "rule", "block_probability", "verdict"]
    result_col = temp_column_name("result")
    classified_urls = materialize(
        urls.join(scores, "url")
        .withColumn("rule", col("ruling.rule"))
        .withColumn("verdict", coalesce("ruling.verdict", model_verdict))
        .select("url", "n_pages", struct(*output_cols).alias(result_col))
    )
    return (
        join_group_aggregates(
            packed_pages, classified_urls, ["url"], size="n_pages", spread_by=["key"]
        )
        .select("row.*", result_col)
        .withColumns({name: col(result_col)[name] for name in output_cols})
        .drop(result_col)
    )


def _explode_ngrams(order: int) -> Column:
    """Explode the normalized, padded ``url`` into character n-grams of length ``order + 1``."""
    digits_normalized = regexp_replace(
        ascii_lower(coalesce("url", lit(""))), "[1-9]", "0"
    )
    normalized = regexp_replace(digits_normalized, f"[^{_ALPHABET}]", _OTHER)
    padded = concat(lit(_START * order), normalized, lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?=(.{{{order + 1}}}))"))).alias(
        "gram"
    )


def _explode_suffixes(order: int) -> Column:
    """Explode ``gram`` into its suffixes, one per context length from 0 to ``order``."""
    return explode(array(*(right("gram", lit(size)) for size in range(1, order + 2))))


def _ngram_context(ngram_col: str) -> Column:
    return left(ngram_col, length(ngram_col) - 1).alias("context")


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams per class, then derive lower-order counts from them."""
    highest_order = (
        labelled.select(_explode_ngrams(order), "rejected")
        .groupBy("gram")
        .agg(
            count_if(~col("rejected")).alias("accepted"),
            count_if("rejected").alias("rejected"),
        )
    )
    suffixes = highest_order.select(_explode_suffixes(order).alias("gram"), *_CLASSES)
    return suffixes.groupBy("gram").agg(
        *(F.sum(label).alias(label) for label in _CLASSES)
    )


def _with_scores(urls: DataFrame, model: UrlModel) -> DataFrame:
    if not all(model.counts.agg(*map(F.sum, _CLASSES)).first()):
        return urls.withColumn("score", lit(0.0))
    # Use a row hash as the join key to avoid copying a long URL onto each of its n-grams.
    keyed_urls = urls.withColumn("digest", unhex(md5(to_json(struct("*")))))
    ngrams = keyed_urls.select("digest", _explode_ngrams(model.order))
    ratios = materialize(
        _compute_log_likelihood_ratios(ngrams.select("gram").distinct(), model)
    )
    scored_ngrams = join_lookup(ngrams, ratios, ["gram"], "inner", spread_by=["digest"])
    scores = scored_ngrams.groupBy("digest").agg(avg("log_ratio").alias("score"))
    return keyed_urls.join(scores, "digest").drop("digest")


def _compute_log_likelihood_ratios(ngrams: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the rejected-to-accepted log-likelihood ratio of each n-gram's last character."""
    contexts = model.counts.groupBy(_ngram_context("gram")).agg(
        *(F.sum(label).alias(f"{label}_total") for label in _CLASSES),
        *(count_if(col(label) > 0).alias(f"{label}_kinds") for label in _CLASSES),
    )
    suffixes = ngrams.withColumn("suffix", _explode_suffixes(model.order)).select(
        "*", _ngram_context("suffix")
    )
    counts = model.counts.withColumnRenamed("gram", "suffix")
    suffixes = join_lookup(suffixes, counts, ["suffix"], "left", spread_by=["gram"])
    suffixes = join_lookup(
        suffixes, contexts, ["context"], "left", spread_by=["gram"]
    ).fillna(0)
    suffix_stats = struct(
        length("context").alias("size"), *_CLASSES, *contexts.columns[1:]
    )
    ngram_stats = suffixes.groupBy("gram").agg(
        sort_array(collect_list(suffix_stats)).alias("ladder")
    )

    def estimate_probability(label: str) -> Column:
        def interpolate(lower_order_prob: Column, stats: Column) -> Column:
            total = stats[f"{label}_total"]
            n_distinct = stats[f"{label}_kinds"]
            return coalesce(
                try_divide(
                    stats[label] + n_distinct * lower_order_prob, total + n_distinct
                ),
                lower_order_prob,
            )

        return aggregate("ladder", lit(1 / len(_ALPHABET + _OTHER + _END)), interpolate)

    ratio = estimate_probability("rejected") / estimate_probability("accepted")
    return ngram_stats.select("gram", log(ratio).alias("log_ratio"))
