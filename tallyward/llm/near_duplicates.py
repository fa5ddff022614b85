"""Near-duplicate document detection using MinHash with LSH banding.

1. Deduplicate identical shingle sets, keeping the smallest id as the representative.
2. Split signatures into bands, and put signatures that match on a band in the same bucket.
3. Compare full signatures within each bucket. Connected documents form a candidate group.
4. Verify candidates by comparing their full shingle sets within each group.
5. Turn the edges from steps 3 and 4 into connected components with large-star/small-star.

All texts are read once to compute signatures, and only candidates are shingled a second time.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyward.llm.batches import with_text_columns
from tallyward.llm.components import find_component_roots
from tallyward.llm.expressions import temp_column_name
from tallyward.llm.minhash import MinHash
from tallyward.llm.set_links import BLOCK_ITEMS, find_spanning_edges
from tallyward.operators.joins import join_group_aggregates
from tallyward.workspace import materialize

# Maximum number of ids to broadcast when filtering documents. Above it, documents are shuffled.
MAX_BROADCAST_IDS = 1_000_000


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` per document.

    ``component_id`` is the smallest key reachable through similar pairs, and that document is kept.
    A text without words matches nothing. The ``n_rows`` rows that share a key count as one
    document; if their texts differ, the smallest digest is used. Rows with a null key are ignored.
    """
    texts = (
        docs.select(col(key).cast("long"), col(text))
        .toDF("id", "text")
        .dropna(subset="id")
    )
    schema = "size long, digest binary, signature array<int>"
    sketches = materialize(
        with_text_columns(texts, "text", schema, minhash.sketch).drop("text")
    )
    doc_digests = materialize(
        sketches.groupBy("id").agg(
            F.min("digest").alias("digest"), count("*").alias("n_rows")
        )
    )
    representatives = doc_digests.groupBy("digest").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    unique_sketches = materialize(
        sketches.dropDuplicates(["digest"]).drop("id").join(representatives, "digest")
    )

    candidates = materialize(
        _find_candidates(unique_sketches.filter(col("size") > 0), minhash, block_items)
    )
    sets = materialize(_build_shingle_sets(texts, candidates, minhash))
    edges = find_spanning_edges(
        candidates.drop("digest"), sets, minhash.similarity, block_items
    )
    roots = find_component_roots(edges).toDF("id", "root")

    root = when(col("size") > 0, coalesce("root", "id")).alias("root")
    labels = materialize(
        unique_sketches.join(roots, "id", "left").select(
            "digest", "size", "copies", root
        )
    )
    component_id = coalesce("root", "id")
    return join_group_aggregates(
        doc_digests, labels, ["digest"], size="copies", spread_by=["id"]
    ).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (col("id") == component_id).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unmodified row per near-duplicate group, plus all rows with a null key."""
    components = find_near_duplicates(docs, minhash, key=key, text=text)
    duplicates = materialize(components.filter(~col("kept") | (col("n_rows") > 1)))
    unique_docs = _filter_by_ids(docs, key, duplicates.select("doc_id"), "anti")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    representative = min_by(struct("*"), xxhash64(text)).alias("row")
    repeated_docs = _filter_by_ids(docs, key, repeated_ids, "semi")
    return unique_docs.union(
        repeated_docs.groupBy(key).agg(representative).select("row.*")
    )


def _filter_by_ids(df: DataFrame, key: str, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join against ``ids``, counting them first to decide whether to broadcast."""
    id_col = temp_column_name("picked")
    lookup = ids.toDF(id_col)
    if lookup.count() <= MAX_BROADCAST_IDS:
        lookup = broadcast(lookup)
    return df.join(lookup, col(key).cast("long") == col(id_col), how)


def _find_candidates(
    sketches: DataFrame, minhash: MinHash, block_items: int
) -> DataFrame:
    """Return ``id``, ``group``, ``size`` and ``digest`` for sketches with similar signatures."""
    band_rows = minhash.band_rows
    band_hashes = [
        xxhash64(lit(band), F.slice("signature", band * band_rows + 1, band_rows))
        for band in range(minhash.bands)
    ]
    entries = sketches.select("id", explode(array(*band_hashes)).alias("bucket"))
    # Identify each bucket by a hash of its members, so identical buckets are compared only once.
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("n"), bit_xor(xxhash64("id")).alias("group")
    )
    shared_buckets = materialize(buckets.filter(col("n") > 1))
    members = join_group_aggregates(
        entries, shared_buckets, ["bucket"], size="n", spread_by=["id"]
    )
    members = materialize(members.select("group", "id").dropna().distinct())

    # As sets of (position, min hash), signatures that match in a of n positions have Jaccard
    # similarity a / (2n - a).
    items = transform(
        "signature", lambda min_hash, position: position.cast("long") * 2**32 + min_hash
    )
    signatures = _filter_by_ids(sketches, "id", members.select("id"), "semi")
    edges = find_spanning_edges(
        members.withColumn("size", lit(minhash.hashes)),
        signatures.select("id", items.alias("items")),
        Fraction(minhash.least_agreement, 2 * minhash.hashes - minhash.least_agreement),
        block_items,
    )
    endpoints = explode(array("node", "root")).alias("id")
    roots_by_id = find_component_roots(edges).select(endpoints, "root").groupBy("id")
    return roots_by_id.agg(F.min("root").alias("group")).join(
        sketches.drop("signature", "copies"), "id"
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each candidate's ``id`` and its shingle set as ``items``."""
    candidate_texts = _filter_by_ids(texts, "id", candidates.select("id"), "semi")
    sets = with_text_columns(
        candidate_texts, "text", "items array<long>, digest binary", minhash.full_sets
    )
    candidate_sets = sets.join(candidates, ["id", "digest"], "semi").dropDuplicates(
        ["id", "digest"]
    )
    return candidate_sets.select("id", "items")
