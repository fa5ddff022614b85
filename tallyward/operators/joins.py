"""Equi-joins for null keys, hot keys and lookup tables of unknown size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

HOT_KEY_THRESHOLD_ROWS = 1_000
MAX_HOT_GROUPS = 1_000
BROADCAST_THRESHOLD_BYTES = 16 * 2**20
SALT_BUCKETS = 32


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """An inner, left, semi or anti join in which null is a key value like any other."""
    renamed = {key: f"_right_{key}" for key in keys}
    same_key = [col(key).eqNullSafe(col(other)) for key, other in renamed.items()]
    return left.join(right.withColumnsRenamed(renamed), same_key, how).drop(
        *renamed.values()
    )


def join_group_aggregates(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    *,
    size: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join each row to the aggregates of its group without gathering a hot group anywhere.

    ``groups`` has one row per key, null included, and its column ``size`` says how many of
    ``rows`` have that key. The largest groups, at most ``MAX_HOT_GROUPS`` of them, are broadcast.
    Their rows are served before the shuffle and pass through it scattered by ``spread_by``, which
    should tell a group's rows apart. All other groups take the ordinary shuffle join; none of them
    can hold more than ``HOT_GROUP_ROWS`` rows or a ``1 / MAX_HOT_GROUPS`` share of the table.
    """
    values = [name for name in groups.columns if name not in keys]
    hot = (
        groups.filter(col(size) > HOT_KEY_THRESHOLD_ROWS)
        .orderBy(desc(size), *keys)
        .limit(MAX_HOT_GROUPS)
        .withColumnsRenamed({name: f"_hot_{name}" for name in values})
    )
    is_hot = col(f"_hot_{size}").isNotNull()
    route = when(is_hot, xxhash64(*spread_by)).otherwise(xxhash64(*keys))
    routed = join_null_safe(rows, broadcast(hot), keys, "left").withColumn(
        "_route", route
    )
    # Reading ``size`` on this side too keeps both aggregations alike, so they share one shuffle.
    others = groups.filter(col(size) > 0).withColumn("_route", xxhash64(*keys))
    return join_null_safe(routed, others, ["_route", *keys], "left").select(
        *rows.columns, *(coalesce(f"_hot_{name}", name).alias(name) for name in values)
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Inner- or left-join a large table to one that is expected, but not known, to be small.

    The lookup table is measured first and broadcast if it fits ``broadcast_bytes``. Otherwise the
    join is salted by ``spread_by``, because its few popular keys would each fill one task.
    """
    if _estimate_size_bytes(lookup) <= broadcast_bytes:
        return rows.join(broadcast(lookup), list(keys), how)
    salted = rows.withColumn("_salt", pmod(F.hash(*spread_by), lit(SALT_BUCKETS)))
    copies = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")


def semi_join_keys(
    rows: DataFrame,
    wanted: DataFrame,
    *,
    spread_by: Sequence[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """The ``rows`` that equal a row of ``wanted`` in its columns, null being a value.

    The wanted keys are measured first and broadcast if they fit ``broadcast_bytes``, which spares
    ``rows`` a shuffle. Otherwise they are looked up per group, so that hot keys stay scattered by
    ``spread_by``. Keys that include those columns cannot be hot and are simply joined.
    """
    keys, wanted = wanted.columns, wanted.distinct()
    if _estimate_size_bytes(wanted) <= broadcast_bytes:
        return join_null_safe(rows, broadcast(wanted), keys, "semi")
    if set(spread_by) <= set(keys):
        return join_null_safe(rows, wanted, keys, "semi")
    sizes = rows.groupBy(*keys).agg(count("*").alias("_size"))
    groups = join_null_safe(
        sizes, wanted.withColumn("_wanted", lit(True)), keys, "left"
    )
    marked = join_group_aggregates(
        rows, groups, keys, size="_size", spread_by=spread_by
    )
    return marked.filter("_wanted").drop("_size", "_wanted")


def narrow_down(
    rows: DataFrame,
    wanted: DataFrame,
    *,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Like :func:`keep_matching` where that needs no shuffle, and otherwise all ``rows``.

    This suits a caller that groups by the same keys anyway, and can drop unwanted groups there.
    """
    wanted = wanted.distinct()
    if _estimate_size_bytes(wanted) > broadcast_bytes:
        return rows
    return join_null_safe(rows, broadcast(wanted), wanted.columns, "semi")


def _estimate_size_bytes(table: DataFrame) -> int:
    return table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def full_outer_join_all(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Set tables with one row per key side by side, keeping every key found in any of them."""
    return reduce(lambda merged, table: merged.join(table, list(keys), "full"), tables)


def union_sources(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Stack tables by column name; the new column ``label`` says where each row came from."""
    labelled = [
        table.select(lit(name).alias(label), "*") for name, table in tables.items()
    ]
    return reduce(
        lambda above, table: above.unionByName(table, allowMissingColumns=True),
        labelled,
    )
