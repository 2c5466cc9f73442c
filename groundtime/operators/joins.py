"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil, prod
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline_outer,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from groundtime.runtime.scratch import materialize

# Below this many matches per row, a join's input size approximates its output size well enough for
# adaptive query execution (AQE) to handle skew.
_HIGH_FAN_OUT_THRESHOLD = 16


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return reduce(and_, map(isnotnull, columns))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join on an input that grows with the data, so neither side is broadcast via the driver.

    Spark estimates table size from compressed files and assumes one element per array, so it can mistake
    gigabytes of narratives for a few megabytes.
    """
    return df.hint("merge")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_nulls_by: Sequence[str] = (),
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key.

    AQE only splits a skewed partition when both sides come directly from a shuffle, which is not true of a
    table just aggregated on the join key. Also joining on a hash of the key forces a new shuffle on that
    side. Spark still decides whether the table is small enough to broadcast instead.

    Null keys never match unless ``nulls_match`` is set. ``spread_nulls_by`` lists columns used to salt
    rows with null keys, so they do not all land in one partition.
    """
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if mismatched := [key for key in keys if df_types[key] != lookup_types[key]]:
        raise TypeError(
            f"Keys of different types would hash differently: {', '.join(mismatched)}."
        )
    if nulls_match:
        key_struct = struct(*keys)
        lookup_df = lookup_df.withColumn("_key", key_struct).drop(*keys)
        return lookup_join(
            df.withColumn("_key", key_struct), lookup_df, ["_key"], how
        ).drop("_key")
    key_hash = xxhash64(*keys)
    lookup_df = lookup_df.withColumn("_hash", key_hash)
    if spread_nulls_by:
        key_hash = when(all_not_null(keys), key_hash).otherwise(
            xxhash64(*spread_nulls_by)
        )
    return (
        df.withColumn("_hash", key_hash)
        .join(lookup_df, ["_hash", *keys], how)
        .drop("_hash")
    )


def flag_members(
    df: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    **join_options,
) -> DataFrame:
    """Add ``flag_col``, indicating whether each row's key is in ``members``. Null handling follows ``lookup_join``."""
    member_keys = members.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, member_keys, keys, **join_options).withColumn(
        flag_col, isnotnull(flag_col)
    )


def pair_up(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_lane: int = 100_000,
    right_keys: DataFrame | None = None,
) -> DataFrame:
    """Inner-join two DataFrames, salting hot many-to-many keys to spread their output across tasks.

    AQE splits partitions by input size and does not account for join fan-out. Each hot key is therefore split
    into salt buckets: its larger side is distributed across them, and its smaller side is replicated to each.

    Pass ``right_keys`` to use for key counts when ``right`` is expensive to compute. It may overcount keys.
    """
    keys, count_source = list(keys), right if right_keys is None else right_keys
    hot_keys = (
        count_source.groupBy(keys)
        .agg(count("*").alias("_right"))
        .filter(col("_right") >= _HIGH_FAN_OUT_THRESHOLD)
    )
    if hot_keys.filter(all_not_null(keys)).isEmpty():
        return left.join(right, keys)

    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A few salt buckets per partition are enough to balance the load. More would only add replication.
    num_buckets = least(
        F.ceil(col("_left") / pairs_per_lane * col("_right")), lit(8 * num_partitions)
    )
    salt_plan = materialize(
        left.groupBy(keys)
        .agg(count("*").alias("_left"))
        .join(hot_keys, keys)
        .select(
            *keys,
            num_buckets.alias("_lanes"),
            (col("_left") >= col("_right")).alias("_deal_left"),
        )
        .filter(col("_lanes") > 1)
    )

    def add_salt(df: DataFrame, should_split: Column) -> DataFrame:
        row_salt = array(pmod(xxhash64(*df.columns), "_lanes"))
        all_salts = sequence(lit(0), coalesce("_lanes", lit(1)) - 1)
        salt = explode(when(should_split, row_salt).otherwise(all_salts)).alias("_lane")
        salted = (
            df.filter(all_not_null(keys))
            .join(salt_plan, keys, "left")
            .select(*df.columns, salt)
        )
        # A fixed partition count stops AQE from coalescing the salt buckets based on their small input size.
        return salted.withColumn("_lane", struct(*keys, "_lane")).repartition(
            num_partitions, "_lane"
        )

    split_left = col("_deal_left")
    joined = add_salt(left, split_left).join(
        add_salt(right, ~split_left).drop(*keys), "_lane"
    )
    return joined.select(left.join(right, keys).columns)


def fan_out_join(
    parents: DataFrame,
    key: str,
    children: Mapping[str, DataFrame],
    rows_per_lane: int = 100_000,
    most_split: int = 1_000,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Left-join several child tables to their parents, producing the Cartesian product of each parent's children.

    ``children`` maps each table's unique ID column to the table. Spark cannot split the right side of a
    left join and does not account for join fan-out. Parents with the highest fan-out are therefore split
    into salt buckets: the largest child table is distributed across the buckets, and the parent and its
    other children are replicated to each. Only the top ``most_split`` parents are salted, since no other
    parent can account for more than 1/``most_split`` of the rows.

    Each parent is shuffled as one row with its children in arrays, and exploded after any sort by ``order``.
    If any parent is salted, the sort runs after the explode, as range partitioning would regroup its buckets.
    """
    children = {
        child_id: child.filter(isnotnull(key)) for child_id, child in children.items()
    }
    salt_specs = _plan_salt_buckets(key, children, rows_per_lane, most_split)
    keys, salted_children = [key], dict(children)
    if salt_specs:
        schema = (
            parents.select(key)
            .schema.toNullable()
            .add("_dealt", "string")
            .add("_lanes", "long")
        )
        salt_plan = broadcast(parents.sparkSession.createDataFrame(salt_specs, schema))
        all_salts = sequence(lit(0), coalesce("_lanes", lit(1)) - 1)
        keys = [key, "_lane"]
        parents = parents.join(salt_plan, key, "left").withColumn(
            "_lane", explode(all_salts)
        )
        for child_id, child in children.items():
            row_salt = array(pmod(xxhash64(child_id), "_lanes"))
            salts = when(col("_dealt") == child_id, row_salt).otherwise(all_salts)
            salted_children[child_id] = child.join(salt_plan, key, "left").withColumn(
                "_lane", explode(salts)
            )

    joined = parents
    for child_id, child in children.items():
        fields = struct(
            child_id, *(name for name in child.columns if name not in (key, child_id))
        )
        arrays = (
            salted_children[child_id]
            .groupBy(keys)
            .agg(sort_array(collect_list(fields)).alias(f"_{child_id}"))
        )
        joined = joined.join(arrays, keys, "left")
        if salt_specs:
            joined = joined.filter(
                ~col("_dealt").eqNullSafe(child_id) | isnotnull(f"_{child_id}")
            )

    if salt_specs:
        # A fixed partition count stops AQE from coalescing the salt buckets based on their small input size.
        num_partitions = int(
            parents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        joined = joined.repartition(num_partitions, xxhash64(*keys))
    elif order:
        joined = joined.orderBy(*order, key)
    for child_id in children:
        joined = joined.select("*", inline_outer(f"_{child_id}")).drop(f"_{child_id}")
    if salt_specs and order:
        joined = joined.orderBy(*order, key, *children)
    return joined.drop("_dealt", "_lanes", "_lane")


def _plan_salt_buckets(
    key: str, children: Mapping[str, DataFrame], rows_per_lane: int, most_split: int
) -> list[tuple]:
    """Return the key, child table to split and salt bucket count for each of the highest fan-out parents."""
    child_keys = [
        child.select(key, lit(True).alias(child_id))
        for child_id, child in children.items()
    ]
    counts = (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), child_keys
        )
        .groupBy(key)
        .agg(
            *(
                greatest(count(child_id), lit(1.0)).alias(child_id)
                for child_id in children
            )
        )
        .withColumn("_combinations", prod(map(col, children)))
    )
    hot_parents = (
        counts.filter(col("_combinations") > rows_per_lane)
        .orderBy(desc("_combinations"))
        .take(most_split)
    )
    salt_specs = []
    for parent in hot_parents:
        split_child = max(children, key=parent.__getitem__)
        salt_specs.append(
            (
                parent[key],
                split_child,
                ceil(min(parent["_combinations"] / rows_per_lane, parent[split_child])),
            )
        )
    return salt_specs
