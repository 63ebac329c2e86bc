"""Join strategies for data with skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from openbell.session import task_count

ROWS_PER_TASK = 200_000
MAX_HOT_KEYS = 50_000
BROADCAST_BYTES = 16 * 2**20

_SAMPLES_PER_TASK = 100


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Measure a lookup table's size as JSON and add a broadcast hint if it fits in `max_bytes`.

    Larger tables use a shuffle join, where adaptive query execution (AQE) handles skew.
    """
    size_bytes = lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(lookup_df) if (size_bytes or 0) <= max_bytes else lookup_df


def with_group_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    group_cols: Sequence[str],
    spread_by: str,
) -> DataFrame:
    """Add the group's `F.min`, `F.max` or `F.sum` to each row without moving a group to one task.

    Groups are salted by a hash of `spread_by`, so only one partial aggregate per salt is merged.
    """
    salted_keys = [*group_cols, "_salt"]
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(spread_by), task_count(df.sparkSession))
    )
    partial_agg_df = salted_df.groupBy(*salted_keys).agg(
        agg_func(value).alias(output_col)
    )
    group_agg_df = partial_agg_df.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy(*group_cols))
    )
    # Broadcasting the input rows would leave the result partitioned by group, not by salted key.
    return salted_df.join(group_agg_df.hint("merge"), salted_keys).drop("_salt")


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    key_distribution_df: DataFrame | None = None,
    spread_by: Column | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner-join facts to a lookup table that is too large to broadcast, salting hot keys.

    A key with more than `rows_per_task` fact rows is split across tasks, and its lookup rows are
    replicated to each. Key counts are estimated from a sample, which affects load balancing but
    never the result. Only the list of the hottest keys is broadcast; any other key holds under
    1 / MAX_HOT_KEYS of the fact rows and is joined as usual. AQE skew join handling cannot replace
    this, because it does not apply when the lookup side is the output of an aggregation.

    Args:
        key_distribution_df: A cheaper DataFrame to count, with the same key distribution as the
            facts.
        spread_by: Expression hashed to salt the fact rows. By default, the partition ID is used.
    """
    spark = facts_df.sparkSession
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sample_df = (
        (facts_df if key_distribution_df is None else key_distribution_df)
        .select(*join_keys)
        .sample(fraction, seed=0)
    )
    tasks_needed = ceil(count("*") / (fraction * rows_per_task))
    salt_counts_df = (
        sample_df.dropna().groupBy(*join_keys).agg(tasks_needed.alias("_salts"))
    )
    top_keys_df = (
        salt_counts_df.filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys_df = top_keys_df.withColumn(
        "_salts", least("_salts", lit(task_count(spark, 4)))
    )
    hot_keys_arrow = hot_keys_df.toArrow()
    if hot_keys_arrow.num_rows == 0:
        return facts_df.join(lookup_df, list(join_keys))

    hot_keys_df = broadcast(spark.createDataFrame(hot_keys_arrow, hot_keys_df.schema))
    n_salts = coalesce("_salts", lit(1))
    salt_source = spark_partition_id() if spread_by is None else xxhash64(spread_by)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, list(join_keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_facts_df = add_salt(facts_df, pmod(salt_source, n_salts))
    replicated_lookup_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_facts_df.join(replicated_lookup_df, [*join_keys, "_salt"]).drop(
        "_salt"
    )
