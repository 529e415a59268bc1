"""Join strategies that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

BROADCAST_BYTES_SETTING = "spark.siloscope.broadcastBytes"
STREAM_SALTS_SETTING = "spark.siloscope.streamSalts"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_DEFAULT_STREAM_SALTS = 16

# freqItems returns at most 1 / share keys, so salting adds at most 100 × 4,096 rows to the lookup table.
_HOT_KEY_MIN_SHARE = 0.01
_HOT_KEY_SALTS = 4_096


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has few rows per key.

    Spark broadcasts the lookup table if it is under the session's size threshold. Otherwise, adaptive query
    execution splits the skewed partitions, but only when both sides were shuffled specifically for this join
    and no downstream operator reuses its partitioning. Adding a hash of the key to the join keys satisfies
    both conditions, even between two aggregations on that key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(
        *(col(key).try_cast(df.schema[key].dataType) for key in join_keys)
    )
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Salt the possibly skewed ``df`` and join it to ``lookup_df``, which has few rows per key. Scans ``df`` twice.

    Each key is distributed by a hash of ``salt_col`` over as many salts as there are shuffle partitions. Lookup
    rows are replicated only for the salts that occur for their key, so rare keys add almost no overhead.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64(salt_col), num_salts))
    replicated = (
        salted.select(*join_keys, "_salt").distinct().join(lookup_df, join_keys)
    )
    # Without a derived join key, Spark could reuse the unsalted partitioning from the first join.
    key_hash = xxhash64(*join_keys, "_salt")
    joined = salted.withColumn("_lane", key_hash).join(
        replicated.withColumn("_lane", key_hash), [*join_keys, "_salt", "_lane"], how
    )
    return joined.drop("_salt", "_lane")


def adaptive_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    salt_cols: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Inner join using a broadcast or salting strategy, depending on the data.

    An alternative to ``lookup_join`` for telemetry, whose volume justifies profiling both sides first.

    ``lookup_df`` is broadcast if it is within the size limit. Otherwise hot keys are salted by ``salt_cols``,
    and only their lookup rows are replicated. Pass ``source`` to detect hot keys from a DataFrame that has the
    same keys and is cheaper to scan. A stream cannot be profiled in advance, so all its keys get a few salts.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on)
    if df.isStreaming:
        num_salts = lit(
            int(
                df.sparkSession.conf.get(
                    STREAM_SALTS_SETTING, str(_DEFAULT_STREAM_SALTS)
                )
            )
        )
    else:
        hot_keys = (
            (df if source is None else source)
            .freqItems([on], _HOT_KEY_MIN_SHARE)
            .first()[0]
        )
        num_salts = when(col(on).isin(hot_keys), _HOT_KEY_SALTS).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(*salt_cols), num_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [on, "_salt"]).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` fits the broadcast limit. Assumes string or fixed-width columns."""
    conf = df.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    row_bytes = lit(8 * (len(df.columns) + 1))
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_bytes += coalesce(octet_length(name), lit(0))
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return estimated_bytes <= int(
        conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
