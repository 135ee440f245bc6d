"""Size-aware broadcast joins, with fallbacks for inputs that are too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    desc,
    expr,
    getbit,
    pmod,
    shiftright,
    substring,
)

from tallyhouse.operators.sizing import (
    BYTES_PER_HASHED_KEY,
    is_large,
    key_budget,
    can_broadcast,
)

# Salt keys that make up at least this share of the sampled rows, so at most 1 / share keys are salted.
HOT_KEY_SHARE = 0.001
HOT_KEY_SAMPLE_FRACTION = 0.01
# Keys with fewer sampled rows than this are sampling noise or too small to cause a straggler task.
HOT_KEY_MIN_ROWS = 10
NUM_SALT_BUCKETS = 1024

# Numbers of trailing key characters a prefilter may ignore, from the most selective filter to the most compact.
_IGNORED_CHARACTERS = (0, 2, 4)
# The hash filter uses Spark bitmaps of 2^15 bits each. This many bits per key gives a 3% false positive rate.
_BITMAP_ORDER, _BITS_PER_KEY = 15, 32


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Left or inner join a possibly skewed DataFrame to a dimension table with one row per key.

    The dimension is broadcast if it fits the session's broadcast threshold. Otherwise, hot keys are detected
    from a sample of ``df`` and salted using ``spread_by``, a column that varies within a key. Only the
    dimension rows for hot keys are replicated. Sampling never affects the result.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(dimension):
        return df.join(broadcast(dimension), keys, how)

    key_hash = f"xxhash64({', '.join(keys)})"
    hot_hashes = _find_hot_keys(df, key_hash)
    if not hot_hashes:
        return df.join(dimension, keys, how)
    num_salts = f"IF({key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)}), {NUM_SALT_BUCKETS}, 1)"
    salted = df.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by}), {num_salts})) AS _salt"
    )
    replicated = dimension.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_join_key(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table at scan time, dropping rows that cannot match ``batch`` on the string join ``key``.

    The downstream join's shuffle then scales with the batch rather than the table. Row groups outside
    the batch's key range are skipped, and the remaining rows are semi-joined to the broadcast key
    hashes. If there are too many hashes to broadcast, key prefixes are hashed instead, which greatly
    reduces cardinality for sequential IDs. If those do not fit either, only the range filter applies.
    Matching rows are never dropped. Scans ``batch`` twice.
    """
    if not is_large(table):
        return table
    prefix_hashes = [
        f"xxhash64(left({key}, length({key}) - {suffix_length}))"
        for suffix_length in _IGNORED_CHARACTERS
    ]
    count_exprs = (
        f"approx_count_distinct({prefix_hash})" for prefix_hash in prefix_hashes
    )
    min_key, max_key, *cardinalities = batch.selectExpr(
        f"min({key})", f"max({key})", *count_exprs
    ).first()
    in_range = table.filter(col(key).between(min_key, max_key))
    for prefix_hash, cardinality in zip(prefix_hashes, cardinalities, strict=True):
        if cardinality * BYTES_PER_HASHED_KEY <= key_budget(table.sparkSession):
            batch_hashes = batch.selectExpr(f"{prefix_hash} AS _wanted").distinct()
            return in_range.join(
                broadcast(batch_hashes), expr(f"{prefix_hash} = _wanted"), "left_semi"
            )
    return in_range


def split_by_key_hash(
    df: DataFrame, key_hash: Column, lookup_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split wide rows at scan time into candidate matches and definite non-matches by their 64-bit ``key_hash``.

    Only the candidates need to be shuffled for a join. The filter is a broadcast bitmap capped at the session's key
    budget, so excess keys only raise the false positive rate. ``lookup_hashes`` has one column and is scanned twice.
    """
    required_bitmaps = (lookup_hashes.count() * _BITS_PER_KEY >> _BITMAP_ORDER) + 1
    num_bitmaps = min(
        required_bitmaps, 8 * key_budget(df.sparkSession) >> _BITMAP_ORDER
    )
    if num_bitmaps < 1:
        return df, df.limit(0)

    def locate_bit(hashed: Column) -> tuple[Column, Column]:
        return pmod(shiftright(hashed, _BITMAP_ORDER), num_bitmaps), pmod(
            hashed, 1 << _BITMAP_ORDER
        ).cast("int")

    bit_positions = (
        lookup_hashes.select(*locate_bit(lookup_hashes[0]))
        .toDF("_number", "_bit")
        .repartition("_number")
    )
    bitmaps = bit_positions.groupBy("_number").agg(
        bitmap_construct_agg("_bit").alias("_bitmap")
    )
    bitmap_index, bit_index = locate_bit(key_hash)
    byte = conv(
        F.hex(substring(bitmaps["_bitmap"], shiftright(bit_index, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_candidate = (bitmap_index == bitmaps["_number"]) & (
        getbit(byte, bit_index % 8) == 1
    )
    return df.join(broadcast(bitmaps), is_candidate, "left_semi"), df.join(
        broadcast(bitmaps), is_candidate, "left_anti"
    )


def _find_hot_keys(df: DataFrame, key_expr: str) -> list[int]:
    """Return the values of ``key_expr`` that meet the hot key threshold in a sample of ``df``."""
    sample = df.selectExpr(f"{key_expr} AS value").sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    # The rollup adds a grand total row with a null value, which holds the sample size and sorts first.
    counts = (
        sample.rollup("value")
        .count()
        .orderBy(desc("count"), "value")
        .take(int(1 / HOT_KEY_SHARE) + 1)
    )
    min_count = (
        max(HOT_KEY_MIN_ROWS, HOT_KEY_SHARE * counts[0]["count"]) if counts else 0
    )
    return [value for value, count in counts[1:] if count >= min_count]
