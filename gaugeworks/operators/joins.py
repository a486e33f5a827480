"""Many-to-one joins that handle skewed join keys.

Key comparison is null-safe, consistent with label comparison throughout this package.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from gaugeworks.session import checkpoint

NUM_SALTS = 16
BROADCAST_LIMIT_BYTES = 64 * 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns from the left side."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table, salting each key to spread it across partitions.

    The salt is a hash of the ``salt_by`` columns, so it is deterministic across task retries.
    Both sides end in a plain shuffle, which lets adaptive query execution split a partition that
    is still skewed, or broadcast the lookup table if runtime statistics show it is small.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*salt_by), NUM_SALTS).cast("int"))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the lookup table is small, otherwise a salted join.

    The lookup table is materialized eagerly to estimate its size.
    """
    lookup = checkpoint(lookup)
    (size_bytes,) = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    if (size_bytes or 0) <= BROADCAST_LIMIT_BYTES:
        return null_safe_join(df, broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, salt_by, how)


class SaltedGroups:
    """Aggregate by key and join the results back to the input, using up to 64 salts per key.

    Aggregates are partially computed before the shuffle and carry a bitmask of the salts in use,
    so unlike in ``salted_join`` a key with a single row is never replicated. The input is read
    twice and should be materialized or cheap to recompute.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], salt_by: Sequence[str]):
        self._keys = list(keys)
        self._salts = "_salts_of_" + "_".join(keys)
        self._rows = df.withColumn("_salt", pmod(xxhash64(*salt_by), 64).cast("int"))

    def totals(self, *aggregates: Column) -> DataFrame:
        """Return one row per key with the aggregates and the salt bitmask used by ``join_back``."""
        salt_mask = bit_or(expr("shiftleft(1L, _salt)")).alias(self._salts)
        return self._rows.groupBy(*self._keys).agg(salt_mask, *aggregates)

    def join_back(self, totals: DataFrame, how: str = "inner") -> DataFrame:
        """Join the input rows to ``totals``, which may have been filtered or given extra columns."""
        all_salts = sequence(lit(0), lit(63))
        used_salts = F.filter(all_salts, lambda salt: bit_get(self._salts, salt) == 1)
        replicated = totals.withColumn("_salt", explode_outer(used_salts)).drop(
            self._salts
        )
        return null_safe_join(self._rows, replicated, [*self._keys, "_salt"], how).drop(
            "_salt"
        )
