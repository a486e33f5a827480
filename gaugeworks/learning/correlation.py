"""Group the hosts in each farm by load correlation.

Correlation is computed over the windows that two hosts share. These differ for each pair, so pairs
can't be pruned with an index. To avoid materializing a row per pair, hosts are partitioned into
blocks of bounded size. Each task correlates two blocks using matrix multiplication and emits at
most one edge per host.

Two passes skip most comparisons without changing the connected components. The first compares each
block only with itself and the next, which is enough to connect most of a highly correlated farm.
The second compares hosts outside the farm's largest component with all other hosts, pruning pairs
with an exact bound. Over identical windows, correlation is the cosine of an angle, so a host more
than twice the threshold angle from the pivot (that component's first host) can't have an edge to
any host within the threshold angle of the pivot. Uncorrelated hosts are still compared pairwise.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gaugeworks.functions.clock import FIVE_MINUTES, time_bucket_index
from gaugeworks.functions.numbers import sum_where
from gaugeworks.learning.tiles import MIN_CORRELATION, MIN_SHARED_WINDOWS, link_tile
from gaugeworks.operators.components import connected_components
from gaugeworks.operators.joins import null_safe_join, salted_join
from gaugeworks.operators.points import matches_labels, points
from gaugeworks.session import checkpoint

# Target block size in hosts. Blocks get fewer hosts if they would exceed the load value limit.
HOSTS_PER_BLOCK = 512
LOADS_PER_BLOCK = 2_000_000

_EDGES_SCHEMA = "farm string, node string, parent string"
_NODE_KEYS = ["farm", "node"]

# Zones in block order: two outside the largest component, two inside. The bound applies to far/core.
_ZONES = ("far", "near", "rim", "core")
_ROUNDING_MARGIN = 0.001


def group_correlated_hosts(
    history: DataFrame, hosts_per_block: int = HOSTS_PER_BLOCK
) -> DataFrame:
    """Return the group ID (its minimum host name) and group size for each farm and host.

    Two hosts share an edge if their one-minute event rates, averaged over five-minute windows,
    correlate strongly. Groups are the connected components of that graph.
    """
    nodes = checkpoint(_build_load_profiles(history))
    has_variance = array_min("loads") < array_max("loads")
    eligible_nodes = nodes.filter(
        has_variance & (size("windows") >= MIN_SHARED_WINDOWS)
    )
    components = _find_correlated_components(eligible_nodes, hosts_per_block)
    grouped = null_safe_join(
        nodes.select(*_NODE_KEYS), components, _NODE_KEYS, "left"
    ).select(
        "farm",
        col("node").alias("host"),
        coalesce("parent", "node").alias("group_host"),
    )
    group_sizes = grouped.groupBy("farm", "group_host").agg(
        count("*").alias("group_size")
    )
    return salted_join(grouped, group_sizes, ["farm", "group_host"], ["host"])


def _build_load_profiles(history: DataFrame) -> DataFrame:
    """Return ``windows`` and ``loads`` arrays per farm and host, with at most 288 entries a day."""
    rates = history.filter(
        matches_labels("coverage", interval_label="info_1m") & isnotnull("host")
    )
    window = time_bucket_index("event_ts", FIVE_MINUTES).alias("windows")
    return (
        points(rates)
        .groupBy("farm", col("host").alias("node"), window)
        .agg(avg("reading").alias("loads"))
        .groupBy(*_NODE_KEYS)
        .agg(sort_array(collect_list(struct("windows", "loads"))).alias("profile"))
        .select(*_NODE_KEYS, "profile.windows", "profile.loads")
    )


def _find_correlated_components(nodes: DataFrame, hosts_per_block: int) -> DataFrame:
    """Return the :func:`connected_components` of the correlation graph."""
    block_fraction = greatest(
        lit(1 / hosts_per_block), size("windows") / LOADS_PER_BLOCK
    )
    nodes = nodes.withColumn("room", block_fraction)
    block_counts = nodes.groupBy("farm").agg(ceil(F.sum("room")).alias("blocks"))
    if block_counts.filter(col("blocks") > 1).isEmpty():
        return checkpoint(
            _compute_block_edges(nodes.withColumn("block", lit(0)), array("block"))
        )
    with_block_counts = salted_join(nodes, block_counts, ["farm"], ["node"])
    components = connected_components(
        _find_adjacent_block_edges(with_block_counts), ["farm"]
    )
    zoned_nodes = checkpoint(
        _assign_zones(with_block_counts.filter(col("blocks") > 2), components)
    )
    return connected_components(
        components.unionByName(_find_remaining_edges(zoned_nodes)), ["farm"]
    )


def _find_adjacent_block_edges(nodes: DataFrame) -> DataFrame:
    """First pass: compare each block with itself and its adjacent blocks."""
    block = col("block")
    last_block = col("blocks") - 1
    partner_blocks = sequence(greatest(block - 1, lit(0)), least(block + 1, last_block))
    return _compute_block_edges(
        nodes.withColumn("block", _hash_to_block("blocks")), partner_blocks
    )


def _find_remaining_edges(nodes: DataFrame) -> DataFrame:
    """Second pass: split each zone into blocks and compare only those that may merge components."""
    zone = col("zone")
    block_counts = [
        ceil(sum_where(zone == name, "room")).alias(name) for name in _ZONES
    ]
    far, near, rim, core, end = accumulate(map(col, _ZONES), initial=lit(0))
    # Per zone: its first block index and the half-open range of blocks to compare it with.
    plans = [(far, far, core), (near, far, end), (rim, far, rim), (core, near, rim)]
    plan = coalesce(
        *(
            when(zone == name, array(first_block + _hash_to_block(name), start, stop))
            for name, (first_block, start, stop) in zip(_ZONES, plans)
        )
    )
    block, start, stop = (col("plan")[i] for i in range(3))
    with_block_counts = salted_join(
        nodes, nodes.groupBy("farm").agg(*block_counts), ["farm"], ["node"]
    )
    blocked_nodes = (
        with_block_counts.withColumn("plan", plan)
        .filter(start < stop)
        .withColumn("block", block)
    )
    return _compute_block_edges(blocked_nodes, sequence(start, stop - 1))


def _hash_to_block(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), block_count_col)


def _assign_zones(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``zone`` relative to the largest component found in its farm so far."""
    grouped = null_safe_join(nodes, components, _NODE_KEYS, "left")
    grouped = grouped.withColumn("root", coalesce("parent", "node"))
    largest_components = (
        grouped.groupBy("farm", "root")
        .count()
        .groupBy("farm")
        .agg(F.max(struct("count", "root"))["root"].alias("node"))
    )
    pivots = null_safe_join(largest_components, nodes, _NODE_KEYS).select(
        "farm", struct("node", "windows", "loads").alias("pivot")
    )
    correlation = col("correlation")
    same_windows = col("windows") == col("pivot.windows")
    is_close = correlation >= MIN_CORRELATION + _ROUNDING_MARGIN
    is_far = correlation < 2 * MIN_CORRELATION**2 - 1 - _ROUNDING_MARGIN
    member_zone = when(
        col("root") == col("pivot.node"), when(is_close, "core").otherwise("rim")
    )
    zone = member_zone.when(is_far, "far").otherwise("near")
    return (
        salted_join(grouped, pivots, ["farm"], ["node"])
        .withColumn(
            "correlation", when(same_windows, _correlate_arrays("loads", "pivot.loads"))
        )
        .select(*_NODE_KEYS, "windows", "loads", "room", zone.alias("zone"))
    )


def _correlate_arrays(left_col: str, right_col: str) -> Column:
    """Return the Pearson correlation of two arrays, or null if it could overflow or underflow.

    Each array is shifted by its first value to avoid cancellation in the sums of squares.
    """

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)

    def comoment(a: Column, b: Column) -> Column:
        return array_sum(zip_with(a, b, lambda p, q: p * q)) - array_sum(a) * array_sum(
            b
        ) / size(a)

    x, y = (
        transform(name, lambda value: value - get(name, 0))
        for name in (left_col, right_col)
    )
    xx, yy = comoment(x, x), comoment(y, y)
    in_safe_range = xx.between(1e-100, 1e100) & yy.between(1e-100, 1e100)
    return when(in_safe_range, comoment(x, y) / sqrt(xx * yy))


def _compute_block_edges(blocked_nodes: DataFrame, partner_blocks: Column) -> DataFrame:
    """Replicate each node to one tile per partner block and return the edges from all tiles."""
    block, partner = col("block"), col("partner")
    tile_columns = {
        "low": least(block, partner),
        "high": greatest(block, partner),
        "left": block <= partner,
        "right": block >= partner,
    }
    return (
        blocked_nodes.withColumn("partner", explode(partner_blocks))
        .withColumns(tile_columns)
        .select(*_NODE_KEYS, "windows", "loads", *tile_columns)
        .groupBy("farm", "low", "high")
        .applyInArrow(link_tile, _EDGES_SCHEMA)
    )
