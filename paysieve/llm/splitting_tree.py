"""Assign each source's quota of blocks to output shards, simulating a full shuffle using only counts.

The shard range is bisected recursively. At each node of the resulting tree, a multivariate hypergeometric
sample determines how many blocks of each source go to the left child. Quotas and shard sizes are met exactly.
Samples depend only on the node and the seed, so task retries are deterministic. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paysieve.functions.draws import DEFAULT_SEED, random_uniform, random_key
from paysieve.functions.literals import to_named_columns
from paysieve.runtime import materialize, get_shuffle_partitions

_LEVELS_PER_JOB = 6
# A Mersenne prime larger than any quota, so multiplying by it modulo the quota is a permutation.
_STRIDE = 2**61 - 1


def sample_hypergeometric(
    num_good: str, num_bad: str, num_draws: str, key: str, seed: int
) -> str:
    """Build a SQL expression that samples the number of good items in ``num_draws`` draws without replacement.

    Uses the Gumbel-max trick over outcomes within ``5 * sqrt(min(num_good, num_draws))`` of the mean.
    By Hoeffding's bound, the remaining outcomes have a total probability below 1e-21.
    """
    mean = f"(double({num_draws}) * {num_good} / ({num_good} + {num_bad}))"
    radius = f"(5 * sqrt(least({num_good}, {num_draws})) + 1)"
    low = f"greatest(0L, {num_draws} - {num_bad}, floor({mean} - {radius}))"
    high = f"least({num_good}, {num_draws}, ceil({mean} + {radius}))"
    gumbel_score = f"walk.weight - ln(-ln({random_uniform(f'{key}, outcome', 'hypergeometric', seed)}))"
    log_pmf_ratio = f"ln(double({num_good} - outcome) * ({num_draws} - outcome) / (outcome + 1) / ({num_bad} - {num_draws} + outcome + 1))"
    return f"""aggregate(
        sequence({low}, {high}),
        named_struct('weight', 0D, 'best', named_struct('score', double('-inf'), 'outcome', {low})),
        (walk, outcome) -> named_struct(
            'weight', walk.weight + {log_pmf_ratio},
            'best', greatest(walk.best, named_struct('score', {gumbel_score}, 'outcome', outcome))),
        walk -> walk.best.outcome)"""


def _split_nodes(
    nodes: DataFrame, total_blocks: int, shards: int, seed: int
) -> DataFrame:
    """Split each node's shard range ``[low, high)`` into two child nodes. Leaf nodes are unchanged."""

    def block_offset_sql(shard: str) -> str:
        return f"({shard} * {total_blocks // shards}L + least({shard}, {total_blocks % shards}))"

    midpoint = "((low + high) DIV 2)"
    # Sample the multivariate distribution as a sequence of univariate draws: each source against all remaining sources.
    left_count = sample_hypergeometric(
        "run.blocks",
        "(urn.rest - run.blocks)",
        "urn.draws",
        "low, high, run.source_key",
        seed,
    )
    left_counts = f"""aggregate(
        runs,
        named_struct(
            'rest', {block_offset_sql("high")} - {block_offset_sql("low")},
            'draws', {block_offset_sql(midpoint)} - {block_offset_sql("low")},
            'lefts', CAST(array() AS array<bigint>)),
        (urn, run) -> transform(array({left_count}), sent -> named_struct(
            'rest', urn.rest - run.blocks, 'draws', urn.draws - sent, 'lefts', concat(urn.lefts, array(sent))))[0],
        urn -> urn.lefts)"""

    def child_node_sql(low: str, high: str, first_slot: str, count: str) -> str:
        run = f"named_struct('source_key', run.source_key, 'quota', run.quota, 'first', {first_slot}, 'blocks', {count})"
        runs = f"filter(zip_with(runs, lefts, (run, sent) -> {run}), run -> run.blocks > 0)"
        return f"named_struct('low', {low}, 'high', {high}, 'runs', {runs})"

    children = child_node_sql("low", midpoint, "run.first", "sent"), child_node_sql(
        midpoint, "high", "run.first + sent", "run.blocks - sent"
    )
    children_array = (
        f"transform(array({left_counts}), lefts -> array({', '.join(children)}))[0]"
    )
    return nodes.selectExpr(f"inline({children_array})").filter("low < high")


def assign_blocks_to_shards(
    quotas: DataFrame, shards: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one ``(source_key, block, shard)`` row per block, given a block ``quota`` for each ``source_key``.

    Leaves hold disjoint ranges of each source's slots, and a permutation maps slots to blocks. Shard
    sizes differ by at most one block. Each node is a single row with one entry per source, which
    scales to roughly 10,000 sources. ``quotas`` is evaluated twice.
    """
    total_blocks = (
        quotas.agg(*to_named_columns(blocks="coalesce(sum(quota), 0)")).first().blocks
    )
    runs = "sort_array(collect_list(struct(source_key, quota, 0L AS first, quota AS blocks)))"
    nodes = quotas.filter("quota > 0").agg(
        *to_named_columns(low="0L", high=f"{shards}L", runs=runs)
    )
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_JOB == 0:
            nodes = materialize(
                nodes.repartition(get_shuffle_partitions(quotas.sparkSession), "low")
            )
        nodes = _split_nodes(nodes, total_blocks, shards, seed)
    leaves = nodes.selectExpr("int(low) AS shard", "inline(runs)")
    slots = leaves.selectExpr(
        "*", "explode(sequence(first, first + blocks - 1)) AS slot"
    )
    block_sql = f"pmod(CAST(slot AS decimal(18)) * {_STRIDE}BD + {random_key('source_key', 'blocks', seed)}, quota)"
    return slots.selectExpr("source_key", f"bigint({block_sql}) AS block", "shard")
