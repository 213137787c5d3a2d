"""Mix data sources to target weights using balanced sampling.

See Deville and Tillé, "Efficient balanced sampling: the cube method" (2004). With a source sampling rate
of ``r``, each document is included ``floor(r)`` times, and once more with probability ``r - floor(r)``.
The flight phase randomly moves these inclusion probabilities towards 0 or 1, while preserving the
source's expected word and document counts. The landing phase rounds the few that remain fractional.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.rows import look_up, row_key, unique_column_name, text_or_empty
from starmill.llm.tasks import Columns, map_groups
from starmill.operators.frames import union_all
from starmill.operators.ordering import number_rows
from starmill.sources.scratch import materialize, releases_scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Average number of documents per flight phase block.
BLOCK_ROWS = 4096

# Maximum number of documents left undecided by the flight phase; the landing phase tries all their combinations.
LANDING_ROWS = 14

Weights = Mapping[str | None, float] | Sequence[float]


@releases_scratch
def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: float = 2,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute how many times to sample each document so that each ``source`` approximates its target word count.

    ``weights`` is either a mapping of source to weight (unlisted sources get 0) or a sequence cycled over
    the sources in code-point order, nulls last. The overall target is ``budget`` times the total word count.
    Each source is capped at ``max_copies`` times its size, and the excess is redistributed by weight.

    Returns one row per input row, including duplicates, with ``row`` (see ``row_key``), ``source``,
    ``size`` in words, ``source_size``, ``target`` and ``copies``. A null text has no words, null counts as a
    separate source, and sources with no words are not sampled. The result depends only on the rows
    and ``seed``, not on row order or partitioning.

    Large sources run the flight phase in blocks, repeating on the undecided rows until one block remains.
    """
    if block_rows < 4 * LANDING_ROWS:
        raise ValueError(f"block_rows must be at least {4 * LANDING_ROWS}.")
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        docs.select(
            row_key().alias("row"),
            F.col("source").cast("string"),
            word_count.alias("size"),
        )
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = compute_source_targets(
        materialize(_assign_weights(materialize(sources), weights)), budget, max_copies
    )
    sampling_rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_copies)),
    )
    pending = _join_on_source(doc_sizes, targets).withColumn("copies", sampling_rate)

    is_decided = F.col("copies") == F.floor("copies")
    schema = pending.schema.toNullable().toDDL()
    decided = []
    for iteration in count():
        block_counts = pending.groupBy("source").agg(
            F.ceil(F.count("*") / block_rows).alias("blocks")
        )
        assignments = _join_on_source(pending, block_counts).withColumn(
            "draw", F.xxhash64("row", "source", F.lit(seed), F.lit(iteration))
        )
        assignments = assignments.withColumn("block", F.pmod("draw", "blocks"))
        sampled = materialize(
            map_groups(
                assignments,
                ["source", "block"],
                partial(_run_block_flight_phase, pending.columns),
                schema,
            )
        )
        decided.append(sampled.filter(is_decided))
        pending = sampled.filter(~is_decided)
        if pending.isEmpty():
            return union_all(decided).withColumn("copies", F.col("copies").cast("long"))


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Replicate each document as many times as ``plan_mix`` specifies, adding a 1-based ``copy`` column."""
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    plan = plan_mix(docs, weights, **options).groupBy(
        F.struct("row", "source").alias(key_col)
    )
    copy_counts = materialize(
        plan.agg(
            F.struct(F.sum("copies").alias("total"), F.count("*").alias("rows")).alias(
                copies_col
            )
        )
    )
    join_key = F.struct(
        row_key().alias("row"), F.col("source").cast("string").alias("source")
    )
    total_copies = F.col(copies_col)["total"]
    is_duplicate = F.col(copies_col)["rows"] > 1
    sampled = look_up(
        docs, copy_counts.filter(total_copies > 0), join_key == F.col(key_col)
    )
    if not copy_counts.filter(is_duplicate).isEmpty():
        sampled = sampled.filter(~is_duplicate).unionByName(
            sampled.filter(is_duplicate).dropDuplicates([key_col])
        )
    return sampled.withColumn(
        unique_column_name(docs, "copy"), F.explode(F.sequence(F.lit(1), total_copies))
    ).drop(key_col, copies_col)


def compute_source_targets(
    sources: DataFrame, budget: float, max_copies: float
) -> DataFrame:
    """Allocate the word budget by ``weight``, returning ``source``, ``source_size`` and the ``target`` word count."""
    max_words = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        remaining_words = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (next_words_per_weight,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * words_per_weight, max_words).alias("target"),
            )
        words_per_weight = next_words_per_weight


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    leave: int = LANDING_ROWS,
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``leave`` (2 or more) remain fractional.

    Preserves their sum, their sum weighted by ``sizes`` and the expected value of each. Any three
    documents have a direction that preserves both sums, so many disjoint triples are updated at once.
    Each triple steps forwards or backwards until one of its probabilities reaches 0 or 1.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > leave:
        num_triples = min(len(undecided) // 3, len(undecided) - leave)
        triples = rng.permutation(undecided)[: 3 * num_triples].reshape(num_triples, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probs[triples]
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(num_triples) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < 1e-9, updated.round(), updated
        )
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining fractional probabilities, minimizing the error in word count and, secondarily, document count."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    candidates = (
        np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    deltas = candidates - probs[undecided]
    # An error of one document costs the same as 1/20 of the average document's word count.
    cost = (
        np.abs(deltas @ sizes[undecided])
        + np.abs(deltas.sum(axis=1)) * max(sizes.mean(), 1) / 20
    )
    rounded = probs.copy()
    rounded[undecided] = candidates[cost.argmin()]
    return rounded


def _run_block_flight_phase(columns: list[str], block: pa.Table) -> Columns:
    block = block.sort_by("draw")
    probs, base_copies = np.modf(block["copies"].to_numpy())
    sizes = block["size"].to_numpy().astype(float)
    probs = run_flight_phase(
        probs, sizes, np.random.default_rng(block["draw"][0].as_py() % 2**64)
    )
    if block["blocks"][0].as_py() == 1:
        probs = run_landing_phase(probs, sizes)
    return [
        base_copies + probs if name == "copies" else block[name] for name in columns
    ]


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none may be negative.")
    if isinstance(weights, Mapping):
        return sources.withColumn("weight", _weight_by_name(weights))
    ranked = number_rows(sources, [F.asc_nulls_last("source")], "rank")
    weight_index = ((F.col("rank") - 1) % len(values)).cast("int")
    return ranked.withColumn(
        "weight", F.lit([float(value) for value in values])[weight_index]
    )


def _weight_by_name(weights: Mapping[str | None, float]) -> Column:
    weight = F.when(F.lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(source), float(value))
    return weight.otherwise(0.0)


def _join_on_source(df: DataFrame, source_stats: DataFrame) -> DataFrame:
    source_lookup = materialize(source_stats.withColumnRenamed("source", "of_source"))
    return df.join(source_lookup, F.col("source").eqNullSafe(F.col("of_source"))).drop(
        "of_source"
    )
