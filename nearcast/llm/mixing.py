"""Source mixing to target weights using pivotal dependent rounding.

A source's target gives all its documents the same sampling rate, usually a fractional number of copies.
The integer part is used as is. The fractional parts are rounded in pairs (Deville and Tillé, "Unequal
probability sampling without replacement through a splitting method", 1998): mass, measured in words, is
randomly transferred between two documents until one is fully included or excluded, preserving both
inclusion probabilities and the total mass. Each node of a tree rounds a few hundred documents and passes
its one undecided document to the next level. A source's only error against its target therefore comes
from rounding the last undecided document at the root.

A document that makes up a large share of its source cannot be rounded by pairing it with small ones.
Large documents are therefore paired first. The last of them is paired with all the small documents as
a single aggregate item, which adjusts their shared fraction.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcast.llm.batches import Ragged, to_ragged_array, split_words, iter_text_slices
from nearcast.llm.corpus import deduplicate_by_doc_id, text_or_empty, unique_column_name
from nearcast.llm.joins import broadcast_if_small
from nearcast.operators.hot_keys import HotKeys
from nearcast.operators.ordered import with_row_index
from nearcast.scratch import materialize

# Maps a source's name and zero-based position (sorted by code point, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]

_HOT_SOURCE_SHARE = 1 / 32


def plan_mix(
    docs: DataFrame,
    weight: WeightFunction,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, the source's `target`, `copies` and `taken` (size * copies).

    Sizes are word counts of the full text, split on ASCII whitespace. A total of `budget` times the
    corpus word count is allocated to sources by weight. Each source is capped at `max_copies` times its
    size, and any excess is redistributed by weight to the other sources, up to their caps. A source's
    sampled word count is within half a document of its target. The result depends only on the rows and
    `seed`, not on row order or partitioning.

    A null source is treated as its own source. Null or negative weights are treated as 0. Null or empty
    texts have size 0 and no copies. Rows with a null id are dropped, and duplicate ids keep the greatest
    text. Other columns are ignored. Empty input returns no rows.
    """
    return _build_mix_plan(
        deduplicate_by_doc_id(docs.select("doc_id", "source", "text")),
        weight,
        budget,
        max_copies,
        seed,
        fan_in,
    )


def mix(
    docs: DataFrame,
    weight: WeightFunction,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Resample documents to the copy counts from `plan_mix`. Copies keep all columns, including `doc_id`."""
    documents = deduplicate_by_doc_id(docs)
    plan = _build_mix_plan(documents, weight, budget, max_copies, seed, fan_in)
    copy_counts = broadcast_if_small(
        materialize(plan.where("copies > 0").select("doc_id", "copies"))
    )
    copy_col = unique_column_name(docs, "copy")
    joined = documents.join(copy_counts, documents["doc_id"] == copy_counts["doc_id"])
    return joined.select(
        documents["*"],
        F.explode(F.sequence(F.lit(1), copy_counts["copies"])).alias(copy_col),
    ).drop(copy_col)


def _build_mix_plan(
    documents: DataFrame,
    weight: WeightFunction,
    budget: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    sizes = materialize(
        documents.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            # Null-safe join key that sorts the null source last.
            F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("key"),
            F.arrow_udf(_count_words, "long")(text_or_empty(documents)).alias("size"),
        )
    )
    source_aggs = [
        F.min("source").alias("source"),
        F.sum("size").alias("source_size"),
        F.count("*").alias("documents"),
    ]
    indexed_sources = with_row_index(
        sizes.groupBy("key").agg(*source_aggs), [], ["key"], "position"
    )
    raw_weight = weight(F.col("source"), F.col("position")).cast("double")
    sources = materialize(
        indexed_sources.select(
            "key",
            "source_size",
            "documents",
            F.greatest(raw_weight, F.lit(0)).alias("weight"),
        )
    )

    targets = sources.withColumn(
        "target", _allocate_budget(sources, budget, max_copies)
    )
    hot_keys = HotKeys(sources.select("key", "documents"))
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    doc_rates = materialize(
        hot_keys.join(sizes, targets, "key", spread_by="doc_id").withColumn(
            "rate", rate
        )
    )

    rounded_up = _round_fractional_copies(
        doc_rates,
        hot_keys,
        sources.agg(F.max("documents")).first()[0] or 1,
        seed,
        fan_in,
    )
    copies = (F.floor("rate") + F.zeroifnull("extra")).cast("int")
    return doc_rates.join(rounded_up, "doc_id", "left").select(
        *["doc_id", "source", "size", "source_size", "target"],
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> Column:
    """Allocate the budget by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = (F.col("source_size") * max_copies).cast("double")
    weight = F.col("weight")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= level * weight
        aggs = [
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ]
        n_capped, total_words, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*aggs).first()
        )
        if n_capped <= prev_n_capped or not uncapped_weight:
            return F.least(cap, level * weight)
        level = (budget * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _round_fractional_copies(
    doc_rates: DataFrame,
    hot_keys: HotKeys,
    max_source_docs: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Return `doc_id` and `extra` = 1 for documents whose fractional copy (`mass`, in words) is rounded up."""
    is_large = F.col("size") > _HOT_SOURCE_SHARE * F.col("source_size")
    sampling_units = doc_rates.groupBy(
        "key", "rate", F.when(is_large, F.col("doc_id")).alias("doc_id")
    )
    sampling_units = sampling_units.agg(F.sum("size").alias("size"))
    initial_level = _sample_tree_level(
        sampling_units.selectExpr(
            "*", "1 AS nodes", "(rate - floor(rate)) * size AS mass"
        ),
        seed,
        level=0,
    )

    fractions = initial_level.where("doc_id IS NULL").selectExpr(
        "key", "mass / size AS fraction"
    )
    small_docs = hot_keys.join(
        doc_rates.where(~is_large & (F.col("size") > 0)),
        fractions,
        "key",
        spread_by="doc_id",
    )
    levels = [
        small_docs.selectExpr(
            "key", "documents AS nodes", "doc_id", "size", "fraction * size AS mass"
        )
    ]
    while fan_in ** (len(levels) - 1) < max_source_docs:
        levels.append(
            _sample_tree_level(
                levels[-1].withColumn("nodes", F.ceil(F.col("nodes") / fan_in)),
                seed,
                len(levels),
            )
        )
    return (
        reduce(DataFrame.union, levels, initial_level)
        .where("mass >= size")
        .select("doc_id", F.lit(1).alias("extra"))
    )


def _sample_tree_level(items: DataFrame, seed: int, level: int) -> DataFrame:
    """Hash-partition each source's undecided items across its `nodes` and run pivotal sampling in each node.

    At most one item per node remains undecided. At a root, a remaining document is rounded to the nearest copy.
    """
    mass = F.col("mass")
    size = F.col("size")
    is_document = F.isnotnull("doc_id")

    def hash_item(salt: str) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(level), F.lit(salt), "key", "doc_id")

    draw = (F.shiftrightunsigned(hash_item("draw"), 11) / 2**53).alias("draw")
    # Sort the largest documents first so that the remaining undecided one tends to be small.
    node_items = F.sort_array(
        F.collect_list(F.struct(is_document, size, "doc_id", mass, draw)), asc=False
    )
    sampled = (
        items.where((mass > 0) & (mass < size))
        .groupBy("key", "nodes", F.pmod(hash_item("node"), F.col("nodes")))
        .agg(node_items.alias("of"))
        .withColumn(
            "mass",
            F.arrow_udf(_pivotal_sample, "array<double>")(
                "of.size", "of.mass", "of.draw"
            ),
        )
        .select("key", "nodes", F.inline(F.arrays_zip("of.doc_id", "of.size", "mass")))
    )
    rounded_mass = F.when(2 * mass >= size, size).otherwise(0)
    return materialize(
        sampled.withColumn(
            "mass",
            F.when(is_document & (F.col("nodes") == 1), rounded_mass).otherwise(mass),
        )
    )


def _pivotal_sample(sizes: pa.Array, masses: pa.Array, draws: pa.Array) -> pa.Array:
    """Pair each node's undecided document with the next until at most one is undecided. Vectorized across nodes."""
    nodes = to_ragged_array(masses)
    size = to_ragged_array(sizes).values
    mass = nodes.values.copy()
    draw = to_ragged_array(draws).values
    lengths, starts = nodes.lengths, nodes.bounds[:-1]
    undecided_idx = starts.copy()
    for step in range(1, lengths.max(initial=0)):
        is_active = lengths > step
        a = undecided_idx[is_active]
        b = starts[is_active] + step
        total = mass[a] + mass[b]
        min_mass = np.maximum(total - size[b], 0)
        max_mass = np.minimum(total, size[a])
        a_wins = draw[b] * (max_mass - min_mass) < mass[a] - min_mass
        winner = np.where(a_wins, a, b)
        loser = np.where(a_wins, b, a)
        mass[winner] = np.minimum(total, size[winner])
        mass[loser] = total - mass[winner]
        undecided_idx[is_active] = np.where(total >= size[winner], loser, winner)
    return Ragged(mass, nodes.bounds).to_arrow()


def _count_words(texts: pa.Array) -> pa.Array:
    counts = np.zeros(len(texts), np.int64)
    for rows in iter_text_slices(texts):
        counts[rows] = split_words(texts[rows])[0].lengths
    return pa.array(counts)
