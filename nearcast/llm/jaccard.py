"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global token ordering, sets that meet the similarity threshold share a token in their prefixes
(Rong et al., "Efficient and scalable processing of string similarity join", 2013). Every ordering here starts
with the singleton (`private`) tokens, which occur in only one set; they fill prefix positions but never match.

1. Prefilter sets whose prefix contains only singleton tokens, which removes most of a corpus.
2. Deduplicate identical sets.
3. Generate candidate pairs with prefix and positional filters, ordering tokens by ascending frequency.
4. Require candidates to also share a prefix token under each of several hash orderings.
5. Verify the remaining candidates against the full sets.

Each shingle is represented by a 64-bit hash, called a token.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcast.llm.batches import (
    Ragged,
    lengths_to_offsets,
    hash_strings,
    limit_arrow_batches,
    splitmix64,
    split_batches,
    split_words,
)
from nearcast.llm.corpus import deduplicate_by_doc_id, select_id_and_text
from nearcast.llm.joins import broadcast_if_small
from nearcast.operators.components import connected_components
from nearcast.operators.hot_keys import HotKeys
from nearcast.operators.tiled_join import tiled_join
from nearcast.scratch import materialize, materialize_result

# The prefilter samples this multiple of the prefix fraction, since some sampled tokens will not be singletons.
_PREFILTER_MARGIN = 4 / 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: the sets of `width`-word shingles must have a Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than `width`
    words yields one shingle. A text that is null or has no words yields none and never matches.
    `hash_orders` is the number of additional prefix filters; it affects performance, never the result.
    """

    width: int = 5
    percent: int = 75
    hash_orders: int = 2

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100 or self.hash_orders < 1:
            raise ValueError(
                "width and hash_orders must be positive, and percent from 1 to 100"
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of tokens a set of this size must share with any match."""
        return F.floor((size * self.percent + 99) / 100)

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap.cast("long") >= self.percent * (
            size + other_size - overlap
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the minimum id in the document's connected component.

    The groups are exact, but pairs already known to be in the same group are never generated. Each set
    is first compared only with the representative set for each of its prefix tokens, which clusters many
    near-duplicates in linear time. A second pass compares all candidates that are still in different groups.

    The result has one row per id. Null ids are dropped, and duplicate ids resolve to the maximum text.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    return materialize_result(
        lambda: _cluster_documents(
            deduplicate_by_doc_id(select_id_and_text(docs)), similarity
        )
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the document-to-set mapping.

    Pairs have columns `a` < `b` and `jaccard`. The mapping has `doc_id`, `n_shingles` and `set_id`, the
    minimum id with the same set, which `a` and `b` reference. Edge cases follow `find_near_duplicate_groups`;
    prefer that function if only the groups are needed, since n near-duplicates produce O(n^2) pairs.
    """
    index = _PrefixIndex(deduplicate_by_doc_id(select_id_and_text(docs)), similarity)
    return (
        index.verify(
            index.pairs_across(index.postings().withColumn("group", F.col("set_id")))
        ),
        index.members(),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Texts without words never match and are kept, as are rows with a null id. For duplicate ids,
    only the row with the maximum text is considered.
    """
    unique_docs = deduplicate_by_doc_id(docs)
    groups = materialize_result(
        lambda: _cluster_documents(select_id_and_text(unique_docs), similarity)
    )
    duplicate_ids = broadcast_if_small(
        groups.where("doc_id != component_id").select("doc_id")
    )
    retained_docs = unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "anti"
    )
    return retained_docs.union(docs.where(docs["doc_id"].isNull()))


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    index = _PrefixIndex(docs, similarity)
    nodes = index.sets.select(F.col("set_id").alias("node"))

    def compute_groups(edges: DataFrame) -> DataFrame:
        components = connected_components(nodes, edges).selectExpr(
            "node AS set_id", "component AS group"
        )
        return broadcast_if_small(materialize(components))

    edges = index.verify(index.pairs_with_leaders())
    groups = compute_groups(edges)
    cross_group_edges = index.verify(
        index.pairs_across(index.postings().join(groups, "set_id"))
    )
    if cross_group_edges.count():
        groups = compute_groups(edges.union(cross_group_edges))
    component_id = F.coalesce("group", "set_id").alias("component_id")
    return index.members(groups).select("doc_id", "n_shingles", component_id)


class _PrefixIndex:
    """Prefix-filter index. `sets` holds the distinct shingle sets that may have a match, with their prefixes."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self._similarity = similarity
        limit_arrow_batches(docs.sparkSession)
        pruned_docs = materialize(self._screen(docs))
        candidate_docs = docs.join(
            broadcast_if_small(pruned_docs.select("doc_id")), "doc_id", "anti"
        )
        schema = "doc_id long, size long, digest binary, tokens array<long>"
        shingled = materialize(
            candidate_docs.mapInArrow(
                partial(_extract_full_shingle_sets, width=similarity.width), schema
            )
        )

        self._singles = pruned_docs.union(
            shingled.where("size = 0").select("doc_id", "size")
        )
        self._others = shingled.where("size > 0")
        digest_stats = self._others.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"), F.count("*").alias("rows")
        )
        self._copies = materialize(digest_stats)
        canonical_ids = broadcast_if_small(self._copies.select("set_id"))
        distinct_sets = self._others.withColumnRenamed("doc_id", "set_id").join(
            canonical_ids, "set_id", "semi"
        )
        self.sets = materialize(self._order(distinct_sets))

    def members(self, set_attrs: DataFrame | None = None) -> DataFrame:
        """Return each document's `n_shingles` and `set_id`, left-joined to `set_attrs` on `set_id` if provided."""
        sets = (
            self._copies
            if set_attrs is None
            else self._copies.join(set_attrs, "set_id", "left")
        )
        hot_keys = HotKeys(self._copies.select("digest", "rows"))
        indexed = hot_keys.join(
            self._others.drop("tokens"), sets, "digest", spread_by="doc_id"
        ).drop("digest", "rows")
        unmatched = self._singles.withColumn("set_id", F.col("doc_id"))
        return unmatched.unionByName(
            indexed, allowMissingColumns=True
        ).withColumnRenamed("size", "n_shingles")

    def _screen(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` and `size` of sets with too many singleton tokens to have a match.

        Only tokens in the lowest part of the hash range are counted, using the same cutoff for every set.
        Sets that this sample cannot rule out proceed to the full token count.
        """
        sample_fraction = min(
            1.0, _PREFILTER_MARGIN * (101 - self._similarity.percent) / 100
        )
        sample_tokens = partial(
            _extract_low_hashes, width=self._similarity.width, share=sample_fraction
        )
        tokens = docs.mapInArrow(
            sample_tokens, "doc_id long, size long, tokens array<long>"
        )
        return (
            tokens.select("doc_id", "size", F.explode("tokens").alias("token"))
            .groupBy("token")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.min("size").alias("size"),
                F.count("*").alias("holders"),
            )
            .where("holders = 1")
            .groupBy("doc_id", "size")
            .agg(F.count("*").alias("private"))
            .where(
                F.col("size") - F.col("private")
                < self._similarity.least_overlap(F.col("size"))
            )
            .drop("private")
        )

    def _order(self, sets: DataFrame) -> DataFrame:
        """Compute each set's `shared` tokens, its `prefix` in ascending frequency order, and its `hash_prefixes`."""
        tokens = sets.select("set_id", "size", F.explode("tokens").alias("token"))
        token_counts = materialize(tokens.groupBy("token").count().where("count > 1"))
        with_counts = HotKeys(token_counts).join(
            tokens, token_counts, "token", spread_by="set_id"
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
        ordered = (
            with_counts.repartition("set_id")
            .groupBy("set_id", "size")
            .agg(rarest_first.alias("shared"))
        )

        # Prefix length, excluding the positions taken by singleton tokens.
        prefix_len = (
            F.size("shared") - self._similarity.least_overlap(F.col("size")) + 1
        ).cast("int")

        def build_hash_prefix(seed: int) -> Column:
            return F.slice(
                F.sort_array(
                    F.transform("shared", lambda t: F.xxhash64(F.lit(seed), t))
                ),
                1,
                prefix_len,
            )

        hash_prefixes = F.array(
            *map(build_hash_prefix, range(self._similarity.hash_orders))
        )
        prefix_cols = {
            "prefix": F.slice("shared", 1, prefix_len),
            "hash_prefixes": hash_prefixes,
        }
        return ordered.where(prefix_len > 0).withColumns(prefix_cols)

    def postings(self) -> DataFrame:
        """Return one row per set and prefix token. `rest` is the length of the suffix starting at that token."""
        n_shared = F.size("prefix") + self._similarity.least_overlap(F.col("size")) - 1
        sets = self.sets.select("set_id", "size", "prefix", n_shared.alias("n_shared"))
        exploded = sets.select(
            "set_id", "size", "n_shared", F.posexplode("prefix").alias("place", "token")
        )
        return exploded.selectExpr(
            "token",
            "set_id",
            "size",
            "n_shared - place AS rest",
            "size - n_shared AS private",
        )

    def pairs_with_leaders(self) -> DataFrame:
        """Pair each posting with its token's leader: the set with the fewest singletons, then fewest rarer tokens."""
        postings = self.postings()
        sort_key = F.struct(
            "private",
            (F.col("size") - F.col("rest")).alias("rarer"),
            "set_id",
            "size",
            "rest",
        )
        leaders = postings.groupBy("token").agg(
            F.min(sort_key).alias("other"), F.count("*").alias("rows")
        )
        leaders = materialize(leaders.where("rows > 1"))
        return self._candidates(
            HotKeys(leaders.select("token", "rows")).join(
                postings, leaders, "token", "set_id"
            )
        )

    def pairs_across(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs from different `group`s. A token's largest group is never self-joined."""
        token_stats = materialize(
            postings.groupBy("token", "group")
            .agg(
                F.count("*").alias("rows"),
                F.min("size").alias("least_size"),
                F.max("size").alias("most_size"),
            )
            .groupBy("token")
            .agg(
                F.sum("rows").alias("total"),
                F.max(F.struct("rows", "group")).alias("largest"),
                F.min("least_size").alias("least_size"),
                F.max("most_size").alias("most_size"),
            )
            .where("total > largest.rows")
        )
        enriched = HotKeys(token_stats.select("token", "total")).join(
            postings, token_stats, "token", spread_by="set_id"
        )
        # Each posting probes only the set sizes its suffix is long enough to match, in buckets one percent wide.
        percent = self._similarity.percent
        min_size = F.greatest(
            "least_size", self._similarity.least_overlap(F.col("size"))
        )
        max_size = F.least(
            "most_size",
            F.floor(F.col("rest") * (100 + percent) / percent) - F.col("size"),
        )
        eligible = materialize(enriched.where(min_size <= max_size))

        def to_size_bucket(size: Column | str) -> Column:
            return F.floor(100 * F.log(size))

        join_key = F.struct("token", "size_class").alias("key")
        probe_bucket = F.explode(
            F.sequence(to_size_bucket(min_size), to_size_bucket(max_size))
        )
        probes = eligible.where("group != largest.group").withColumn(
            "size_class", probe_bucket
        )
        indexed = eligible.withColumn("size_class", to_size_bucket("size"))
        cols = ["set_id", "size", "rest", "group"]
        joined = tiled_join(
            probes.select(join_key, *cols),
            indexed.select(join_key, F.struct(*cols).alias("other")),
            "key",
        )
        return self._candidates(joined.where("group != other.group"))

    def _candidates(self, joined: DataFrame) -> DataFrame:
        """Apply the positional filter: the shorter suffix from the first common token bounds the overlap."""
        can_match = self._similarity.suffices(
            F.least("rest", "other.rest"), F.col("size"), F.col("other.size")
        )
        pairs = joined.where(can_match).selectExpr(
            "least(set_id, other.set_id) a", "greatest(set_id, other.set_id) b"
        )
        return materialize(pairs.where("a < b").distinct())

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Return the matching candidates. Full sets are joined only for pairs that pass every hash prefix filter."""
        hot_keys = HotKeys(
            candidates.select(F.explode(F.array("a", "b")).alias("set_id"))
            .groupBy("set_id")
            .count()
        )

        def join_set_columns(pairs: DataFrame, *columns: str) -> DataFrame:
            for side, other_side in ("ab", "ba"):
                lookup = self.sets.select(
                    F.col("set_id").alias(side), F.struct(*columns).alias(f"of_{side}")
                )
                pairs = hot_keys.join(pairs, lookup, side, spread_by=other_side)
            return pairs

        prefixes_overlap = F.zip_with(
            "of_a.hash_prefixes",
            "of_b.hash_prefixes",
            lambda a, b: F.arrays_overlap(a, b),
        )
        filtered = (
            join_set_columns(candidates, "hash_prefixes")
            .where(F.array_min(prefixes_overlap))
            .select("a", "b")
        )
        overlap = F.size(F.array_intersect("of_a.shared", "of_b.shared")).alias(
            "overlap"
        )
        size_cols = [F.col(f"of_{side}.size").alias(f"size_{side}") for side in "ab"]
        with_overlap = materialize(
            join_set_columns(filtered, "size", "shared").select(
                "a", "b", overlap, *size_cols
            )
        )
        matches = with_overlap.where(
            self._similarity.suffices(
                F.col("overlap"), F.col("size_a"), F.col("size_b")
            )
        )
        return matches.selectExpr(
            "a", "b", "overlap / (size_a + size_b - overlap) AS jaccard"
        )


def _extract_low_hashes(
    batches: Iterable[pa.RecordBatch], width: int, share: float
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = _hash_shingles(batch["text"], width)
        low_hashes = sets.where(sets.values <= int(share * 2**64) - 2**63 - 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sets.lengths,
                "tokens": low_hashes.to_arrow(),
            }
        )


def _extract_full_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = _hash_shingles(batch["text"], width)
        digests = [
            hashlib.blake2b(tokens, digest_size=16).digest() for tokens in sets.split()
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "size": sets.lengths,
            "digest": digests,
            "tokens": sets.to_arrow(),
        }
        yield pa.record_batch(columns)


def _hash_shingles(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingle hashes in ascending order."""
    words, vocabulary = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than `width` words still yields a shingle.
    positions = np.arange(len(words.values)) + words.rows() * width
    hashes = np.zeros(len(words.values) + (len(texts) + 1) * width, np.uint64)
    hashes[positions] = hash_strings(vocabulary)[words.values]
    factors = splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    tokens = sum(
        hashes[shift : shift - width] * factor for shift, factor in enumerate(factors)
    ).view(np.int64)

    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    starts = words.bounds[:-1] + np.arange(len(texts)) * width
    sorted_tokens = np.concatenate(
        [np.sort(tokens[start : start + count]) for start, count in zip(starts, counts)]
    )
    offsets = lengths_to_offsets(counts)
    is_first_occurrence = sorted_tokens != np.roll(sorted_tokens, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return Ragged(sorted_tokens, offsets).where(is_first_occurrence)
