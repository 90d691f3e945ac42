"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Two distinct lines have edit distance 1 if and only if deleting a character from one gives the other,
or deleting the same position from both gives the same text. Each line therefore emits hashes of itself
and all its single-character deletions as join keys. Matching pairs are verified by comparing their
texts, and the later line of each pair is removed.

A line has one variant per character, so two exact pruning steps run first. Lines are deduplicated by
a 128-bit digest. Then, since a single edit leaves either the first or the second half of a line intact,
lines that share neither half with another line cannot have a near duplicate and are skipped.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearcast.llm.batches import to_code_points, splitmix64, split_batches
from nearcast.llm.corpus import deduplicate_by_doc_id, select_id_and_text
from nearcast.llm.joins import broadcast_if_small
from nearcast.operators.hot_keys import HotKeys
from nearcast.scratch import materialize

_LINE_KEY = ["doc_id", "line_no"]
_NO_DELETION = -1
_SLICE_BYTES = 256 << 10


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, the original `n_lines`, and the line numbers in `removed_lines`.

    Lines are split on line feeds and numbered from 0. A line is removed if an earlier line, ordered by
    `doc_id` and line number, is within `max_edits` (0 or 1) character insertions, deletions or
    substitutions, even if that earlier line is also removed. Lines are compared in full regardless of
    length. Blank lines are treated as formatting and always kept.

    Null text is treated as empty, which counts as one blank line. Returns one row per id: rows with a
    null id are dropped, and duplicate ids keep the greatest text. Other columns are ignored. Empty
    input returns no rows.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    documents = deduplicate_by_doc_id(select_id_and_text(docs))
    lines = documents.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    digest = F.unhex(F.substring(F.sha2("text", 256), 1, 32)).alias("digest")
    hashed_lines = materialize(
        lines.where(F.col("text").rlike(r"\S")).select(
            *_LINE_KEY, digest, _hash_halves().alias("halves")
        )
    )

    duplicates = materialize(_find_duplicate_lines(hashed_lines))
    if max_edits:
        distinct_lines = hashed_lines.join(
            broadcast_if_small(duplicates), _LINE_KEY, "anti"
        )
        candidates = materialize(
            lines.join(
                broadcast_if_small(materialize(_find_candidate_lines(distinct_lines))),
                _LINE_KEY,
                "semi",
            )
        )
        duplicates = duplicates.union(
            materialize(_find_near_duplicate_lines(candidates))
        )

    duplicates_by_doc = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("line_no")).alias("removed_lines")
    )
    annotated_docs = documents.join(
        broadcast_if_small(duplicates_by_doc, duplicates.count()), "doc_id", "left"
    ).select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return annotated_docs.select(
        "doc_id", text.alias("text"), F.size("lines").alias("n_lines"), "removed_lines"
    )


def _hash_halves() -> Column:
    """Build blocking keys by hashing each half of a line, at full length and at the length after one deletion."""
    keys = []
    for length in (F.length("text"), F.length("text") - 1):
        half_length = F.shiftright(length, 1)
        keys.append(F.xxhash64(F.lit("head"), length, F.left("text", half_length)))
        keys.append(
            F.xxhash64(F.lit("tail"), length, F.right("text", length - half_length))
        )
    return F.array(*keys)


def _find_duplicate_lines(hashed_lines: DataFrame) -> DataFrame:
    """Return the keys of lines that exactly duplicate an earlier line."""
    line_key = F.struct(*_LINE_KEY)
    groups = hashed_lines.groupBy("digest").agg(
        F.min(line_key).alias("first"), F.count("*").alias("rows")
    )
    groups = materialize(groups.where("rows > 1"))
    line_digests = hashed_lines.select("digest", line_key.alias("place"))
    duplicates = HotKeys(groups.select("digest", "rows")).join(
        line_digests, groups, "digest", spread_by="place"
    )
    return duplicates.where("place > first").select("place.*")


def _find_candidate_lines(distinct_lines: DataFrame) -> DataFrame:
    half_hashes = distinct_lines.select(
        F.struct(*_LINE_KEY).alias("place"), F.explode("halves").alias("half")
    )
    shared_hashes = materialize(half_hashes.groupBy("half").count().where("count > 1"))
    return (
        HotKeys(shared_hashes)
        .join(half_hashes, shared_hashes, "half", spread_by="place", how="semi")
        .select("place.*")
        .distinct()
    )


def _find_near_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the keys of lines at edit distance 1 from an earlier line. The input lines must be distinct.

    Each deletion variant is paired with at most two lines: the earliest line with the same deletion,
    and the line equal to the variant. Because the lines are distinct, the number that share a variant
    is bounded by its length times the alphabet size.
    """
    variants = lines.mapInArrow(
        _hash_deletion_variants, "doc_id long, line_no int, cut int, variant long"
    ).repartition("variant")
    variant_id = F.struct(*_LINE_KEY, "cut")
    match_ids = F.array(
        F.min(variant_id).over(Window.partitionBy("variant", "cut")),
        F.min(F.when(F.col("cut") == _NO_DELETION, variant_id)).over(
            Window.partitionBy("variant")
        ),
    )
    matches = variants.select(
        variant_id.alias("own"), match_ids.alias("partners")
    ).selectExpr("own", "explode(partners) other")
    pairs = materialize(
        matches.where("own != other").selectExpr(
            "least(own, other) early", "greatest(own, other) late"
        )
    )

    def get_line_key(side: str) -> Column:
        return F.struct(*[F.col(f"{side}.{name}") for name in _LINE_KEY])

    line_keys = pairs.select(
        F.explode(F.array(get_line_key("early"), get_line_key("late"))).alias("place")
    )
    hot_keys = HotKeys(line_keys.groupBy("place").count())
    texts = lines.select(F.struct(*_LINE_KEY).alias("place"), "text")
    for side, other_side in (("early", "late"), ("late", "early")):
        deletion_pos = F.col(f"{side}.cut")
        variant = F.when(deletion_pos == _NO_DELETION, F.col("text")).otherwise(
            F.overlay("text", F.lit(""), deletion_pos + 1, 1)
        )
        pairs_with_text = hot_keys.join(
            pairs.withColumn("place", get_line_key(side)),
            texts,
            "place",
            spread_by=other_side,
        )
        pairs = pairs_with_text.withColumn(f"{side}_variant", variant).drop("text")
    # Compare the variant texts to rule out hash collisions. This verifies the edit in time linear in the line length.
    return (
        pairs.where("early_variant = late_variant")
        .select("late.doc_id", "late.line_no")
        .distinct()
    )


def _hash_deletion_variants(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash each line and all its single-character deletion variants.

    A text's hash is the sum of its (character, position) hashes, so two prefix sums cover all deletions:
    one for the unshifted characters before the deletion, and one for those after it, shifted left by one.
    """

    def compute_prefix_sums(
        characters: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        terms = splitmix64((positions << 21 | characters).view(np.uint64))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])

    for batch in split_batches(batches, _SLICE_BYTES):
        text = to_code_points(batch["text"])
        line_idx = text.rows()
        char_pos = text.positions()
        starts = text.bounds[:-1]
        ends = text.bounds[1:]
        prefix_sums = compute_prefix_sums(text.values, char_pos + 1)
        shifted_sums = compute_prefix_sums(text.values, char_pos)
        deletion_hashes = (
            prefix_sums[:-1]
            - prefix_sums[starts][line_idx]
            + shifted_sums[ends][line_idx]
            - shifted_sums[1:]
        )
        line_keys = batch.select(_LINE_KEY).take(
            np.concatenate([np.arange(len(batch)), line_idx])
        )
        deletion_positions = np.concatenate(
            [np.full(len(batch), _NO_DELETION), char_pos]
        ).astype(np.int32)
        hashes = np.concatenate(
            [prefix_sums[ends] - prefix_sums[starts], deletion_hashes]
        ).view(np.int64)
        yield line_keys.append_column(
            "cut", pa.array(deletion_positions)
        ).append_column("variant", pa.array(hashes))
