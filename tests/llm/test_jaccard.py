"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import pytest

from nearcast.llm import jaccard
from nearcast.llm.jaccard import (
    SimilarityConfig,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.helpers import reference_components, collect_sorted
from tests.llm.samples import (
    documents,
    get_max_text_per_id,
    make_text,
    apply_word_edits,
    number_to_word,
    with_clashing_columns,
)


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def all_links(shingle_sets, threshold_pct):
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        (a, b)
        for a, b, n in overlaps
        if n
        and 100 * n >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]


def make_corpus(seed):
    """Build a corpus with near-duplicate clusters above and below the similarity threshold.

    It also contains a transitive chain, a passage shared by a third of the texts, and edge-case rows.
    """
    rng, texts = Random(seed), []
    for length in (12, 40, 40, 90, 200):
        original = make_text(rng, length)
        texts += [
            apply_word_edits(rng, original, rng.randrange(2 + length // 30))
            for _ in range(14)
        ]
    for _ in range(15):
        texts.append(apply_word_edits(rng, texts[-1], 4))
    shared_passage = make_text(rng, 60)
    unique_words = [number_to_word(i) for i in range(7000, 7044)]
    texts += [
        f"{shared_passage} {make_text(rng, rng.randrange(5, 30))}" for _ in range(45)
    ]
    texts += [" ".join(unique_words[:length]) for length in (44, 34, 26)]
    texts += [None, "", " \t", "One", "one\x0b", "one\x1c", "É", "é"]
    texts += ["a b c d", "A\nB  c d", "a b c d e", "x " * 5, "x " * 99]
    long_text = make_text(rng, 60_000)
    texts += [
        long_text,
        apply_word_edits(rng, long_text, 50),
        f"{long_text[:200_000]} {make_text(rng, 30_000)}",
    ]
    rng.shuffle(texts)
    rows = [(7 * i - 50, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[0],
        (rows[1][0], "another text under a known id"),
        (None, shared_passage),
    ]


@pytest.mark.parametrize(("seed", "size"), [(1, "few_partitions"), (2, "as_if_large")])
def test_near_duplicate_groups_match_brute_force(spark, request, seed, size):
    request.getfixturevalue(size)
    rows = make_corpus(seed)
    shingle_sets = {
        doc_id: shingles(text, 5) for doc_id, text in get_max_text_per_id(rows).items()
    }
    components = reference_components(shingle_sets, all_links(shingle_sets, 75))
    actual = collect_sorted(
        find_near_duplicate_groups(with_clashing_columns(documents(spark, rows)))
    )
    assert actual == sorted(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(2, 20, 4), SimilarityConfig(1, 90, 1)],
    ids=str,
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, similarity):
    rows = make_corpus(3)
    shingle_sets = {
        doc_id: shingles(text, similarity.width)
        for doc_id, text in get_max_text_per_id(rows).items()
    }
    set_ids = {
        doc_id: (
            min(i for i in shingle_sets if shingle_sets[i] == shingle_sets[doc_id])
            if shingle_sets[doc_id]
            else doc_id
        )
        for doc_id in shingle_sets
    }
    pairs_df, members_df = find_similar_pairs(documents(spark, rows), similarity)
    assert dict(collect_sorted(members_df, "doc_id", "set_id")) == set_ids
    expected = all_links(
        {i: shingle_sets[i] for i in set_ids.values()}, similarity.percent
    )
    assert collect_sorted(pairs_df) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in expected
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(4)
    verify = jaccard._PrefixIndex.verify
    candidate_counts = []
    original = make_text(rng, 200)

    def count_and_verify(index, pairs_df):
        candidate_counts.append(pairs_df.count())
        return verify(index, pairs_df)

    monkeypatch.setattr(jaccard._PrefixIndex, "verify", count_and_verify)
    docs = documents(
        spark,
        enumerate(
            [original] + [apply_word_edits(rng, original, 4) for _ in range(1500)]
        ),
    )
    assert set(collect_sorted(find_near_duplicate_groups(docs), "component_id")) == {
        (0,)
    }
    assert sum(candidate_counts) < 10 * 1500


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
