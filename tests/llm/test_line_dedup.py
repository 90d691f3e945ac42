"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from os.path import commonprefix
from random import Random

import pytest

from nearcast.llm.line_dedup import dedup_lines
from tests.llm.samples import (
    documents,
    get_max_text_per_id,
    make_text,
    with_clashing_columns,
)


def is_within_edit_distance(a, b, max_edits):
    if a == b or not max_edits or abs(len(a) - len(b)) > 1:
        return a == b
    pos = len(commonprefix([a, b]))
    return (
        a[pos + 1 :] == b[pos + 1 :]
        or a[pos + 1 :] == b[pos:]
        or a[pos:] == b[pos + 1 :]
    )


def reference_line_dedup(rows, max_edits):
    seen_lines, result = [], []
    for doc_id, text in sorted(get_max_text_per_id(rows).items()):
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            if line.strip(" \t\r\f\v"):
                removed += [line_no] * any(
                    is_within_edit_distance(line, other, max_edits)
                    for other in seen_lines
                )
                seen_lines.append(line)
        retained_lines = [
            line for line_no, line in enumerate(lines) if line_no not in removed
        ]
        result.append((doc_id, "\n".join(retained_lines), len(lines), removed))
    return result


def add_typos(rng, line):
    """Apply up to two random single-character edits to the line."""
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def make_corpus(seed):
    rng = Random(seed)
    lines = ["", " ", "a", "ab", "ba", "aaaa", "abcd", "bcde", "\0"] + [
        make_text(rng, n % 7 + 1) for n in range(150)
    ]
    texts = [
        "\n".join(add_typos(rng, line) for line in rng.choices(lines, k=5))
        for _ in range(90)
    ]
    texts += [f"{text}\nfollow us\n" for text in texts[:30]]
    long_line = make_text(rng, 25_000)
    texts += [
        None,
        "",
        long_line,
        f"{long_line}!",
        f"?{long_line}?",
        f"{long_line[:999]}#{long_line[1000:]}",
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 40, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[0],
        (rows[1][0], "another text under a known id"),
        (None, "follow us"),
    ]


@pytest.mark.parametrize(
    ("seed", "edits", "size"),
    [(1, 1, "scattered"), (2, 1, "as_if_large"), (3, 0, "scattered")],
)
def test_removed_lines_match_brute_force(spark, request, seed, edits, size):
    request.getfixturevalue(size)
    rows = make_corpus(seed)
    actual = dedup_lines(with_clashing_columns(documents(spark, rows)), edits).collect()
    assert sorted(map(tuple, actual)) == reference_line_dedup(rows, edits)


def test_keeps_lines_two_edits_apart_despite_shared_deletion_variant(spark):
    actual = dedup_lines(
        documents(spark, [(1, "same start, xyz\nsame start, yzx\nsame start, yz")])
    ).first()
    assert actual.removed_lines == [2]


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
