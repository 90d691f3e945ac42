"""License detection with prioritized signature rules.

Each text is normalized to lowercase words separated by single spaces. A rule is evaluated only if
all its keywords appear in the text, so most texts need no regex other than the tokenization pattern.
Overlapping detections are then resolved by priority and containment. The scan is a single projection
of built-in functions with no shuffle; the rules are one array literal, regardless of their number.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcast.llm.corpus import select_id_and_text
from nearcast.llm.license_rules import RULES, WORDING, Rule
from nearcast.llm.spans import find_all, let, running

# Matches digits, lowercase letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_SCHEMA = "array<struct<rule int, label string, priority int, keywords array<string>, pattern string>>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan documents for licenses and return `doc_id`, `n_words`, `detections`, `labels` and `score`.

    Each detection has a `rule` (an index into `rules`), `label`, `priority`, zero-based word offsets
    `start` and `end` (exclusive), and a `suppressed` flag. A detection is suppressed if it overlaps an
    unsuppressed detection of higher priority or is contained in one of equal priority. Ties on span
    and priority go to the earlier rule. `labels` holds the sorted, distinct labels of the unsuppressed
    detections. `score` is their highest priority divided by the maximum possible, or 0 if there are none.

    Returns one row per input row, including rows with null or duplicate ids. Null or empty texts have
    no words, and long texts are not truncated. Other columns are ignored. Empty input returns no rows.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    scanned = (
        select_id_and_text(docs)
        .select("doc_id", words.alias("words"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _resolve_overlaps(
                _match_rules(F.col("words"), rules), {rule.priority for rule in rules}
            ).alias("detections"),
        )
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return scanned.withColumns(
        {
            "labels": F.sort_array(F.array_distinct(unsuppressed["label"])),
            "score": F.zeroifnull(F.array_max(unsuppressed["priority"])) / WORDING,
        }
    )


def _match_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches of rules that pass the keyword filter, sorted by start, descending length and rule index."""
    rule_records = [
        rule._asdict()
        | {"rule": index, "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])"}
        for index, rule in enumerate(rules)
    ]
    keywords = _typed_literal(
        sorted({keyword for rule in rules for keyword in rule.keywords}),
        "array<string>",
    )

    def apply_rule(text: Column, rule: Column) -> Column:
        return F.transform(
            find_all(text, rule["pattern"], measure=_count_spaces),
            lambda match: F.struct(
                match["start"].alias("start"),
                (-match["end"]).alias("longest_first"),
                *[rule[name].alias(name) for name in ("rule", "label", "priority")],
                (match["end"] + 1).alias("end"),
                F.lit(False).alias("suppressed"),
            ),
        )

    def apply_rules(candidates: Column) -> Column:
        matches = let(
            F.array_join(words, " "),
            lambda text: F.transform(candidates, lambda rule: apply_rule(text, rule)),
        )
        return F.when(
            F.size(candidates) > 0, F.sort_array(F.flatten(matches))
        ).otherwise(F.array())

    def prefilter_rules(found_keywords: Column) -> Column:
        def has_all_keywords(rule: Column) -> Column:
            return F.forall(
                rule["keywords"],
                lambda keyword: F.array_contains(found_keywords, keyword),
            )

        return F.when(
            F.size(found_keywords) > 0,
            F.filter(_typed_literal(rule_records, _RULES_SCHEMA), has_all_keywords),
        ).otherwise(F.array())

    detections = let(
        let(F.array_intersect(words, keywords), prefilter_rules), apply_rules
    )
    return F.transform(
        detections, lambda detection: detection.dropFields("longest_first")
    )


def _resolve_overlaps(detections: Column, priorities: set[int]) -> Column:
    """Suppress overlapping detections one priority at a time, highest first. Two sweeps avoid a pairwise comparison."""

    def suppress_by_priority(acc: Column, priority: Column) -> Column:
        def get_unsuppressed(field: str) -> Column:
            return F.transform(
                acc,
                lambda d: F.when(
                    (d["priority"] == priority) & ~d["suppressed"], d[field]
                ),
            )

        def mark_suppressed(sweeps: Column) -> Column:
            def update_detection(detection: Column, i: Column) -> Column:
                last_end = F.get(sweeps[0], i - 1)
                next_start = F.get(sweeps[1], i + 1)
                is_contained = (detection["priority"] == priority) & (
                    last_end >= detection["end"]
                )
                is_outranked = (detection["priority"] < priority) & (
                    (last_end > detection["start"]) | (next_start < detection["end"])
                )
                return detection.withField(
                    "suppressed",
                    detection["suppressed"]
                    | (is_contained | is_outranked).eqNullSafe(True),
                )

            return F.transform(acc, update_detection)

        last_ends = running(get_unsuppressed("end"), F.greatest)
        next_starts = F.reverse(running(F.reverse(get_unsuppressed("start")), F.least))
        return F.when(
            F.size(acc) > 1, let(F.array(last_ends, next_starts), mark_suppressed)
        ).otherwise(acc)

    return F.aggregate(
        F.lit(sorted(priorities, reverse=True)), detections, suppress_by_priority
    )


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
