"""PII detection: regexes find candidate spans, validators confirm them, and context words adjust the score.

Detection is a single projection of built-in functions with no shuffle. Unbounded quantifiers are
possessive or anchored to the start of a run, so adversarial input takes linear time and cannot
overflow the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcast.llm.corpus import select_id_and_text
from nearcast.llm.spans import find_all, let

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35

# Checksum lookup tables: the digit sum of each doubled digit (Luhn), and the check letter for each Spanish DNI remainder.
_LUHN_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    A match of `pattern` that passes the `confirm` validator gets the base `score`. Context words matching
    `supports` raise the score and those matching `doubts` lower it; both are regex alternations. If
    `always` is set, matches bypass the minimum score. Texts that do not match the `needs` prefilter are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supports: str
    doubts: str = "example|sample|dummy"
    always: bool = False
    needs: str = "[0-9]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(
        F.split(digits, ""), lambda digit, i: term_fn(digit.cast("int"), i)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def _mod_97(characters: Column) -> Column:
    """Compute an arbitrarily long number modulo 97, mapping the letters A-Z to 10-35."""
    values = F.transform(
        F.split(characters, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return F.aggregate(
        values,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        return F.when(position % 2 == 1, F.lit(_LUHN_DOUBLED)[digit]).otherwise(digit)

    return let(
        _extract_digits(value),
        lambda d: F.length(d).between(14, 19)
        & (_digit_sum(F.reverse(d), luhn_term) % 10 == 0),
    )


def _is_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_ipv6(value: Column) -> Column:
    n_groups = F.regexp_count(value, F.lit("[^:]+"))
    n_double_colons = F.regexp_count(value, F.lit("::"))
    return ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.length(rotated).between(15, 34) & (_mod_97(rotated) == 1)


def _is_french_insurance_number(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda d: 97 - _mod_97(F.substring(d, 1, 13))
        == F.substring(d, 14, 2).cast("int"),
    )


def _is_spanish_id(value: Column) -> Column:
    remainder = F.substring(value, 1, 8).cast("int") % 23
    return F.substring(F.lit(_DNI_LETTERS), remainder + 1, 1) == F.substring(
        value, -1, 1
    )


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def _is_routing_number(value: Column) -> Column:
    return (
        _digit_sum(
            value, lambda digit, position: digit * F.lit([3, 7, 1])[position % 3]
        )
        % 10
        == 0
    )


_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono|móvil"
)
_NEGATIVE_CONTEXT_WORDS = "order|invoice|tracking|serial|isbn|example"

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.8,
        supports="email|mail|mailto|contact|write|courriel|correo|kontakt",
        always=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        0.6,
        supports="ip|ipv4|address|host|server|client|login",
        doubts="version|release|build|section|chapter",
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.65,
        supports="card|credit|debit|visa|mastercard|amex|cvv|expires|kreditkarte|carte|tarjeta",
        doubts=_NEGATIVE_CONTEXT_WORDS,
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.65,
        _PHONE_CONTEXT_WORDS,
        _NEGATIVE_CONTEXT_WORDS,
        always=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}(?: (?![A-Z]{1,4}\b)[A-Z0-9]{1,4}){1,6})\b",
        _is_iban,
        0.85,
        supports="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        _is_ipv6,
        0.6,
        supports="ip|ipv6|address|host|server|client|login",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+][ (.-]{0,2})(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        _is_phone,
        0.3,
        supports=_PHONE_CONTEXT_WORDS,
        doubts=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "us_ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        0.4,
        supports="ssn|social security|taxpayer",
        doubts=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "us_routing",
        r"\b[0-9]{9}\b",
        _is_routing_number,
        0.2,
        "routing|aba|wire",
        _NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "fr_nir",
        r"\b[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
        _is_french_insurance_number,
        0.4,
        supports="nir|insee|sécurité sociale|sécu",
    ),
    Recognizer(
        "es_dni",
        r"\b[0-9]{8}-?[A-Z]\b",
        _is_spanish_id,
        0.5,
        "dni|nif|documento",
        _NEGATIVE_CONTEXT_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Detect PII and return `doc_id` and `spans`, an array of `kind`, `start`, `end`, `value` and `score` (0 to 1).

    Offsets are zero-based code point positions, with an exclusive end. Spans are sorted by start, with
    ties broken by the order of `recognizers`. Spans of the same kind never overlap; spans of different
    kinds may. A match that fails validation is dropped entirely.

    Returns one row per input row, including rows with null or duplicate ids. Null or empty texts have
    no spans, and long texts are not truncated. Other columns are ignored. Empty input returns no rows.
    """
    text = F.col("text")
    prefilters = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))

    def apply_recognizers(prefilter_hits: Column) -> Column:
        span_arrays = [
            F.when(
                prefilter_hits[prefilters.index(recognizer.needs)],
                _find_spans(text, recognizer, rank, min_score),
            ).otherwise(F.array())
            for rank, recognizer in enumerate(recognizers)
        ]
        return F.sort_array(F.concat(*span_arrays))

    detections = let(F.array(*map(text.rlike, prefilters)), apply_recognizers)
    return select_id_and_text(docs).select("doc_id", detections["span"].alias("spans"))


def _find_spans(
    text: Column, recognizer: Recognizer, rank: int, min_score: float
) -> Column:
    """Return the spans reported by one recognizer, each wrapped in a struct with leading sort keys."""

    def score_match(match: Column) -> Column:
        context_sign = _has_context_word(match, recognizer.supports).cast(
            "int"
        ) - _has_context_word(match, recognizer.doubts).cast("int")
        score = F.round(
            F.greatest(
                F.least(recognizer.score + CONTEXT_WEIGHT * context_sign, F.lit(1.0)),
                F.lit(0.0),
            ),
            2,
        )
        match_fields = [match[name].alias(name) for name in ("start", "end", "value")]
        span = F.struct(
            F.lit(recognizer.kind).alias("kind"), *match_fields, score.alias("score")
        )
        return F.struct(
            match["start"].alias("start"), F.lit(rank).alias("rank"), span.alias("span")
        )

    candidates = find_all(text, F.lit(recognizer.pattern))
    spans = F.transform(
        F.filter(candidates, lambda match: recognizer.confirm(match["value"])),
        score_match,
    )
    return (
        spans
        if recognizer.always
        else F.filter(spans, lambda detection: detection["span"]["score"] >= min_score)
    )


def _has_context_word(match: Column, words: str) -> Column:
    window_size = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(match["before"], window_size), F.left(match["after"], window_size)
    )
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})")
