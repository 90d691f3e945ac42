"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus some that need quoting.
CLASHING_COLUMNS = (
    "score size row _row count key copy copies digest checksum token tokens spans words labels label lines line_no "
    "length piece offset sequence_id ids set_id group component_id kept target draw rank vector _part a.b `c`"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples; omitted trailing values are null."""
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in CLASHING_COLUMNS])


def make_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random alphabetic words with a skewed frequency distribution."""
    return " ".join(
        number_to_word(int(vocabulary ** rng.random())) for _ in range(num_words)
    )


def number_to_word(number: int) -> str:
    return "".join(
        "bcdfghklmn"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(number)
    )


def apply_word_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [number_to_word(rng.randrange(30))]
    return " ".join(words)


def get_max_text_per_id(rows: Iterable[tuple]) -> dict[int, str]:
    texts: dict[int, str] = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return texts


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_one_native_projection(df: DataFrame) -> None:
    assert not [
        node
        for node in ("Python", "InArrow", "Pandas", "Exchange")
        if node in get_physical_plan(df)
    ]
