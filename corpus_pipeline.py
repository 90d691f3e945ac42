"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is
the directory of corpus tables. All stages but the last preserve their input columns, including extra
columns of any name. Every stage treats null text as empty, never truncates text, and returns no rows
for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from nearcast.llm import queries
from nearcast.llm.exact_dedup import drop_exact_duplicates
from nearcast.llm.jaccard import drop_near_duplicates
from nearcast.llm.mixing import mix
from nearcast.llm.packing import pack
from nearcast.llm.toxicity import drop_toxic
from nearcast.scratch import materialize_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents in `sf_dir`.

    Only the text is scored, so duplicate rows get the same result and nulls in other columns are ignored.
    """
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id. Null ids rank last."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold 0.75 on five-word shingles).

    Rows with no words or a null id are kept. For duplicate ids, the maximum text is used.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights; copies keep their id.

    A null source is treated as its own source. Rows with no words or a null id are dropped. For
    duplicate ids, the maximum text is used.
    """
    return mix(docs, queries.cyclic_weight)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 4096-token sequence.

    All rows are packed, including duplicates and null ids. Empty text yields only the end token.
    """
    return pack(queries.tokenize_with_checksums(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet.

    Once a stage's output is written, its intermediate tables and the previous output are deleted. The
    scratch directory therefore holds two results at a time rather than one copy of the corpus per stage.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return queries.read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
