"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic) and `embeddings`
(vec_id, embedding). Queries that can be expressed in SQL are followed by an equivalent DuckDB query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcast.llm.exact_dedup import mark_exact_duplicates
from nearcast.llm.jaccard import find_near_duplicate_groups
from nearcast.llm.language import fit_language_filters, identify_languages
from nearcast.llm.license_rules import PLAIN_NAME_RULES, RULES
from nearcast.llm.licenses import scan_licenses
from nearcast.llm.line_dedup import dedup_lines
from nearcast.llm.mixing import plan_mix
from nearcast.llm.packing import pack
from nearcast.llm.pii import RECOGNIZERS, detect_pii
from nearcast.llm.search import quantize, top_inner_products
from nearcast.llm.tokens import tokenize_into_pieces
from nearcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest for the always-reported kinds."""
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.always]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("top_score"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents and flagging the rest as `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    predictions = identify_languages(
        docs, fit_language_filters(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
                   FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes sa ON sa.doc_id = a JOIN sizes sb ON sb.doc_id = b
    WHERE 100 * common >= 75 * (sa.n + sb.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. Matches of the four plain-name rules (`base`) count even when suppressed."""
    base_rule_ids = [RULES.index(rule) for rule in PLAIN_NAME_RULES]
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scanned.withColumn(
        "base",
        F.filter("detections", lambda detection: detection["rule"].isin(base_rule_ids)),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(F.concat("base.label", "labels")).alias("labels"),
        "score",
        format_labels(F.col("labels")).alias("resolved_labels"),
    )


def cyclic_weight(source: Column, position: Column) -> Column:
    """Assign repeating weights of 1, 2, 3 to sources in name order."""
    return position % 3 + 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a corpus-sized mix with at most three copies per document."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), cyclic_weight)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of token ids, each with a checksum. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_LENGTH, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4096-token training sequences and return each piece's sequence id and offset."""
    return pack(
        tokenize_with_checksums(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_LENGTH,
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, return the top 20 other embeddings by inner product after quantization."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors, is_query=F.col("vec_id") % 20 == 0, k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line in the corpus from each document."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    removed_line_nos = F.array_join(F.col("removed_lines").cast("array<string>"), ",")
    return deduplicated.withColumns(
        {"n_removed": F.size("removed_lines"), "removed_lines": removed_line_nos}
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the document with the same text and the largest id."""
    marked = mark_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on four fifths of the labelled documents."""
    labels = read_table(spark, data_dir, "labels").where(_assign_fold(5) != 0)
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels of `held_out` documents are excluded from training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
