"""From raw documents to token ids: filter, de-duplicate, redact, mix and encode.

Each stage is a function of `(spark, docs, sf_dir)` that processes the full output of the previous stage. All but the
last return the columns of the `documents` table. Every stage reads texts without truncation, drops extra columns
regardless of their names, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from txrisk.llm.bpe import BpeTokenizer
from txrisk.llm.columns import word_count
from txrisk.llm.compression_bands import assess_quality, tighten_rules
from txrisk.llm.jaccard import drop_near_duplicates
from txrisk.llm.mixing import mix_sources, plain_text_weight, explode_copies
from txrisk.llm.pii import Tagger, labelled_examples, redact_personal_data
from txrisk.llm.queries import assign_cyclic_weights
from txrisk.session import build_session, new_work_folder
from txrisk.sources.tables import read_table, write_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or have an atypical compression ratio for this corpus.

    Null and empty texts are dropped; nulls in other columns have no effect. Duplicate rows are all kept or all dropped.
    """
    return (
        assess_quality(docs, tighten_rules(docs))
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity of at least 80% on five-word shingles).

    Duplicate rows collapse to one. Rows with a null id or no words belong to no cluster and are kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as "[EMAIL]" and recompute `n_chars`.

    All rows are kept, including duplicates. Null text becomes an empty string; nulls in other columns pass through.
    """
    redacted_df = redact_personal_data(docs, Tagger.fit(labelled_examples(docs)))
    return redacted_df.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights 1, 2, 3, 1, ... (null source last), preserving the total word count.

    Each row appears at most three times and keeps its original id. Null and empty texts count as zero words.
    Duplicate rows all count toward the totals and are sampled together.
    """
    text = col("text")
    mixed_df = mix_sources(
        docs, assign_cyclic_weights(docs), word_count(text), plain_text_weight(text)
    )
    return explode_copies(mixed_df).select(DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute `token_ids` and `n_tokens` for every row, including duplicates. Null and empty texts yield no tokens."""
    token_ids = BpeTokenizer(spark).encode(col("text"))
    encoded_df = docs.select("doc_id", "lang", "source", token_ids.alias("token_ids"))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("pii", redact),
    ("mix_sources", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir`.

    Each result is written as Parquet under its stage name, in `output` or, by default, the cluster's shared directory.
    """
    output_dir = output or new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for each stage's result"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data, arguments.output)
