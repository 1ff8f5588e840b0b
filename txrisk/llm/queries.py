"""Predefined corpus reports. Each takes `(spark, data_dir)` and runs over the full `documents` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, crc32

from txrisk.functions.sql import literal
from txrisk.llm.bpe import BpeTokenizer
from txrisk.llm.columns import word_count
from txrisk.llm.compression_bands import assess_quality, tighten_rules
from txrisk.llm.jaccard import JaccardJoin, Similarity
from txrisk.llm.licenses import scan_licenses
from txrisk.llm.mixing import mix_sources, plain_text_weight
from txrisk.llm.pii import Tagger, find_personal_data, labelled_examples
from txrisk.llm.pii.patterns import PII_KINDS
from txrisk.llm.toxicity import ToxicityModel
from txrisk.operators.joins import Lookup
from txrisk.operators.numbering import with_row_number
from txrisk.session import materialize
from txrisk.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and `text` from the `documents` table."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign `weights` round-robin to the distinct sources, sorted by code point with nulls last."""
    sources = docs.selectExpr("source", "source IS NULL AS is_null").distinct()
    numbered = with_row_number(sources, ["is_null", "source"], "place")
    return numbered.selectExpr(
        "source", f"{literal(weights)}[int(place % {len(weights)})] AS weight"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    text = col("text")
    metrics = word_count(text).alias("size"), plain_text_weight(text).alias("quality")
    docs = materialize(
        read_table(spark, data_dir, "documents").select("doc_id", "source", *metrics)
    )
    mixed = mix_sources(docs, assign_cyclic_weights(docs), col("size"), col("quality"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's primary license and all license matches, formatted as `identifier:start:end`."""
    return scan_licenses(read_texts(spark, data_dir)).selectExpr(
        "* EXCEPT (text, license_matches)",
        "bigint(size(license_matches)) AS n_matches",
        "array_join(transform(license_matches, m -> concat_ws(':', m.license, m.start, m.`end`)), ',') AS matches",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word statistics, compression ratios and whether it passes corpus-tuned thresholds."""
    docs = read_texts(spark, data_dir)
    return assess_quality(docs, tighten_rules(docs)).drop("text")


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with checksums of its token ids and of the decoded text."""
    tokenizer = BpeTokenizer(spark)
    checksums = tokenizer.checksums(tokenizer.encode(col("text")))
    return (
        read_texts(spark, data_dir)
        .select("doc_id", checksums.alias("checksums"))
        .select("doc_id", "checksums.*")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a 90% Jaccard threshold on three-word shingles."""
    return JaccardJoin(
        read_texts(spark, data_dir), Similarity(shingle_words=3, percent=90)
    ).components()


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as `kind:start:end`, with counts and a hash of the pattern-only matches."""

    def format_spans_expr(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.`end`)), ',')"

    docs = read_texts(spark, data_dir)
    return find_personal_data(docs, Tagger.fit(labelled_examples(docs))).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(pattern_spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({format_spans_expr('pattern_spans')}, 256) AS base_sha256",
        f"{format_spans_expr('spans')} AS spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model and score every document.

    A third of the ids are held out: neither their labels nor their texts are used for training. In the training
    split, documents labelled toxic are the positives; non-toxic labels are only used to estimate the class prior.
    """
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(
        ~is_held_out & col("toxic").isin(0, 1)
    )
    unlabelled = docs.filter(~is_held_out)
    positives = Lookup.of(labels.filter("toxic = 1").select("doc_id")).join_to(
        unlabelled, "doc_id", "left_semi"
    )
    model = ToxicityModel.fit(
        positives, unlabelled, prior=labels.agg(avg("toxic")).first()[0] or 0.0
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
