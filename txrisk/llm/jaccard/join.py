"""Find similar document pairs and their connected components, and drop near duplicates."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, min_by, shiftrightunsigned, struct, to_json

from txrisk.frames import aggregate
from txrisk.functions.sql import quote
from txrisk.llm.columns import with_text_features, unique_column_name, with_lookup
from txrisk.llm.jaccard.components import connected_components
from txrisk.llm.jaccard.matrix import find_links
from txrisk.llm.jaccard.shingles import Similarity, min_hashes
from txrisk.operators.joins import Lookup
from txrisk.session import materialize

_N_MIN_HASHES = 4

# Number of tokens to screen, as a multiple of the most unshared tokens a set can have and still meet the threshold.
_SCREENING_MARGIN = 2
_COLLISION_BITS = 6


class JaccardJoin:
    """Exact Jaccard similarity self-join over documents with integer ids.

    Documents with identical shingle sets form an equivalence class, represented by its minimum id. Classes that
    provably match no other are pruned, and the rest are searched using a token-group matrix with about `group_size`
    sets per group. Buckets, matches and candidates are never capped; the only approximation is that shingles are
    64-bit hashes.

    A text that is null, empty or has no words yields an empty set, which matches nothing, not even its duplicates.
    The threshold is inclusive. Rows with a null id are excluded from matching. Rows with the same id, such as
    duplicate rows, form one node with the edges of all their texts. Other columns are ignored, and empty input
    produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        group_size: int = 256,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        self._similarity = similarity
        self._group_size = group_size
        self._texts = docs.selectExpr(
            f"bigint({quote(id_column)}) AS doc_id", f"{quote(text_column)} AS text"
        )
        self._outlines = with_text_features(
            self._texts,
            "text",
            partial(_summarize_token_sets, similarity),
            "n_shingles long, digest binary, screened array<long>",
        )
        self._profiles = materialize(
            self._outlines.select("doc_id", "n_shingles", "digest")
        )
        valid_profiles = self._profiles.filter("doc_id IS NOT NULL AND n_shingles > 0")
        self._classes = materialize(
            aggregate(
                valid_profiles,
                ["digest", "n_shingles"],
                class_id="min(doc_id)",
                last_id="max(doc_id)",
            )
        )
        duplicate_classes = self._classes.filter("class_id < last_id")
        self._classes_with_copies = Lookup.measured(
            duplicate_classes.select("digest", "class_id")
        )

    def classes(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `class_id` (the minimum id with the same set) for each input row."""
        return self._with_class(self._profiles).drop("digest")

    def class_links(self) -> DataFrame:
        """Return all pairs of similar classes, with their ids in `low` and `high`."""
        return find_links(
            self._linkable_sets(), self._similarity, self._group_size, spanning=False
        ).distinct()

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the minimum reachable id) for each input row."""
        edges = find_links(
            self._linkable_sets(), self._similarity, self._group_size, spanning=True
        )
        duplicates = (
            self.classes().filter("class_id < doc_id").select("class_id", "doc_id")
        )
        labels = Lookup.measured(
            connected_components(edges.union(duplicates)).withColumnRenamed(
                "node", "doc_id"
            )
        )
        labelled = labels.join_to(self._profiles, "doc_id")
        return labelled.selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )

    def _with_class(self, df: DataFrame) -> DataFrame:
        class_id = expr("IF(doc_id IS NULL, NULL, coalesce(class_id, doc_id))")
        return self._classes_with_copies.join_to(df, "digest").withColumn(
            "class_id", class_id
        )

    def _linkable_sets(self) -> DataFrame:
        """Return the token sets of classes that may have a match, as `set_id`, `tokens` and `min_hashes`.

        A class is pruned if it has more tokens unique to it than the threshold allows. For most classes, screening
        a fixed range of hash values is enough to prove this, so their full sets are never stored or shuffled.
        """
        # Truncate tokens to the bits needed for the token count. A collision only makes a unique token look shared.
        n_tokens = (
            aggregate(self._classes, [], n="coalesce(sum(n_shingles), 0)").first().n
        )
        dropped_bits = max(64 - n_tokens.bit_length() - _COLLISION_BITS, 0)
        postings = self._with_class(self._outlines).selectExpr(
            "class_id", "explode(screened) AS token"
        )
        postings = postings.withColumn(
            "token", shiftrightunsigned("token", dropped_bits)
        )
        token_classes = aggregate(
            postings, ["token"], class_id="min(class_id)", other="max(class_id)"
        )
        unique_counts = aggregate(
            token_classes.filter("class_id = other"), ["class_id"], n_private="count(*)"
        )
        can_meet_threshold = f"100 * (size - coalesce(n_private, 0)) >= {self._similarity.percent} * size"
        candidates = (
            aggregate(
                self._classes, ["class_id"], size="min(n_shingles)", n_texts="count(*)"
            )
            .join(unique_counts, "class_id", "left")
            .filter(f"n_texts > 1 OR {can_meet_threshold}")
        )
        texts = Lookup.of(candidates.selectExpr("class_id AS doc_id")).join_to(
            self._texts, "doc_id", "left_semi"
        )
        schema = "tokens array<long>, min_hashes array<long>"
        sets = with_text_features(
            texts.distinct(),
            "text",
            partial(_compute_token_sets, self._similarity),
            schema,
        )
        return materialize(
            sets.filter("size(tokens) > 0").selectExpr(
                "doc_id AS set_id", "tokens", "min_hashes"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum id in each connected component, with all its columns.

    Ties on that id are broken by row content. Rows with a null id or no words are always kept.
    """
    components = JaccardJoin(
        docs, similarity, id_column=id_column, text_column=text_column
    ).components()
    id_stats = aggregate(
        components,
        ["doc_id"],
        is_first="bool_and(doc_id = component_id)",
        n_rows="count(*)",
    )
    dup_col = unique_column_name(docs, "duplicate")
    flagged = with_lookup(
        docs,
        col(quote(id_column)),
        id_stats.filter("NOT is_first OR n_rows > 1"),
        dup_col,
    )
    row = struct(*map(quote, docs.columns))
    deduped = (
        flagged.filter(col(dup_col).is_first)
        .groupBy(dup_col)
        .agg(min_by(row, to_json(row)).alias("row"))
    )
    return (
        flagged.filter(col(dup_col).isNull())
        .drop(dup_col)
        .union(deduped.select("row.*"))
    )


def _summarize_token_sets(
    similarity: Similarity, texts: Sequence[bytes]
) -> Iterator[tuple]:
    """Yield each token set's size, 128-bit digest and tokens within the screened hash range."""
    screened_fraction = _SCREENING_MARGIN * (100 - similarity.percent) / 100
    range_end = np.int64(min(int(screened_fraction * 2**64), 2**64 - 1) - 2**63)
    for tokens in map(similarity.tokens, texts):
        yield len(tokens), xxhash.xxh3_128_digest(tokens), tokens[
            : tokens.searchsorted(range_end)
        ]


def _compute_token_sets(
    similarity: Similarity, texts: Sequence[bytes]
) -> Iterator[tuple]:
    for tokens in map(similarity.tokens, texts):
        yield tokens, min_hashes(tokens, _N_MIN_HASHES) if len(tokens) else []
