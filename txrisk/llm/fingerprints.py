"""I-Match document fingerprints, implemented with built-in DataFrame functions only.

Very common and very rare terms do little to identify a document. I-Match keeps the terms within an inverse document
frequency (IDF) band and hashes their sorted set. Changing a single term changes that hash, so the set is also hashed
within several random subsets of the lexicon, some of which will not contain the changed term
(Chowdhury et al. 2002; Kolcz, Chowdhury and Alspector 2004).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    lit,
    log,
    lower,
    lpad,
    md5,
    pmod,
    regexp_extract_all,
    shiftleft,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from txrisk.frames import aggregate
from txrisk.functions.sql import quote
from txrisk.operators.joins import Lookup
from txrisk.operators.numbering import with_row_number
from txrisk.session import materialize


class Tier(NamedTuple):
    """A set of `n_subsets` disjoint random subsets, each containing the fraction `share` of the lexicon."""

    share: float
    n_subsets: int = 1


# IDF is ln(documents / documents with the term). Keeps terms in at most 1 in 7 and at least 1 in 22,000 documents.
DEFAULT_IDF_BAND = (2.0, 10.0)

# Large subsets tolerate a few edited terms and small ones tolerate whole edited passages, so the number of matching
# signatures decreases gradually as two documents diverge.
DEFAULT_TIERS = (
    *[Tier(2 / 3)] * 3,
    Tier(1 / 4, 2),
    Tier(1 / 12, 3),
    Tier(1 / 24, 7),
    Tier(1 / 64, 15),
    Tier(1 / 192, 15),
    Tier(1 / 768, 7),
)

_MAX_TIER_BITS = 32
_SIGNATURE_DIGITS = 16
_SEPARATOR = ":"
_CONTENT_HASH_PREFIX = "#"

_SHINGLE_WORDS = 3
_SKETCH_SIZE = 5
# Family weights are scaled to integers so that the lexicon does not depend on summation order.
_FAMILY_WEIGHT_SCALE = 2**24


def distinct_terms(text: Column) -> Column:
    """Return the distinct lowercase terms in a text, where a term is a run of letters, marks and digits."""
    return array_distinct(_extract_words(text))


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


@dataclass(frozen=True)
class Lexicon:
    """The terms within the IDF band. A term's `code` is its alphabetical rank followed by one bit field per tier.

    Each field holds the 1-based index of the tier's subset that contains the term, or 0 if none does. The first tier
    uses the lowest bits. Fingerprints are comparable only if they come from the same lexicon.
    """

    terms: Lookup
    tiers: Sequence[Tier]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        idf_band: tuple[float, float] = DEFAULT_IDF_BAND,
        tiers: Sequence[Tier] = DEFAULT_TIERS,
        seed: int = 0,
        text_column: str = "text",
    ) -> "Lexicon":
        """Build a lexicon of the terms within `idf_band` (inclusive), counting duplicate and empty rows too.

        For the lower bound, which excludes common terms, each family (cluster of exact and near duplicates) counts
        once, so a large family cannot make its own terms too common. For the upper bound every row counts, so the
        family's terms are not dropped as too rare either.

        Regardless of corpus size, the lexicon size is at most exp(upper bound) times the mean number of terms per
        document. Empty input produces an empty lexicon.
        """
        *offsets, n_bits = _bit_offsets(tiers)
        if not 0 < n_bits <= _MAX_TIER_BITS or not all(
            0 < share * n_subsets <= 1 for share, n_subsets in tiers
        ):
            raise ValueError(
                f"Each tier has to fit into the lexicon, and all of them into {_MAX_TIER_BITS} bits"
            )
        in_band = _terms_in_idf_band(
            docs.select(_extract_words(col(quote(text_column))).alias("words")),
            *idf_band,
        )
        code = shiftleft("rank", n_bits)
        for index, (tier, offset) in enumerate(zip(tiers, offsets)):
            uniform_hash = pmod(xxhash64("term", lit(seed), lit(index)), 2**32) / 2**32
            subset = floor(uniform_hash / tier.share) + 1
            code += when(subset <= tier.n_subsets, shiftleft(subset, offset)).otherwise(
                0
            )
        ranked = with_row_number(in_band, ["term"], "rank")
        return cls(Lookup.of(ranked.select("term", code.alias("code"))), tiers)

    def fingerprint(
        self,
        docs: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        text_column: str = "text",
    ) -> DataFrame:
        """Return one row per key, with the `fingerprint` of its full text and its lexicon term count, `n_terms`.

        A fingerprint is a colon-separated list of signatures: one for the full lexicon, then one per subset, left
        blank if the document has no term in that subset. Identical texts have identical fingerprints. A text with no
        lexicon terms, such as a null or empty one, uses a hash of its exact content instead, so unrelated short
        texts do not collide.

        Rows with the same keys (including nulls) are treated as one document, so duplicate rows have no effect. Other
        columns are dropped, and empty input produces empty output. No shuffle is needed if `docs` is already
        partitioned by the keys and the lexicon is small enough to broadcast. Each task holds a copy of the keys for
        every lexicon term in its texts, so use few, short key columns.
        """
        text = coalesce(col(quote(text_column)), lit(""))
        key_aliases = [f"key_{index}" for index in range(len(keys))]
        # Append the content hash as an extra term so that every document reaches the aggregation.
        terms = array_append(
            distinct_terms(text), concat(md5(text), lit(_CONTENT_HASH_PREFIX))
        )
        occurrences = docs.select(*map(quote, keys), explode(terms)).toDF(
            *key_aliases, "term"
        )
        in_lexicon = col("code").isNotNull()
        # Spark sorts entire rows for this aggregation, so keep only the code for lexicon terms.
        doc_codes = (
            self.terms.join_to(occurrences, "term")
            .filter(in_lexicon | col("term").endswith(_CONTENT_HASH_PREFIX))
            .select(
                *key_aliases, "code", when(~in_lexicon, col("term")).alias("content")
            )
            .groupBy(*key_aliases)
            .agg(
                sort_array(collect_set("code")).alias("known"),
                F.min("content").alias("content"),
            )
        )
        key_cols = [
            col(key_alias).alias(key) for key_alias, key in zip(key_aliases, keys)
        ]
        return doc_codes.select(
            *key_cols,
            self._signatures().alias("fingerprint"),
            size("known").alias("n_terms"),
        )

    def _signatures(self) -> Column:
        def hash_codes(codes: Column) -> Column:
            return when(
                size(codes) > 0,
                lpad(lower(F.hex(xxhash64(codes))), _SIGNATURE_DIGITS, "0"),
            )

        full_signature = coalesce(
            hash_codes(col("known")), F.left("content", lit(_SIGNATURE_DIGITS))
        )
        tier_offsets = zip(self.tiers, _bit_offsets(self.tiers))
        subsets = concat(
            *(
                _split_into_subsets(col("known"), tier, offset)
                for tier, offset in tier_offsets
            )
        )
        return array_join(
            array_prepend(transform(subsets, hash_codes), full_signature),
            _SEPARATOR,
            "",
        )


def _terms_in_idf_band(docs: DataFrame, min_idf: float, max_idf: float) -> DataFrame:
    """Return each `term` in `words` with a family-level IDF >= `min_idf` and a row-level IDF <= `max_idf`."""
    is_frequent = log(docs.count() / col("n_rows")) <= max_idf
    # Append the empty string to every row as a sentinel term; its count is the total number of families.
    terms = explode(array_append(array_distinct("words"), "")).alias("term")
    occurrences = _with_family_weights(docs, is_frequent).select("share", terms)
    counts = materialize(
        aggregate(
            occurrences, ["term"], n_rows="count(*)", families="sum(share)"
        ).filter(is_frequent)
    )
    (total_weight,) = aggregate(counts, [], total="coalesce(max(families), 0)").first()
    return (
        counts.filter("term != ''")
        .filter(log(total_weight / col("families")) >= min_idf)
        .select("term")
    )


def _with_family_weights(docs: DataFrame, is_frequent: Column) -> DataFrame:
    """Return each row's `words` with a weight, `share`, inversely proportional to the size of its family.

    Each text is sketched by its smallest shingle hashes, and its family size is estimated as the median row count of
    those hashes, which is robust to a single edit or common phrase. Families too small to move a term into the IDF
    band, let alone past it, are not down-weighted. This bounds the hash lookup table regardless of corpus size.
    """
    shingle = ", ".join(
        f"get(words, place + {offset})" for offset in range(_SHINGLE_WORDS)
    )
    hashes = f"array_distinct(transform(words, (word, place) -> xxhash64({shingle})))"
    sketches = docs.selectExpr(
        "words", f"slice(sort_array({hashes}), 1, {_SKETCH_SIZE}) AS sketch"
    )
    counts = aggregate(
        sketches.selectExpr("explode_outer(sketch) AS hash"),
        ["hash"],
        n_rows="count(*)",
    )
    frequent_hashes = Lookup.of(counts.filter("n_rows > 1").filter(is_frequent))

    positions = range(_SKETCH_SIZE)
    with_counts = sketches.selectExpr(
        "*", *(f"get(sketch, {pos}) AS hash_{pos}" for pos in positions)
    )
    for pos in positions:
        renamed = Lookup(
            frequent_hashes.table.toDF(f"hash_{pos}", f"n_rows_{pos}"),
            frequent_hashes.size_bytes,
        )
        with_counts = renamed.join_to(with_counts, f"hash_{pos}")
    count_cols = ", ".join(f"n_rows_{pos}" for pos in positions)
    median = f"get(sort_array(slice(array({count_cols}), 1, size(sketch))), int(size(sketch) DIV 2))"
    return with_counts.selectExpr(
        "words", f"ceil({_FAMILY_WEIGHT_SCALE} / coalesce({median}, 1)) AS share"
    )


def _bit_offsets(tiers: Sequence[Tier]) -> list[int]:
    """Return the bit offset of each tier's field within a code, followed by the offset of the rank."""
    return list(accumulate((tier.n_subsets.bit_length() for tier in tiers), initial=0))


def _split_into_subsets(codes: Column, tier: Tier, offset: int) -> Column:
    """Split codes into one array per subset of a tier. Filtering to the tier first keeps many small subsets cheap."""
    mask = (2 ** tier.n_subsets.bit_length() - 1) << offset
    subset_bits = lit(
        [subset << offset for subset in range(1, tier.n_subsets + 1)]
    ).cast("array<long>")

    def group_by_subset(tier_codes: Column) -> Column:
        return transform(
            subset_bits,
            lambda bits: F.filter(
                tier_codes, lambda code: code.bitwiseAND(mask) == bits
            ),
        )

    return transform(
        array(F.filter(codes, lambda code: code.bitwiseAND(mask) > 0)), group_by_subset
    )[0]


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of matching signatures in two fingerprints, ignoring those blank in both."""
    matches = array_compact(
        zip_with(
            split(left, _SEPARATOR),
            split(right, _SEPARATOR),
            lambda a, b: when((a != "") | (b != ""), a == b),
        )
    )
    return try_divide(array_size(array_remove(matches, False)), array_size(matches))
