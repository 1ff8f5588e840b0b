"""Document quality filters based on word statistics and compression ratio bands.

The compression ratio of prose lies in a narrow range that depends on its length. Repetitive text and boilerplate fall
below that range; encoded data and noise lie above it.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Row

from txrisk.frames import aggregate
from txrisk.functions.sql import quote
from txrisk.llm.columns import with_text_features
from txrisk.llm.jaccard.shingles import families
from txrisk.operators.quantiles import Quartiles

SYMBOLS = b"#*$%&|<>"
REPORT_DDL = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string,
    compression_ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long
"""

_REPORT_COLUMN_NAMES = [column.split()[0] for column in REPORT_DDL.split(",")]
_FAMILY_DDL = "family array<long>"
_COMPRESSION_LEVEL = 3
_FRAME_OVERHEAD_BYTES = (
    9  # The zstd frame and block headers, which carry no information about the text.
)
_WINDOW_WORDS = 3
_TIGHT_BANDS_PER_DOUBLING = 2


class CompressionBand(NamedTuple):
    """The minimum and maximum allowed ratio of compressed to raw size for a text of `n_bytes`."""

    n_bytes: int
    low: float
    high: float


# Wide enough for prose in alphabetic scripts. Base64 (ratio 0.75 or higher) is out of range from 1 KiB upward.
PROSE_BANDS = (
    CompressionBand(64, 0.45, 1.00),
    CompressionBand(256, 0.35, 0.90),
    CompressionBand(1024, 0.27, 0.75),
    CompressionBand(4096, 0.21, 0.67),
    CompressionBand(16384, 0.17, 0.61),
    CompressionBand(65536, 0.15, 0.58),
)


@dataclass(frozen=True)
class QualityRules:
    """The quality thresholds that a document must meet.

    Thresholds are interpolated between `bands` over log length and held constant beyond the first and last band.
    Per-chunk checks catch low-quality sections that the whole-document ratio would mask.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Sequence[CompressionBand] = PROSE_BANDS
    chunk_bytes: int = 2048
    max_bad_chunk_share: float = 0.3

    def __post_init__(self) -> None:
        if not self.bands:
            raise ValueError("At least one band is needed")

    @cached_property
    def _curves(self) -> np.ndarray:
        return np.array(
            [
                (math.log(n_bytes), low, high)
                for n_bytes, low, high in sorted(self.bands)
            ]
        ).T

    def band(self, n_bytes: int) -> CompressionBand:
        """Return the interpolated band for a text of `n_bytes`."""
        log_lengths, lows, highs = self._curves
        log_len = math.log(max(n_bytes, 1))
        return CompressionBand(
            n_bytes,
            float(np.interp(log_len, log_lengths, lows)),
            float(np.interp(log_len, log_lengths, highs)),
        )


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add the `REPORT_DDL` columns to every row, computed from its full text without a shuffle.

    Words are separated by ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` counts words in trigrams that occur more than once. `base_failed` flags too few words or
    too many repeated words. `reason` is null for a `kept` row, otherwise the first failed check among 'too_short',
    'repeated_words', 'repetitive', 'incompressible' and 'bad_chunks'.

    Null or empty text has zero counts and a null ratio, and is 'too_short'. Text that fits in one chunk reports no
    chunks. Thresholds are inclusive. Duplicate rows get identical results and are all returned, empty input stays
    empty, and input columns with the same names as report columns are overwritten.
    """
    return with_text_features(
        docs, text_column, partial(_assess_texts, rules), REPORT_DDL
    )


def tighten_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    iqr_multiplier: float = 3.0,
    min_margin: float = 0.1,
    min_texts: int = 30,
    text_column: str = "text",
) -> QualityRules:
    """Return `rules` with the lower bounds raised to fit the ratio distribution of all documents that pass them.

    Fixed bands must accept any prose, so they also accept text padded with separators or markup. Within one corpus
    such text is an outlier. In each length bucket the bound rises to `iqr_multiplier` interquartile ranges below the
    first quartile, capped at the fraction `min_margin` below the median. Upper bounds are unchanged, because a rare
    language can legitimately compress worse than the rest of the corpus.

    Duplicates and near-duplicates count once, and null and empty texts are excluded. A bucket with fewer than
    `min_texts` distinct texts takes its quartiles from a curve fitted across all buckets. If the whole input has fewer
    than that, for example when it is empty, no bound changes. Other columns are ignored.
    """
    # Compute both columns in one UDF: with two chained UDFs, an executor starts and retains twice as many Python workers.
    texts = docs.selectExpr(f"{quote(text_column)} AS text")
    ratios_df = with_text_features(
        texts,
        "text",
        partial(_compute_passing_ratios, rules),
        f"compression_ratio double, {_FAMILY_DDL}",
    )
    buckets = _ratios_by_length(ratios_df, _TIGHT_BANDS_PER_DOUBLING)
    quartiles_by_step = {
        bucket.step: Quartiles(*bucket.quartiles)
        for bucket in buckets
        if bucket.n_texts >= min_texts
    }
    if buckets and sum(bucket.n_texts for bucket in buckets) >= min_texts:
        quartiles_by_step = _pooled_quartiles(buckets) | quartiles_by_step
    bands = {band.n_bytes: band for band in rules.bands}
    # Include the adjacent steps so that the tightened bounds do not extend to lengths far from those in the corpus.
    for step in sorted(
        {step + offset for step in quartiles_by_step for offset in (-1, 0, 1)}
    ):
        band = rules.band(round(2 ** (step / _TIGHT_BANDS_PER_DOUBLING)))
        if step in quartiles_by_step:
            lower_fence = min(
                quartiles_by_step[step].fences(iqr_multiplier)[0],
                (1 - min_margin) * quartiles_by_step[step].q2,
            )
            band = band._replace(low=max(band.low, lower_fence))
        bands[band.n_bytes] = band
    return replace(rules, bands=sorted(bands.values()))


def fit_bands(
    assessed_df: DataFrame,
    iqr_multiplier: float = 3.0,
    min_texts: int = 50,
    text_column: str = "text",
) -> list[CompressionBand]:
    """Fit bands for a corpus that the defaults do not suit, using all `assess_quality` rows that pass the word rules.

    Each power-of-two length bucket with at least `min_texts` distinct texts gets a band extending `iqr_multiplier`
    interquartile ranges beyond its ratio quartiles. Near-duplicates count once, so a large cluster cannot narrow a band.
    """
    ratios_df = assessed_df.filter("NOT base_failed").selectExpr(
        f"{quote(text_column)} AS text", "compression_ratio"
    )
    buckets = _ratios_by_length(
        with_text_features(ratios_df, "text", families, _FAMILY_DDL), 1
    )
    return [
        CompressionBand(2**row.step, *Quartiles(*row.quartiles).fences(iqr_multiplier))
        for row in buckets
        if row.n_texts >= min_texts
    ]


def _pooled_quartiles(buckets: Sequence[Row]) -> dict[int, Quartiles]:
    """Estimate quartiles for every step in or adjacent to the range of `buckets` by pooling all their texts.

    The ratio and its spread both decrease roughly as 1 / sqrt(length). A line is fitted to the median ratios on that
    scale, using weighted medians for robustness to outlier buckets, and the residuals are pooled.
    """
    points = [
        (bucket.mean_bytes**-0.5, bucket.quartiles[1], bucket.n_texts)
        for bucket in buckets
    ]
    slopes = [
        ((y1 - y2) / (x1 - x2), n1 * n2 * (x1 - x2) ** 2)
        for (x1, y1, n1), (x2, y2, n2) in combinations(points, 2)
    ]
    slope = max(_weighted_quartiles(slopes)[1], 0.0) if slopes else 0.0
    intercept = _weighted_quartiles([(y - slope * x, n) for x, y, n in points])[1]
    scaled_offsets = _weighted_quartiles(
        [
            ((ratio - intercept) * bucket.mean_bytes**0.5, n)
            for bucket in buckets
            for ratio, n in bucket.counts
        ]
    )
    return {
        step: Quartiles(
            *(
                intercept + offset / math.sqrt(2 ** (step / _TIGHT_BANDS_PER_DOUBLING))
                for offset in scaled_offsets
            )
        )
        for step in range(buckets[0].step - 1, buckets[-1].step + 2)
    }


def _weighted_quartiles(weighted_values: Sequence[tuple[float, float]]) -> list[float]:
    values, weights = np.array(sorted(weighted_values)).T
    return values[
        np.searchsorted(weights.cumsum(), weights.sum() * np.array([0.25, 0.5, 0.75]))
    ].tolist()


def _ratios_by_length(ratios_df: DataFrame, steps_per_doubling: int) -> list[Row]:
    """Return `n_texts`, `mean_bytes`, and the ratio's `quartiles` and `counts` for each log-length bucket (`step`).

    Ratios are rounded and pre-aggregated, which bounds the data per task and makes results exactly reproducible.
    """
    bucketed_df = ratios_df.filter("compression_ratio IS NOT NULL").selectExpr(
        "family",
        f"int(round({steps_per_doubling} * log2(octet_length(text)))) AS step",
        "octet_length(text) AS n_bytes",
        "round(compression_ratio, 4) AS ratio",
    )
    deduplicated_df = aggregate(
        bucketed_df, ["step", "family"], ratio="min(ratio)", n_bytes="min(n_bytes)"
    )
    stats_df = aggregate(
        aggregate(
            deduplicated_df, ["step", "ratio"], n="count(*)", n_bytes="sum(n_bytes)"
        ),
        ["step"],
        n_texts="sum(n)",
        mean_bytes="sum(n_bytes) / sum(n)",
        quartiles="percentile(ratio, array(0.25, 0.5, 0.75), n)",
        counts="collect_list(struct(ratio, n))",
    )
    return sorted(stats_df.collect())


def _compute_passing_ratios(
    rules: QualityRules, texts: Sequence[bytes]
) -> Iterator[tuple]:
    """Yield the compression ratio and near-duplicate key (`family`) of each text, or nulls if it fails `rules`."""
    for text, metrics in zip(texts, _assess_texts(rules, texts)):
        report = dict(zip(_REPORT_COLUMN_NAMES, metrics))
        yield (
            (report["compression_ratio"], *next(families([text])))
            if report["kept"]
            else (None, None)
        )


def _assess_texts(rules: QualityRules, texts: Sequence[bytes]) -> Iterator[tuple]:
    compressor = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, write_content_size=False
    )
    chunk_band = rules.band(rules.chunk_bytes)

    def compute_ratio(data: bytes) -> float:
        return min(
            (len(compressor.compress(data)) - _FRAME_OVERHEAD_BYTES) / len(data), 1.0
        )

    for text in texts:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_repeated = _count_repeated_words(words)
        band = rules.band(len(text))
        ratio = compute_ratio(text) if text else None
        chunk_ratios = [
            compute_ratio(chunk) for chunk in _chunks(text, rules.chunk_bytes)
        ]
        n_low = sum(value < chunk_band.low for value in chunk_ratios)
        n_high = sum(value > chunk_band.high for value in chunk_ratios)
        violations = {
            "too_short": len(words) < rules.min_words,
            "repeated_words": 100 * n_repeated > rules.max_repeat_percent * len(words),
            "repetitive": ratio is not None and ratio < band.low,
            "incompressible": ratio is not None and ratio > band.high,
            "bad_chunks": n_low + n_high
            > rules.max_bad_chunk_share * len(chunk_ratios),
        }
        reason = next(
            (name for name, is_violated in violations.items() if is_violated), None
        )
        yield (
            len(words),
            len(b"".join(words).decode(errors="replace")),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            n_repeated,
            violations["too_short"] or violations["repeated_words"],
            reason is None,
            reason,
            ratio,
            len(chunk_ratios),
            n_low,
            n_high,
        )


def _chunks(text: bytes, size: int) -> Iterator[bytes]:
    """Split a text longer than `size` into fixed-size chunks. The last chunk may overlap the previous one."""
    if len(text) > size:
        yield from (
            text[start : start + size] for start in range(0, len(text) - size, size)
        )
        yield text[-size:]


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, ngrams), np.int64, len(ngrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS))))
