"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation provides confirmed positives but few reliable negatives. Unlabelled text is a mixture of both classes, so
the risk on negatives can be estimated as the risk on unlabelled text minus the class prior times the risk on
positives. A flexible model can push that estimate below zero by overfitting the positives; non-negative PU (nnPU)
learning corrects this with a gradient ascent step (Kiryo, Niu, du Plessis and Sugiyama 2017).
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, log, try_divide

from txrisk.frames import aggregate, union_tagged
from txrisk.llm.adam import Adam
from txrisk.llm.columns import with_text_features, sample_texts
from txrisk.llm.jaccard.shingles import families
from txrisk.session import materialize

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTHS = (3, 4, 5, 6)

# Feature selection thresholds: the estimated share of a feature's usage that is in toxic texts, and the
# log-likelihood ratio required to rule out chance.
_MIN_TOXIC_SHARE = 0.3
_MIN_EVIDENCE = 3.0

_N_STEPS = 300
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-5
_PRIOR_RANGE = 1e-6, 1 - 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over word and stem counts, normalised by the square root of the text length."""

    weights: Mapping[str, float]
    bias: float

    @classmethod
    def fit(
        cls,
        positives: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        max_positives: int = 4000,
        max_unlabelled: int = 12_000,
        max_features: int = 1000,
        seed: int = 0,
        text_column: str = "text",
    ) -> "ToxicityModel":
        """Fit a model on toxic and unlabelled texts, where `prior` is the toxic fraction of the unlabelled texts.

        Spark samples up to `max_positives` and `max_unlabelled` full texts, removes near-duplicates and selects up to
        `max_features` features; only the feature vectors are collected to the driver. Null and empty texts are not
        sampled. If there are no positives or no unlabelled texts, the model predicts the prior for every text.
        """
        if not 0 <= prior <= 1:
            raise ValueError("The class prior must be from 0 to 1")
        prior = float(np.clip(prior, *_PRIOR_RANGE))
        samples_by_role = {
            "positive": _sample_texts(positives, text_column, max_positives, seed),
            "unlabelled": _sample_texts(unlabelled, text_column, max_unlabelled, seed),
        }
        sample = union_tagged(samples_by_role, "role")
        features = _select_features(sample, prior, max_features)
        if not features:
            return cls({}, _logit(prior))
        schema = "columns array<int>, values array<float>"
        vectors = with_text_features(
            sample, "text", partial(_vectorize_texts, list(features)), schema
        )
        table = (
            vectors.drop("text")
            .toArrow()
            .sort_by([("role", "ascending"), ("draw", "ascending")])
        )
        weights, bias = _minimise_risk(table, np.array(list(features.values())), prior)
        return cls(
            {
                feature: float(weight)
                for feature, weight in zip(features, weights)
                if weight
            },
            bias,
        )

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a `score` column from 0 to 1 (higher is more toxic), computed on the full text without a shuffle.

        Null and empty texts get the minimum score, and identical texts get the same score. Duplicate rows are kept,
        empty input produces an empty result, and an existing `score` column is overwritten.
        """
        return with_text_features(docs, text_column, self._scores, "score double")

    def _scores(self, texts: Sequence[bytes]) -> Iterator[tuple[float]]:
        @cache
        def get_word_weight(word: str) -> float:
            return sum(
                filter(None, map(self.weights.get, _extract_word_features(word)))
            )

        for words in map(_tokenize, texts):
            yield (
                float(
                    _sigmoid(
                        self.bias
                        + _length_norm_factor(words) * sum(map(get_word_weight, words))
                    )
                ),
            )


def risk_gradient(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the nnPU gradient with respect to each row's margin, using the sigmoid loss.

    Returns the gradient of the total risk. If the estimated risk on negatives is below zero, returns the negated
    gradient of that term instead.
    """
    negative_loss = _sigmoid(margins)
    d_loss = negative_loss * (1 - negative_loss)
    pos_weights = prior * is_positive / is_positive.sum()
    neg_weights = ~is_positive / (~is_positive).sum() - pos_weights
    return d_loss * (
        neg_weights - pos_weights if neg_weights @ negative_loss >= 0 else -neg_weights
    )


def _tokenize(text: bytes) -> list[str]:
    return _WORD_PATTERN.findall(text.decode(errors="replace").lower())


def _extract_word_features(word: str) -> list[str]:
    """Return the full word, marked by a trailing space, and its prefixes, which act as stems to match inflections."""
    return [f"{word} "] + [
        word[:length] for length in _STEM_LENGTHS if length <= len(word)
    ]


def _length_norm_factor(words: Sequence[str]) -> float:
    """Return the length normalisation factor, which is 1 for an 80-word text.

    Raw counts would penalise long texts, while relative frequencies would let padding dilute toxic content.
    """
    return 10 / math.sqrt(len(words) + 20)


def _sample_texts(
    docs: DataFrame, text_column: str, limit: int, seed: int
) -> DataFrame:
    """Sample the texts with the lowest hashes.

    Near-duplicates are removed, since their repeated neutral words would otherwise look predictive.
    """
    texts = with_text_features(
        sample_texts(docs, text_column, limit, seed),
        "text",
        families,
        "family array<long>",
    )
    deduped = materialize(
        aggregate(texts, ["family"], draw="min(draw)", text="min_by(text, draw)").drop(
            "family"
        )
    )
    return deduped.filter(
        col("draw")
        <= deduped.orderBy("draw").limit(limit).agg(F.max("draw")).first()[0]
    )


def _extract_features(texts: Sequence[bytes]) -> Iterator[tuple[list[str], np.ndarray]]:
    get_word_features = cache(_extract_word_features)
    for words in map(_tokenize, texts):
        counts = Counter(chain.from_iterable(map(get_word_features, words)))
        yield list(counts), np.fromiter(
            counts.values(), np.float32
        ) * _length_norm_factor(words)


def _select_features(sample: DataFrame, prior: float, limit: int) -> dict[str, float]:
    """Return the features most overrepresented in positives versus unlabelled texts, with log-likelihood ratios."""
    role_counts = dict(sample.groupBy("role").count().collect())
    if len(role_counts) < 2:
        return {}
    featurized = with_text_features(
        sample, "text", _extract_features, "feature array<string>, value array<float>"
    )
    stats = aggregate(
        featurized.selectExpr("role", "inline(arrays_zip(feature, value))"),
        ["feature"],
        n_positives="count_if(role = 'positive')",
        in_positives=f"sum(IF(role = 'positive', value, 0)) / {role_counts['positive']}",
        in_unlabelled=f"(sum(IF(role = 'unlabelled', value, 0)) + 0.5) / {role_counts['unlabelled']}",
    )
    lift = least(col("in_positives") / col("in_unlabelled"), lit(1 / prior))
    evidence = F.round(
        col("n_positives") * (log(lift) - 1 + try_divide(lit(1), lift)), 6
    )
    selected = stats.filter(
        (lift > max(1, _MIN_TOXIC_SHARE / prior)) & (evidence >= _MIN_EVIDENCE)
    )
    return dict(
        selected.select("feature", evidence.alias("evidence"))
        .sort(desc("evidence"), "feature")
        .take(limit)
    )


def _vectorize_texts(
    features: Sequence[str], texts: Sequence[bytes]
) -> Iterator[tuple[list[int], np.ndarray]]:
    feature_to_index = {feature: index for index, feature in enumerate(features)}

    @cache
    def get_feature_indices(word: str) -> list[int]:
        return [
            feature_to_index[feature]
            for feature in _extract_word_features(word)
            if feature in feature_to_index
        ]

    for words in map(_tokenize, texts):
        counts = Counter(chain.from_iterable(map(get_feature_indices, words)))
        yield list(counts), np.fromiter(
            counts.values(), np.float32
        ) * _length_norm_factor(words)


def _minimise_risk(
    table: pa.Table, evidence: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Minimise the nnPU risk with Adam and return the weights and bias.

    Weight decay is inversely proportional to each feature's evidence. Weights are clipped at zero so that no word
    can be added to a text to cancel out toxic ones.
    """
    index_lists = table["columns"].combine_chunks()
    rows = index_lists.value_parent_indices().to_numpy()
    columns = index_lists.flatten().to_numpy()
    values = table["values"].combine_chunks().flatten().to_numpy()
    is_positive = table["role"].to_numpy() == "positive"

    weights = np.zeros(len(evidence))
    bias = np.array([_logit(prior)])
    decay = _WEIGHT_DECAY * evidence.max() / evidence
    optimiser = Adam({"weights": weights, "bias": bias}, _LEARNING_RATE, _N_STEPS)
    for _ in range(_N_STEPS):
        d_margins = risk_gradient(
            np.bincount(rows, values * weights[columns], len(table)) + bias,
            is_positive,
            prior,
        )
        d_weights = (
            np.bincount(columns, values * d_margins[rows], len(weights))
            + decay * weights
        )
        optimiser.step({"weights": d_weights, "bias": d_margins.sum(keepdims=True)})
        weights.clip(min=0, out=weights)
    return weights, float(bias[0])


def _sigmoid(margin: float | np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
