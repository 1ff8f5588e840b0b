"""Train the network on labelled spans and run sliding-window inference over texts of any length."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from txrisk.errors import ValidationError
from txrisk.llm.pii import crf
from txrisk.llm.pii.network import SPACE_CLASS, BiLstmCrf, encode_characters
from txrisk.llm.pii.patterns import Span

TRAINING_WINDOW_SIZE = 72

_INFERENCE_BATCH_SIZE = 1000


class CandidateSpan(NamedTuple):
    """A span decoded from one window, scored by the emission gain of its tags over the outside tag."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Tagger:
    """A trained PII tagger. It processes `window` characters at a time, using `margin` at each end only as context."""

    kinds: Sequence[str]
    network: BiLstmCrf
    window: int = 512
    margin: int = 32

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_windows: int = 20_000,
        n_units: int = 8,
        n_steps: int = 900,
        seed: int = 0,
    ) -> "Tagger":
        """Train on rows of `text` and `spans` (an array of `kind`, `start` and `end`), with arbitrary kinds.

        Spark splits the texts into windows, and a sample of at most `max_windows` is collected for training on the
        driver. Null `spans` are treated as empty. Raises `ValidationError` if the sample contains no spans.
        """
        offsets = expr(
            f"explode(sequence(0, length(text) - 1, {TRAINING_WINDOW_SIZE})) AS skip"
        )
        window_spans_expr = f"filter(spans, s -> s.kind IS NOT NULL AND s.`end` > skip AND s.start < skip + {TRAINING_WINDOW_SIZE})"
        windows_df = (
            labelled_df.filter("length(text) > 0")
            .select("text", "spans", offsets)
            .selectExpr(
                f"substring(text, skip + 1, {TRAINING_WINDOW_SIZE}) AS text",
                f"transform({window_spans_expr}, s -> struct(s.kind, s.start - skip, s.`end` - skip)) AS spans",
            )
        )
        sample = windows_df.orderBy(xxhash64(lit(seed), "text"), "spans").take(
            max_windows
        )
        return cls.fit_windows(
            [(text, spans or []) for text, spans in sample], n_units, n_steps, seed
        )

    @classmethod
    def fit_windows(
        cls,
        windows: Sequence[tuple[str, list[Span]]],
        n_units: int,
        n_steps: int,
        seed: int,
    ) -> "Tagger":
        """Train on texts of at most `TRAINING_WINDOW_SIZE` characters. Spans may extend past either end of a text."""
        kinds = sorted({kind for _, spans in windows for kind, _, _ in spans})
        if not kinds:
            raise ValidationError(
                "A tagger needs at least one labelled span to learn from"
            )
        char_ids = np.stack(
            [
                encode_characters(text.ljust(TRAINING_WINDOW_SIZE))
                for text, _ in windows
            ],
            axis=1,
        )
        tags = np.full(char_ids.shape, crf.OUTSIDE_TAG)
        for window_idx, (_, spans) in enumerate(windows):
            for kind, start, end in spans:
                positions = np.arange(max(start, 0), min(end, TRAINING_WINDOW_SIZE))
                tags[positions, window_idx] = (
                    2 * kinds.index(kind) + 1 + (positions > start)
                )
        rng = np.random.default_rng(seed)
        network = BiLstmCrf(len(kinds), n_units, rng)
        network.train(char_ids, tags, n_steps, rng)
        return cls(kinds, network)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict sorted, non-overlapping spans for each text. Texts are never truncated."""
        proposals = [[] for _ in texts]
        for batch in batched(self._windows(texts), _INFERENCE_BATCH_SIZE):
            text_indices, offsets, char_ids = zip(*batch)
            for window_idx, span in self._decode(np.array(char_ids).T):
                text_idx = text_indices[window_idx]
                offset = offsets[window_idx]
                start = max(offset + span.start, 0)
                end = min(offset + span.end, len(texts[text_idx]))
                if (
                    start < end
                    and span.end > self.margin
                    and span.start < self.window - self.margin
                ):
                    proposals[text_idx].append(span._replace(start=start, end=end))
        return list(map(merge_candidate_spans, proposals))

    def _windows(self, texts: Sequence[str]) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the text index, offset and character ids of each window. Texts are padded with spaces at both ends."""
        for text_idx, text in enumerate(texts):
            padded = np.full(len(text) + self.window, SPACE_CLASS)
            padded[self.margin : self.margin + len(text)] = encode_characters(text)
            for start in range(0, len(text), self.window - 2 * self.margin):
                yield text_idx, start - self.margin, padded[start : start + self.window]

    def _decode(self, char_ids: np.ndarray) -> Iterator[tuple[int, CandidateSpan]]:
        """Yield (window index, span) for each span on the Viterbi path of each window."""
        emissions = self.network.emissions(char_ids)
        paths = crf.viterbi_decode(emissions, self.network.parameters["transitions"])
        for window_idx in np.flatnonzero(paths.any(axis=0)):
            path = paths[:, window_idx]
            gains = (
                emissions[np.arange(len(path)), path, window_idx]
                - emissions[:, crf.OUTSIDE_TAG, window_idx]
            )
            next_is_inside = np.append(
                (path[1:] != crf.OUTSIDE_TAG) & (path[1:] % 2 == 0), False
            )
            starts = np.flatnonzero(
                (path != crf.OUTSIDE_TAG) & ~np.roll(next_is_inside, 1)
            )
            ends = np.flatnonzero((path != crf.OUTSIDE_TAG) & ~next_is_inside) + 1
            for start, end in zip(starts.tolist(), ends.tolist()):
                yield window_idx, CandidateSpan(
                    self.kinds[(path[start] - 1) // 2],
                    start,
                    end,
                    float(gains[start:end].sum()),
                )


def merge_candidate_spans(proposals: Sequence[CandidateSpan]) -> list[Span]:
    """Merge the proposals from all windows of a text into non-overlapping spans.

    Overlapping proposals of the same kind are merged into one span, which may be longer than a window. Conflicts
    between kinds are resolved by weighted interval scheduling, keeping the non-overlapping spans with the highest
    total score.
    """
    merged = []
    for proposal in sorted(proposals):
        if (
            merged
            and (last := merged[-1]).kind == proposal.kind
            and proposal.start < last.end
        ):
            merged[-1] = last._replace(
                end=max(last.end, proposal.end), score=max(last.score, proposal.score)
            )
        else:
            merged.append(proposal)

    merged.sort(key=lambda proposal: proposal.end)
    ends = [proposal.end for proposal in merged]
    predecessor_counts = [bisect_right(ends, proposal.start) for proposal in merged]
    best_scores = [0.0]
    for proposal, n_predecessors in zip(merged, predecessor_counts):
        best_scores.append(
            max(best_scores[-1], best_scores[n_predecessors] + max(proposal.score, 1.0))
        )
    selected, n_remaining = [], len(merged)
    while n_remaining:
        if best_scores[n_remaining] > best_scores[n_remaining - 1]:
            selected.append(Span(*merged[n_remaining - 1][:3]))
            n_remaining = predecessor_counts[n_remaining - 1]
        else:
            n_remaining -= 1
    return selected[::-1]
