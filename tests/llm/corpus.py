"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from txrisk.frames import create_small_df

DOCUMENT_DDL = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba con di el for gu ha in jo ka lum me nor o pe qui ra sil tu ur vi wen yo zu".split()
_STOP_WORDS = "the of and to a in is at".split()

# Null, empty, blank and single-word texts, Unicode-only whitespace, and non-BMP characters.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "a\x1cb\x85c\N{NO-BREAK SPACE}d\N{LINE SEPARATOR}e\x00f",
    "\N{GRINNING FACE} \xc9T\xc9 \xe9t\xe9 \N{LATIN CAPITAL LETTER I WITH DOT ABOVE} \N{GRINNING FACE}",
)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences and lines of pseudo-words and stop words, with a compression ratio close to real prose."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return "".join(
        random_word() + sep
        for sep in rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 2, 1], k=n_words)
    ).strip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a zero-based `doc_id` and a `text` column."""
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect all rows, sorted by ascending `doc_id`."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus names that could collide with operators' internal columns."""
    extra_columns = dict.fromkeys(
        [*names, "record", "key", "row", "found", "plan", "a.b"]
    )
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in extra_columns))
