"""Generate training data for unlabelled corpora by inserting synthetic PII into passages from the corpus."""

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame

from txrisk.frames import create_small_df
from txrisk.llm.columns import sample_texts
from txrisk.llm.pii.patterns import Span, pattern_spans
from txrisk.llm.pii.tagger import TRAINING_WINDOW_SIZE

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Formats for each PII kind. Placeholders: `#` is a digit, `&` a hex digit, `%` an octet (0 to 255) and `*` a word.
PII_FORMATS = {
    "email": (
        "*@*.com",
        "*.*@*.org",
        "*.##@*#.*.com",
        "*_*#@*.co.uk",
        "* [at] * [dot] com",
        "*.* [at] *.net",
        "* (at) * (dot) org",
        "*(at)*.de",
    ),
    "ip": (
        "%.%.%.%",
        "%.%.%.%",
        "&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
        "####:&&&:&&&&::&&&&:&&&:&&&&",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "(###) #### ####",
        "## ## ## ## ##",
    ),
}

# Formats that resemble PII but must not be tagged.
HARD_NEGATIVE_FORMATS = (
    *(
        "#",
        "##",
        "####",
        "######",
        "(####)",
        "####-####",
        "#.#",
        "#.##.#",
        "#,###.##",
        "##,###,###",
    ),
    *("####-##-##", "##.##.####", "##/##/####", "##:##", "####-##-## ##:##:##"),
    *(
        "*.com",
        "www.*.org/*",
        "https://*.*.net",
        "@*",
        "*.txt",
        "(*)",
        "[*]",
        "*-*",
        "*: *",
        "&" * 8,
        "&" * 32,
    ),
)

_VALUE_PREFIXES = ("", "", "", "", "", " ", "\n\n", '"')
_VALUE_SUFFIXES = (" ", " ", " ", " ", ". ", ", ", "! ", "\n\n")
_FILLER_TEXT = "We wrote to the office at noon, and had an answer from one of their people within a day."
_PASSAGE_BYTES = 400
_NOISE_FRACTION = 0.15
_PLACEHOLDER_PATTERN = re.compile(r"[#&%*]")


def labelled_examples(
    docs: DataFrame,
    n_examples: int = 8000,
    max_passages: int = 1000,
    seed: int = 0,
    text_column: str = "text",
) -> DataFrame:
    """Generate `n_examples` rows of `text` and `spans` for `Tagger.fit` from at most `max_passages` sampled passages.

    If `docs` contains no text, a built-in sentence is used as the only passage.
    """
    sampled_df = sample_texts(docs, text_column, max_passages, seed)
    start_expr = (
        f"int(pmod(draw, greatest(octet_length(text) - {_PASSAGE_BYTES}, 1))) + 1"
    )
    passages_df = sampled_df.selectExpr(
        "draw", f"substring(binary(text), {start_expr}, {_PASSAGE_BYTES}) AS passage"
    ).distinct()
    passages = [
        row.passage.decode(errors="ignore")
        for row in passages_df.orderBy("draw").take(max_passages)
    ]
    rows = [
        (text, [span._asdict() for span in spans])
        for text, spans in generate_examples(passages, n_examples, seed)
    ]
    return create_small_df(docs.sparkSession, rows, f"text string, spans {SPANS_TYPE}")


def generate_examples(
    passages: Sequence[str], n_examples: int, seed: int
) -> list[tuple[str, list[Span]]]:
    """Generate short labelled texts that interleave words from a passage with synthetic PII and hard negatives."""
    rng = random.Random(seed)
    contexts = [
        words
        for passage in [*passages, _FILLER_TEXT]
        if (words := passage.split()) and not pattern_spans(passage)
    ]
    # Some examples use random letters as context to make the tagger robust to out-of-vocabulary words.
    noise_words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 8)))
        for _ in range(2000)
    ]
    vocabulary = re.findall(r"[a-z]{3,9}", " ".join([*passages, _FILLER_TEXT]).lower())
    placeholder_values = {
        "#": string.digits,
        "&": "0123456789abcdef",
        "%": [str(octet) for octet in range(256)],
        "*": vocabulary,
    }

    def generate_value(formats: Sequence[str]) -> str:
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: rng.choice(placeholder_values[match[0]]), rng.choice(formats)
        )

    def generate_example() -> tuple[str, list[Span]]:
        text, spans, words = (
            "",
            [],
            noise_words if rng.random() < _NOISE_FRACTION else rng.choice(contexts),
        )
        while True:
            start = rng.randrange(len(words))
            text += "".join(
                f"{word} " for word in words[start : start + rng.randint(bool(text), 4)]
            )
            text += rng.choice(_VALUE_PREFIXES)
            kind = rng.choice([*PII_FORMATS, None, None, None])
            value = generate_value(PII_FORMATS.get(kind, HARD_NEGATIVE_FORMATS))
            if len(text) + len(value) >= TRAINING_WINDOW_SIZE:
                return (text + " ".join(words))[:TRAINING_WINDOW_SIZE], spans
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + rng.choice(_VALUE_SUFFIXES)

    return [generate_example() for _ in range(n_examples)]
