"""Format conversation pairs for preference training, using only built-in DataFrame functions.

The common prefix of the chosen and rejected conversations is rendered once, as the prompt. The remaining turns on
each side form that side's completion, which comes with a loss mask.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    struct,
    transform,
    when,
)

from txrisk.frames import aggregate, union_tagged
from txrisk.functions.sql import quote
from txrisk.operators.joins import Lookup

SIDES = ("chosen", "rejected")

_MASK_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns. Defaults to ChatML.

    Each turn is rendered as `before_role`, its role, `before_text`, its text and `after_text`. The loss mask covers
    both the text and `after_text` of turns in `trained_roles`, so that the model learns when to stop.
    """

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: Sequence[str] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return array_join(
            transform(turns, lambda turn: concat(self._head(turn), self._body(turn))),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for `render(turns)` as half-open `[start, end)` spans of code point offsets."""

        def merge_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self._head(turn))
            end = start + length(self._body(turn))
            with_span = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"].isin(*self.trained_roles), with_span).otherwise(
                acc["spans"]
            )
            return struct(end.alias("length"), spans.alias("spans"))

        initial = struct(
            lit(0).cast("long").alias("length"), array().cast(_MASK_TYPE).alias("spans")
        )
        return F.aggregate(turns, initial, merge_turn, lambda acc: acc["spans"])

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.before_text))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.after_text))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
    id_column: str = "conv_id",
) -> DataFrame:
    """Build preference pairs from two DataFrames of turns (id, `turn`, `role`, `text`), shuffling the text once.

    Returns `pair_id`, `part`, `n_prompt_turns`, `prompt`, `chosen`, `chosen_mask`, `rejected`, `rejected_mask` and
    `status`. The status is the first match among 'identical' (no completions), 'no_prompt' and 'no_answer' (one side
    has nothing to train on), and 'ok' otherwise.

    Each pair is a single row with part 0, unless its turn numbers reach `turns_per_row`. Longer pairs are split into
    one row per range of `turns_per_row` turn numbers, so no row or task has to hold an unbounded conversation.
    Concatenating the parts in order gives the full prompt and completions. Every part has the status of the whole pair.

    Turns are sorted by number, role and text, and compared on role and text. Duplicate rows are dropped. A null turn
    number sorts first in part 0, a null role becomes `missing_role`, and null text becomes an empty string. Rows with
    a null id are dropped, and a side with no rows is treated as an empty conversation. Other columns are ignored, and
    empty inputs produce an empty result.
    """
    columns = [
        col(quote(id_column)).alias("pair_id"),
        expr(f"coalesce(bigint(turn) DIV {turns_per_row}, 0) AS part"),
        col("turn").cast("long"),
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    ]
    turns = union_tagged(
        {"chosen": chosen.select(columns), "rejected": rejected.select(columns)}, "side"
    )
    turns = turns.filter("pair_id IS NOT NULL")

    parts = _classify_multipart_pairs(turns, template).join_to(
        _compare_parts(turns), "pair_id"
    )
    parts = parts.withColumn(
        "n_prompt_turns", expr("IF(part > fork_part, 0, n_common)")
    )
    completions = {
        side: expr(f"slice({side}_turns, n_prompt_turns + 1, size({side}_turns))")
        for side in SIDES
    }
    formatted = parts.select(
        "pair_id",
        "part",
        "n_prompt_turns",
        template.render(expr("slice(chosen_turns, 1, n_prompt_turns)")).alias("prompt"),
        template.render(completions["chosen"]).alias("chosen"),
        template.mask(completions["chosen"]).alias("chosen_mask"),
        template.render(completions["rejected"]).alias("rejected"),
        template.mask(completions["rejected"]).alias("rejected_mask"),
        "status",
    )
    status = _status_expr(
        "chosen = '' AND rejected = ''",
        "n_prompt_turns > 0",
        "size(chosen_mask) > 0 AND size(rejected_mask) > 0",
    )
    return formatted.withColumn("status", coalesce("status", expr(status)))


def _status_expr(is_identical: str, has_prompt: str, has_answers: str) -> str:
    return f"""
        CASE WHEN {is_identical} THEN 'identical'
             WHEN NOT ({has_prompt}) THEN 'no_prompt'
             WHEN {has_answers} THEN 'ok'
             ELSE 'no_answer' END
    """


def _compare_parts(turns: DataFrame) -> DataFrame:
    """Collect each side's sorted turns per pair and part, and add their common prefix length as `n_common`."""
    agg_exprs = {
        f"{side}_turns": f"sort_array(collect_set(struct(turn, role, text)) FILTER (WHERE side = '{side}'))"
        for side in SIDES
    }
    matches = "zip_with(chosen_turns, rejected_turns, (a, b) -> a.role <=> b.role AND a.text <=> b.text)"
    n_common = expr(f"int(array_position(array_append({matches}, false), false)) - 1")
    return aggregate(turns, ["pair_id", "part"], **agg_exprs).withColumn(
        "n_common", n_common
    )


def _classify_multipart_pairs(turns: DataFrame, template: ChatTemplate) -> Lookup:
    """Return a lookup of each multipart pair's `status` and `fork_part`, the first part where the sides diverge.

    Identifying the multipart pairs does not read the text column.
    """
    multipart_pairs = aggregate(
        turns, ["pair_id"], is_long="min(part) < max(part)"
    ).filter("is_long")
    parts = _compare_parts(
        Lookup.of(multipart_pairs).join_to(turns, "pair_id", "left_semi")
    )
    parts = parts.withColumn(
        "trained_roles", lit(list(template.trained_roles)).cast("array<string>")
    )
    fork_part = "min(part) FILTER (WHERE n_common < greatest(size(chosen_turns), size(rejected_turns)))"

    def has_answer_expr(side: str) -> str:
        roles = f"{side}_turns.role"
        suffix_roles = f"slice({roles}, n_common + 1, size({roles}))"
        last_trained_part = (
            f"max(part) FILTER (WHERE arrays_overlap({roles}, trained_roles))"
        )
        return f"(bool_or(arrays_overlap({suffix_roles}, trained_roles)) OR {last_trained_part} > {fork_part})"

    status = _status_expr(
        f"{fork_part} IS NULL",
        "min_by(n_common, part) > 0",
        " AND ".join(map(has_answer_expr, SIDES)),
    )
    return Lookup.of(aggregate(parts, ["pair_id"], fork_part=fork_part, status=status))
