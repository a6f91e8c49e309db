"""Format chosen and rejected conversations for preference training, using only Spark SQL.

The common prefix of both conversations is rendered once, as the prompt. The remaining turns on
each side form its completion, with a character-level loss mask.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn. Defaults to the public ChatML format."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            return F.concat(
                self._header(turn), self._body(turn), F.lit(self.after_turn)
            )

        return F.array_join(F.transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the trained role's spans in :meth:`render` output, with end-of-turn markers."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._header(turn))
            stop = start + F.length(self._body(turn))
            span = F.struct(start.alias("start"), stop.alias("stop"))
            appended = F.array_append(acc["spans"], span)
            spans = F.when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return F.struct(
                (stop + len(self.after_turn)).alias("length"), spans.alias("spans")
            )

        empty_spans = F.array().cast("array<struct<start:int,stop:int>>")
        initial = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial, accumulate_spans)["spans"]

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.end_of_turn))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Build preference pairs from two tables of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, the number of ``shared_turns``, the ``prompt``, the completions
    ``chosen`` and ``rejected``, and ``chosen_mask`` and ``rejected_mask``: 0-based character spans
    from ``start`` to ``stop`` (exclusive). Turns are compared by role and text.

    Each pair is normally one row, with ``part`` 0. If its turn numbers reach ``turns_per_row``, it
    is split into further parts, whose prompts and completions continue the previous ones. Very long
    conversations are therefore formatted in full without being collected in a single task.

    Identical conversations have only a prompt, and unmatched ones only a completion. Rows are
    deduplicated. Turns are ordered by number (nulls first), then by role and text. A null role
    becomes ``unknown``, null text becomes empty, and rows with a null ``conv_id`` are dropped. Text
    is neither truncated nor escaped, other columns are ignored, and empty input produces no rows.
    """
    turns = _select_turns(chosen, "chosen").unionByName(
        _select_turns(rejected, "rejected")
    )
    part = F.expr(f"greatest(turn.number, 0) DIV {turns_per_row}").alias("part")
    side_turns = (F.when(F.col("side") == side, F.col("turn")) for side in SIDES)
    aggs = (
        F.sort_array(F.collect_set(turn)).alias(side)
        for turn, side in zip(side_turns, SIDES)
    )
    parts = turns.groupBy("conv_id", part).agg(*aggs)

    turn_matches = F.zip_with(
        *SIDES, lambda a, b: _drop_turn_number(a).eqNullSafe(_drop_turn_number(b))
    )
    first_difference = F.array_position(turn_matches, False)
    compared = parts.withColumn("first_difference", first_difference)
    prefix_len = F.expr(
        "if(first_difference = 0, size(chosen), first_difference - 1)"
    ).cast("int")
    shared_turns = F.when(F.col("after_fork"), 0).otherwise(prefix_len)
    pairs = compared.join(
        _find_parts_after_divergence(compared), ["conv_id", "part"], "left"
    )
    pairs = pairs.withColumn("shared_turns", shared_turns)

    completions = {
        side: F.slice(side, F.col("shared_turns") + 1, F.size(side)) for side in SIDES
    }
    return pairs.select(
        "conv_id",
        "part",
        "shared_turns",
        template.render(F.slice("chosen", 1, F.col("shared_turns"))).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in SIDES),
        *(template.mask(completions[side]).alias(f"{side}_mask") for side in SIDES),
    )


def _select_turns(df: DataFrame, side: str) -> DataFrame:
    return df.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"'{side}' AS side",
        "(bigint(turn) AS number, nvl(role, 'unknown') AS role, nvl(text, '') AS text) AS turn",
    )


def _drop_turn_number(turn: Column) -> Column:
    return turn.dropFields("number")


def _find_parts_after_divergence(compared: DataFrame) -> DataFrame:
    """Flag the parts after a pair's first divergent part. These have no shared prompt turns."""
    divergent = compared.where("first_difference > 0")
    first_divergence = divergent.groupBy("conv_id").agg(F.min("part").alias("fork"))
    parts = (
        compared.where("part > 0")
        .select("conv_id", "part")
        .join(first_divergence, "conv_id")
    )
    return parts.selectExpr("conv_id", "part", "part > fork AS after_fork")
