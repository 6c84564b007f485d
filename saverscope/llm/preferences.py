"""Formatting pairs of conversations for preference training.

The turns with which the chosen and the rejected conversation both begin are rendered once, as the
prompt. What follows in each is its completion, with a mask of the parts that the model is trained
on. Only built-in functions run, and formatting needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    expr,
    get,
    greatest,
    ifnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from saverscope.llm.columns import index_range, let, with_struct_fields


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `before_role`, its role, `after_role`, its text, `end_of_turn` and `separator`."""

    before_role: str
    after_role: str
    end_of_turn: str
    separator: str
    trained_roles: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>", "\n")


def pair_conversations(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Turn two tables of (`conv_id`, `turn`, `role`, `text`) into a row per `conv_id`.

    `chosen` and `rejected` are its arrays of (`role`, `text`) in turn order, empty where a table
    lacks the conversation. A conversation becomes one training example, so like a document it must
    fit in a row. Null turn numbers come last, turns with the same number are ordered by role and
    text, and a repeated row counts once. A turn with a null `conv_id` is a conversation of its own.
    Other columns are not read.
    """
    turn = "struct(turn IS NULL AS is_last, turn, role, text) AS turn"
    turns = chosen.selectExpr("conv_id", "true AS is_chosen", turn).unionByName(
        rejected.selectExpr("conv_id", "false AS is_chosen", turn)
    )

    def conversation(side: Column) -> Column:
        in_order = sort_array(collect_set(when(side, col("turn"))))
        return transform(in_order, lambda each: each.dropFields("is_last", "turn"))

    sides = conversation(col("is_chosen")), conversation(~col("is_chosen"))
    return (
        turns.groupBy("conv_id", expr("if(conv_id IS NULL, turn, NULL) AS orphan"))
        .agg(sides[0].alias("chosen"), sides[1].alias("rejected"))
        .drop("orphan")
    )


def format_preferences(pairs: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Render the arrays of (`role`, `text`) in `chosen` and `rejected` as prompt and completions.

    `prompt` holds the `n_prompt_turns` turns of their longest common prefix, and `chosen` and
    `rejected` become the rest of each. `chosen_mask` and `rejected_mask` list the trained spans of
    a completion: the text and end marker of each turn in a trained role, as (`start`, `end`) in
    code points from 0, the end excluded. They come from lengths, so markers inside a text cannot
    move them. `status` is `ok`, or why the pair teaches nothing: `identical`, `no_prompt`, or
    `nothing_trained` if a completion has no trained turn. No pair is dropped.

    A null array has no turns. A null role or text is rendered and compared as an empty one. Rows
    are treated one by one, and added columns replace those of the same name.
    """
    sides = struct(
        _normalize_turns("chosen").alias("chosen"),
        _normalize_turns("rejected").alias("rejected"),
    )

    def formatted(chosen: Column, rejected: Column, shared: Column) -> Column:
        rests = [F.slice(side, shared + 1, size(side)) for side in (chosen, rejected)]
        trains = [
            exists(rest, lambda turn: _has_trained_role(turn, template))
            for rest in rests
        ]
        status = (
            when(greatest(size(chosen), size(rejected)) == shared, "identical")
            .when(shared == 0, "no_prompt")
            .when(~(trains[0] & trains[1]), "nothing_trained")
            .otherwise("ok")
        )
        return struct(
            status.alias("status"),
            shared.alias("n_prompt_turns"),
            _render_turns(F.slice(chosen, 1, shared), template).alias("prompt"),
            _render_turns(rests[0], template).alias("chosen"),
            _render_turns(rests[1], template).alias("rejected"),
            let(rests[0], lambda turns: _mask(turns, template)).alias("chosen_mask"),
            let(rests[1], lambda turns: _mask(turns, template)).alias("rejected_mask"),
        )

    def split(both: Column) -> Column:
        chosen = both["chosen"]
        rejected = both["rejected"]
        agree = array_append(
            zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b)), False
        )
        common = array_position(agree, False).cast("int") - 1
        return let(common, lambda shared: formatted(chosen, rejected, shared))

    return with_struct_fields(pairs, let(sides, split))


def _normalize_turns(column: str) -> Column:
    def filled(turn: Column) -> Column:
        return struct(
            *(ifnull(turn[name], lit("")).alias(name) for name in ("role", "text"))
        )

    return coalesce(transform(column, filled), array())


def _has_trained_role(turn: Column, template: ChatTemplate) -> Column:
    return turn["role"].isin(*template.trained_roles)


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def rendered(turn: Column) -> Column:
        opening = lit(template.before_role), turn["role"], lit(template.after_role)
        return concat(
            *opening, turn["text"], lit(template.end_of_turn + template.separator)
        )

    return concat_ws("", transform(turns, rendered))


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def trained_length(turn: Column) -> Column:
        return length(turn["text"]) + len(template.end_of_turn)

    def span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.separator)
        bounds = struct((end - trained_length(turn)).alias("start"), end.alias("end"))
        return when(_has_trained_role(turn, template), bounds)

    markup = len(template.before_role + template.after_role + template.separator)
    lengths = transform(
        turns, lambda one: markup + length(one["role"]) + trained_length(one)
    )
    return array_compact(zip_with(turns, _prefix_sums(lengths), span))


def _prefix_sums(values: Column) -> Column:
    """Prefix sums by doubling, as appending to an array would copy it for every element."""

    def doubled(sums: Column, step: Column) -> Column:
        reach = F.pow(2, step).cast("int")
        return transform(
            sums, lambda own, at: own + ifnull(get(sums, at - reach), lit(0))
        )

    return let(
        values,
        lambda own: aggregate(index_range(length(F.bin(size(own)))), own, doubled),
    )
