"""Formatting conversations of typed content parts as training text with a loss mask.

A turn's content is an array of parts: text, image, audio or document. One pass over the parts
turns them into a string, in order: text is escaped, any other part becomes a placeholder, and
its reference and the number of tokens it will expand to are recorded beside the string.

Template, one block per turn::

    <|im_start|>ROLE
    CONTENT<|im_end|>

Control strings start with ``<|``. Inside roles and texts that pair is written ``<\\|`` (and
``<\\|`` is written ``<\\\\|``, and so on), so no text can forge a turn and every text can be read
back unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

START = "<|im_start|>"
END = "<|im_end|>\n"
#: Stands for a line break inside a role, whose end is the first line break of a block.
ROLE_BREAK = "<|break|>"
ATTACHMENTS = ("image", "audio", "document")

PART = (
    "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
)


@dataclass(frozen=True)
class Expansion:
    """How many tokens an attachment takes once a model's encoder has expanded it."""

    image_patch: int = 28
    audio_tokens_per_second: float = 25.0
    document_tokens_per_page: int = 1024


def escape(text: Column) -> Column:
    """Write ``<|`` so that it cannot be taken for a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_part(text: Column) -> Column:
    """An array of parts that holds one text."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            text.alias("text"),
            F.lit(None).cast("string").alias("ref"),
            F.lit(None).cast("int").alias("width"),
            F.lit(None).cast("int").alias("height"),
            F.lit(None).cast("double").alias("seconds"),
            F.lit(None).cast("int").alias("pages"),
        )
    )


def flatten_parts(parts: Column) -> Column:
    """A turn's content: escaped texts and placeholders such as ``<|image|>``, one per line."""

    def visit(part: Column) -> Column:
        return F.when(part["kind"].isin(*ATTACHMENTS), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(
            escape(F.coalesce(part["text"], F.lit("")))
        )

    return F.array_join(F.transform(F.coalesce(parts, F.array().cast(f"array<{PART}>")), visit), "\n")


def attachments_of(parts: Column, expansion: Expansion = Expansion()) -> Column:
    """References of a turn's attachments in placeholder order, with their expanded token counts."""

    def count(part: Column) -> Column:
        patches = [
            F.ceil(F.coalesce(part[side], F.lit(0)) / F.lit(expansion.image_patch)) for side in ("width", "height")
        ]
        return (
            F.when(part["kind"] == "image", patches[0] * patches[1])
            .when(
                part["kind"] == "audio",
                F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * F.lit(expansion.audio_tokens_per_second)),
            )
            .otherwise(F.coalesce(part["pages"], F.lit(0)) * F.lit(expansion.document_tokens_per_page))
            .cast("long")
        )

    return F.transform(
        F.filter(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda p: p["kind"].isin(*ATTACHMENTS)),
        lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), count(p).alias("n_tokens")),
    )


def format_conversations(
    turns: DataFrame, learn_from: str = "assistant", expansion: Expansion = Expansion()
) -> DataFrame:
    """One row per conversation: its training text, loss mask and attachments.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``; other columns are ignored. Turns
    are put in order of ``turn``, nulls first; ties go by role, then content, and repeated rows
    stay repeated. A null role or text is empty; a part of unknown kind is text. An empty table
    gives an empty result.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (start and length in code points of the
    contents of ``learn_from`` turns, in order) and ``attachments``.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(ROLE_BREAK))
    blocks = turns.select(
        "conv_id",
        "turn",
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        flatten_parts(F.col("parts")).alias("content"),
        F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("learn"),
        attachments_of(F.col("parts"), expansion).alias("attachments"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "head", "content")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    block_chars = F.length("head") + F.length("content") + F.lit(len(END))
    placed = blocks.withColumns(
        {
            "place": F.row_number().over(in_order),
            "offset": F.coalesce(F.sum(block_chars.cast("long")).over(before), F.lit(0).cast("long")),
        }
    )
    listed = placed.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "place",
                    F.concat("head", "content", F.lit(END)).alias("block"),
                    F.struct(
                        (F.col("offset") + F.length("head")).alias("start"),
                        F.length("content").cast("long").alias("length"),
                    ).alias("span"),
                    "learn",
                    "attachments",
                )
            )
        ).alias("blocks")
    )
    return listed.select(
        "conv_id",
        F.array_join(F.transform("blocks", lambda b: b["block"]), "").alias("formatted"),
        F.transform(F.filter("blocks", lambda b: b["learn"]), lambda b: b["span"]).alias("loss_spans"),
        F.flatten(F.transform("blocks", lambda b: b["attachments"])).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``, unescaped."""
    blocks = F.split(formatted, r"<\|im_end\|>\n", -1)

    def turn(block: Column) -> Column:
        body = F.substr(block, F.lit(len(START) + 1))
        role = F.substring_index(body, "\n", 1)
        return F.struct(
            unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
            unescape(F.substr(body, F.length(role) + F.lit(2))).alias("text"),
        )

    return F.transform(F.filter(blocks, lambda b: b != ""), turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.array_join(
        F.transform(
            loss_spans,
            lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))),
        ),
        "",
    )
