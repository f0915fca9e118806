"""Chat formatting for messages with typed content parts, using only Spark SQL functions.

    <turn role="user">What is <image n="1"/> about?</turn>
    <turn role="assistant">It shows that 1 &lt; 2.</turn>

`&` and `<` are escaped in message text, so every `<` in the output belongs to the template and no
message can inject a turn or a placeholder.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_SCHEMA = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"

_TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, '"': "&quot;"}
_TURN_PATTERN = r'(?s)<turn role="([^"]*)">(.*?)</turn>\n'


def _escape(text: Column, escapes: Mapping[str, str]) -> Column:
    text = F.coalesce(F.make_valid_utf8(text), F.lit(""))
    for plain, escaped in escapes.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Reverse the escaping applied to a text or role during formatting."""
    for plain, escaped in reversed(_ROLE_ESCAPES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


@dataclass(frozen=True)
class PartVisitor:
    """Computes the token count for each part type. Subclass it for another model's encoders.

    An attachment without a usable size counts as one tile, one second or one page.
    """

    bytes_per_token: int = 4
    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def text(self, part: Column) -> Column:
        """Estimate text tokens from the byte length, since no tokenizer runs here."""
        return F.ceil(
            F.coalesce(F.octet_length(part["text"]), F.lit(0)) / self.bytes_per_token
        )

    def image(self, part: Column) -> Column:
        """Count image tokens from the number of tiles needed to cover the image."""
        tiles_x, tiles_y = (
            self._units(part[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        return tiles_x * tiles_y * self.tokens_per_tile

    def audio(self, part: Column) -> Column:
        """Count audio tokens from the duration, rounded up to whole seconds."""
        return self._units(part["seconds"]) * self.tokens_per_second

    def document(self, part: Column) -> Column:
        """Count document tokens from the number of pages."""
        return self._units(part["pages"]) * self.tokens_per_page

    @staticmethod
    def _units(size: Column) -> Column:
        return F.greatest(F.ceil(size).try_cast("int"), F.lit(1)).cast("long")

    def visit(self, part: Column) -> Column:
        """Return the part's `type` and `tokens`. Null types are treated as text, unknown types as documents."""

        def build_result(part_type: str) -> Column:
            return F.struct(
                F.lit(part_type).alias("type"),
                getattr(self, part_type)(part).alias("tokens"),
            )

        part_type = F.coalesce(F.lower(part["type"]), F.lit("text"))
        return (
            F.when(part_type == "text", build_result("text"))
            .when(part_type == "image", build_result("image"))
            .when(part_type == "audio", build_result("audio"))
            .otherwise(build_result("document"))
        )


def text_parts(text_col: str) -> Column:
    """Wrap a plain text column in an array containing a single text part."""
    return F.array(
        F.struct(F.lit("text"), F.col(text_col), *[F.lit(None)] * 5).cast(PART_SCHEMA)
    )


def flatten_parts(
    messages: DataFrame, visitor: PartVisitor = PartVisitor()
) -> DataFrame:
    """Explode messages into one row per part, with its `type`, `tokens`, escaped `text` or `uri`, and turn tags.

    No shuffle is required. A message without parts is treated as a single empty text part.
    """
    parts = F.when(F.size("parts") > 0, F.col("parts")).otherwise(F.array(F.lit(None)))
    content_df = messages.select("conv_id", "turn", "role", parts.alias("parts"))
    keyed_df = content_df.select(
        "conv_id",
        "turn",
        "role",
        F.struct(
            F.xxhash64("parts").alias("content"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("tie"),
        F.size("parts").alias("n_parts"),
        "parts",
    )
    exploded_df = keyed_df.select("*", F.posexplode("parts").alias("position", "part"))
    exploded_df = exploded_df.withColumn("visited", visitor.visit(F.col("part")))
    opening_tag = F.concat(
        F.lit('<turn role="'), _escape(F.col("role"), _ROLE_ESCAPES), F.lit('">')
    )
    return exploded_df.select(
        "conv_id",
        "turn",
        "role",
        "tie",
        "position",
        "visited.*",
        "part.uri",
        F.when(F.col("position") == 0, opening_tag).otherwise("").alias("opening"),
        _escape(F.col("part.text"), _TEXT_ESCAPES).alias("text"),
        F.when(F.col("position") == F.col("n_parts") - 1, "</turn>\n")
        .otherwise("")
        .alias("closing"),
    )


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Format messages with `conv_id`, an integer `turn`, `role` and `parts`, an array of `PART_SCHEMA`.

    Returns one row per conversation and `segment` of `turns_per_segment` turn numbers, so that no
    conversation has to fit into one task. Concatenating the segments in order gives the full conversation.

    Each row has the `formatted` text, `n_turns`, `text_tokens`, `attachment_tokens`, the `attachments`
    in placeholder order, and `loss_spans`, which cover only the assistant's text. Spans are
    zero-based and end-exclusive, and are given in both code points and UTF-8 bytes.

    Null texts and roles become empty strings, and null ids form one conversation. Messages with a null turn
    come last, in a null segment. Messages with the same turn are all kept, ordered by role and content hash.
    """
    parts_df = flatten_parts(messages, visitor).withColumn(
        "segment", F.expr(f"turn DIV {turns_per_segment}")
    )
    segment_window = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "role", "tie", "position"
    )
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_text = F.col("type") == "text"

    numbered_df = parts_df.withColumn("n", F.count_if(~is_text).over(running_window))
    placeholder = F.format_string('<%s n="%d"/>', "type", "n")
    bodies_df = numbered_df.withColumn(
        "body", F.when(is_text, F.col("text")).otherwise(placeholder)
    )
    rendered = F.concat("opening", "body", "closing")
    offsets_df = bodies_df.withColumns(
        {
            "end": F.sum(F.length(rendered)).over(running_window) - F.length("closing"),
            "byte_end": F.sum(F.octet_length(rendered)).over(running_window)
            - F.octet_length("closing"),
        }
    ).withColumns(
        {
            "start": F.col("end") - F.length("body"),
            "byte_start": F.col("byte_end") - F.octet_length("body"),
        }
    )

    def collect_sorted(condition: Column, *fields: str | Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))

    in_loss_mask = is_text & (F.col("role") == "assistant") & (F.col("body") != "")
    return offsets_df.groupBy("conv_id", "segment").agg(
        F.array_join(
            collect_sorted(F.lit(True), "end", "position", rendered.alias("text"))[
                "text"
            ],
            "",
        ).alias("formatted"),
        F.count_if(F.col("position") == 0).alias("n_turns"),
        F.sum(F.when(is_text, F.col("tokens")).otherwise(0)).alias("text_tokens"),
        F.sum(F.when(is_text, 0).otherwise(F.col("tokens"))).alias("attachment_tokens"),
        collect_sorted(~is_text, "n", "type", "uri", "tokens", "start", "end").alias(
            "attachments"
        ),
        collect_sorted(in_loss_mask, "start", "end", "byte_start", "byte_end").alias(
            "loss_spans"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the `role` and `text` of each turn. Placeholders are left in the text."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each span in the loss mask."""

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            byte_length = span["byte_end"] - span["byte_start"]
            return unescape(
                F.substring(text_bytes, span["byte_start"] + 1, byte_length).cast(
                    "string"
                )
            )

        return F.transform(loss_spans, extract_span)

    # Use a single-element array so the text is cast to binary once, not once per span.
    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]
