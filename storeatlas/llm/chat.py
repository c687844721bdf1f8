"""Format multimodal conversations for training using only native Spark expressions.

A turn is rendered as `<s>role<|content|>parts</s>`, with its parts on separate lines. A visitor
flattens the parts: text is kept, while images, audio and documents become placeholders such as
`<|image|>`, each recorded with its URI and expanded token count. To prevent turn injection, control
strings in roles and texts are escaped with a backslash after their first character. Parsing
removes the backslash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeatlas.operators.skew import MAX_BROADCAST_ROWS
from storeatlas.session import materialize_as_parquet

TURN_START = "<s>"
CONTENT_START = "<|content|>"
TURN_END = "</s>"
PART_SEPARATOR = "\n"

# Matches the first character of <|...|>, <s>, </s>, [INST] or [/INST], even if already escaped.
CONTROL_PREFIX_PATTERN = r"(<(?=\\*+(?:\||/?s>))|\[(?=\\*+/?INST\]))"

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURNS_PER_SEGMENT = 256


def escape(text: Column) -> Column:
    """Escape all control strings in the text."""
    return F.regexp_replace(text, CONTROL_PREFIX_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Remove the escaping added by `escape`."""
    return F.regexp_replace(text, CONTROL_PREFIX_PATTERN + r"\\", "$1")


def make_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted `PART_FIELDS` are null."""
    values = fields | {"type": F.lit(part_type)}
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


@dataclass(frozen=True)
class PartVisitor:
    """Converts each type of content part to its rendered text and expanded token count.

    A missing or invalid size counts as one patch, token or page. To support another type, add
    a `visit_<type>` method.
    """

    patch_pixels: int = 28
    max_image_tokens: int = 4096
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type, treating a null type as text."""
        part_type = F.coalesce(part["type"], F.lit("text"))
        result = self.placeholder("attachment", part, F.lit(1))
        for method in dir(self):
            if method.startswith("visit_"):
                rendered = getattr(self, method)(part)
                result = F.when(
                    part_type == method.removeprefix("visit_"), rendered
                ).otherwise(result)
        return result

    def visit_text(self, part: Column) -> Column:
        """Render escaped text, treating null as empty."""
        rendered = escape(F.coalesce(part["text"], F.lit("")))
        return self._flat(rendered, F.lit(None), F.lit(None), F.lit(0))

    def visit_image(self, part: Column) -> Column:
        """Render an image at one token per patch, capped as the model downscales large images."""
        patch_cols, patch_rows = (
            F.greatest(F.lit(1), F.ceil(part[dim] / self.patch_pixels))
            for dim in ("width", "height")
        )
        num_tokens = F.least(patch_cols * patch_rows, F.lit(self.max_image_tokens))
        return self.placeholder("image", part, num_tokens)

    def visit_audio(self, part: Column) -> Column:
        """Render audio at a fixed number of tokens per second."""
        seconds = F.when(part["seconds"].between(0, 2**31), part["seconds"])
        return self.placeholder("audio", part, F.ceil(seconds * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        """Render a document at a fixed number of tokens per page."""
        num_tokens = part["pages"].cast("long") * self.tokens_per_page
        return self.placeholder("document", part, num_tokens)

    def placeholder(self, part_type: str, part: Column, num_tokens: Column) -> Column:
        """Build a `<|part_type|>` placeholder that expands to `num_tokens` tokens (at least 1)."""
        rendered = F.lit(f"<|{part_type}|>")
        return self._flat(
            rendered, part["type"], part["uri"], F.greatest(F.lit(1), num_tokens)
        )

    @staticmethod
    def _flat(
        rendered: Column, part_type: Column, uri: Column, num_tokens: Column
    ) -> Column:
        return F.struct(
            rendered.alias("written"),
            part_type.cast("string").alias("type"),
            uri.cast("string").alias("uri"),
            num_tokens.cast("long").alias("tokens"),
        )


def with_text_parts(turns_df: DataFrame) -> DataFrame:
    """Add a `parts` column that wraps each turn's plain `text` in a single text part."""
    return turns_df.withColumn("parts", F.array(make_part("text", text=F.col("text"))))


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` using a single shuffle.

    Each output row has `conv_id`, `segment`, `formatted`, the `loss_spans` covering `trained_role`
    content, and the ordered `attachments`, each with `type`, `uri`, `tokens` and the `start` of its
    placeholder. Offsets are zero-based, end-exclusive code points. To bound row size, conversations
    are split every `turns_per_segment` turn numbers; the ordered segments make up the full text.

    A null role, text or parts array is treated as empty. Null turn numbers sort last; duplicates
    are all kept, ordered by role and content. Rows with a null `conv_id` form one conversation.
    """
    rendered_df = turns_df.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.transform("parts", visitor.visit), F.array()).alias("parts"),
    ).select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_segment).alias("segment"),
        "turn",
        "role",
        F.array_join("parts.written", PART_SEPARATOR).alias("content"),
        _extract_attachments(F.col("parts")).alias("attachments"),
    )
    header = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(CONTENT_START))
    turn_length = F.length(header) + F.length("content") + len(TURN_END)
    cumulative_window = (
        Window.partitionBy("conv_id", "segment")
        .orderBy("turn", "role", "content", "attachments")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = rendered_df.withColumn(
        "end", F.sum(turn_length).over(cumulative_window) - len(TURN_END)
    ).withColumn("start", F.col("end") - F.length("content"))
    turn = F.struct(
        "start",
        F.concat(header, "content", F.lit(TURN_END)).alias("written"),
        F.when(F.col("role") == trained_role, F.struct("start", "end")).alias(
            "loss_span"
        ),
        F.transform(
            "attachments",
            lambda part: part.withField("start", part["start"] + F.col("start")),
        ).alias("attachments"),
    )
    return (
        offsets_df.groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            "segment",
            F.array_join("turns.written", "").alias("formatted"),
            F.array_compact("turns.loss_span").alias("loss_spans"),
            F.flatten("turns.attachments").alias("attachments"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns with unescaped `role` and `text` fields."""
    raw_turns = F.split(formatted, TURN_END)

    def parse_turn(raw_turn: Column) -> Column:
        role = F.substr(
            F.substring_index(raw_turn, CONTENT_START, 1), F.lit(len(TURN_START) + 1)
        )
        text = F.substring_index(raw_turn, CONTENT_START, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(raw_turns, 1, F.size(raw_turns) - 1), parse_turn)


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text covered by each span of the loss mask."""
    return F.transform(
        spans,
        lambda span: unescape(formatted.substr(span.start + 1, span.end - span.start)),
    )


def audit_conversations(segments_df: DataFrame) -> DataFrame:
    """Parse formatted segments and return counts and SHA-256 digests, one row per conversation.

    Hashing requires the full text, so each conversation must fit in a single column value.
    Only multi-segment conversations are shuffled for reassembly.
    """
    multi_segment_ids_df = materialize_as_parquet(
        segments_df.filter("segment != 0").selectExpr("conv_id AS divided").distinct()
    )
    if multi_segment_ids_df.count() <= MAX_BROADCAST_ROWS:
        multi_segment_ids_df = F.broadcast(multi_segment_ids_df)
    single_segment_df, multi_segment_df = (
        _parse_segments(
            segments_df.join(multi_segment_ids_df, F.expr("conv_id <=> divided"), how)
        )
        for how in ("left_anti", "left_semi")
    )
    sum_columns = ("n_turns", "formatted_chars", "n_attachments", "attachment_tokens")
    sorted_segments = F.sort_array(F.collect_list(F.struct("segment", "lines", "loss")))
    reassembled_df = multi_segment_df.groupBy("conv_id").agg(
        *(
            F.array_join(sorted_segments[name], "").alias(name)
            for name in ("lines", "loss")
        ),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    return reassembled_df.unionByName(single_segment_df.drop("segment")).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        *sum_columns[1:],
    )


def _parse_segments(segments_df: DataFrame) -> DataFrame:
    """Parse each segment into `lines` (roles and texts), `loss` (loss span text) and counts."""
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return segments_df.withColumn("turns", parse_turns(F.col("formatted"))).select(
        "conv_id",
        "segment",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        F.array_join(
            extract_masked_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("formatted").alias("formatted_chars"),
        F.size("attachments").alias("n_attachments"),
        F.expr("aggregate(attachments.tokens, 0L, (a, b) -> a + b)").alias(
            "attachment_tokens"
        ),
    )


def _extract_attachments(parts: Column) -> Column:
    """Return the flattened non-text parts, each with its start offset in the turn's content."""
    offsets = F.aggregate(
        parts,
        F.array(F.lit(0)).cast("array<long>"),
        lambda acc, part: F.array_append(
            acc, F.element_at(acc, -1) + F.length(part.written) + len(PART_SEPARATOR)
        ),
    )
    parts_with_offsets = F.zip_with(
        parts,
        offsets,
        lambda part, start: part.dropFields("written").withField("start", start),
    )
    return F.filter(parts_with_offsets, lambda part: part["type"].isNotNull())
