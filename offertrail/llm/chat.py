"""Render conversations for training, once from each participant's perspective.

In each rendering one participant is the assistant, and only that participant's messages
contribute to the loss. All others are named users. System messages keep their role.

    <|im_start|>user name=ana
    Shall we start?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>
"""

from __future__ import annotations

from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    isnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from offertrail.llm.columns import (
    bind,
    evaluate_once,
    prefix_scan,
    salted_join,
    text_or_empty,
    with_struct_fields,
)
from offertrail.llm.pretokens import (
    SLICE_BYTES,
    CachingEncoder,
    broadcast_tokenizer,
    encoder_of,
)
from offertrail.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from offertrail.llm.words import iter_slices
from offertrail.operators.joins import lookup_join
from offertrail.operators.ordering import with_exclusive_prefix_sum
from offertrail.storage import materialize_with_metrics

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

# Conversations above this size are split into consecutive parts to avoid oversized rows.
PART_BYTES = 1 << 20

_MARKUP_BYTES = 48


def render_speaker_perspectives(
    turns_df: DataFrame, speaker_col: str = "role", *, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Render conversations from rows of ``conv_id``, ``turn``, ``text`` and a speaker column.

    Returns ``conv_id``, ``speaker``, ``part``, ``n_messages``, the rendered ``text``, and
    ``loss_spans``: end-exclusive code point ranges covering the speaker's messages and their end
    tokens. Most conversations have only part 0. Longer ones are split at message boundaries, and
    each participant gets every part; concatenating them by ``part`` gives the full conversation.

    Messages are ordered by turn (nulls last), then by speaker and text. Duplicate rows are kept.
    Null text becomes empty, a null speaker becomes ``unknown``, and rows with a null id form one
    conversation. Special tokens in texts and names are escaped. System-only conversations have no
    participants and yield no rows, as does empty input. Other columns are ignored.
    """
    speaker_name = coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER))
    message = struct(
        isnull("turn").alias("is_last"),
        "turn",
        make_valid_utf8(speaker_name).alias("speaker"),
        text_or_empty().alias("text"),
    )
    # Wrap the id in a struct to make it a null-safe join key.
    messages_df = turns_df.select(
        struct("conv_id").alias("conversation"), message.alias("message")
    )
    views_df = _build_speaker_views(messages_df, part_bytes)
    rendered = transform("messages", lambda msg: _render_message(msg, col("speaker")))
    views_df = views_df.withColumn("rendered", evaluate_once(rendered))
    return views_df.select(
        "conversation.conv_id",
        "speaker",
        "part",
        size("rendered").alias("n_messages"),
        array_join("rendered.whole", "").alias("text"),
        _compute_loss_spans(col("rendered")).alias("loss_spans"),
    )


def with_token_masks(rendered_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``input_ids`` and a ``loss_mask`` of equal length to rendered conversations.

    Segments inside and between loss spans are tokenized separately, so no token is partially
    masked. Existing columns with the same names are replaced.
    """
    tokenizer = broadcast_tokenizer(rendered_df.sparkSession, tokenizer_path)

    @arrow_udf("input_ids array<int>, loss_mask array<boolean>")
    def tokenize(texts: pa.Array, boundaries: pa.Array) -> pa.Array:
        encoder = encoder_of(tokenizer.value)
        results, offset = [], 0
        for batch in iter_slices(texts, SLICE_BYTES):
            batch_boundaries = RaggedArray.from_lists(
                boundaries.slice(offset, len(batch))
            )
            results.append(_tokenize_with_masks(batch, batch_boundaries, encoder))
            offset += len(batch)
        return pa.concat_arrays(results)

    boundaries = flatten(
        transform("loss_spans", lambda span: array(span["start"], span["end"]))
    )
    return with_struct_fields(rendered_df, tokenize("text", boundaries))


def _build_speaker_views(messages_df: DataFrame, part_bytes: int) -> DataFrame:
    """Return the ordered ``messages`` of each ``part``, once per conversation ``speaker``."""
    n_bytes = (
        octet_length("message.text") + octet_length("message.speaker") + _MARKUP_BYTES
    )
    messages_df = messages_df.withColumn("n_bytes", n_bytes.cast("long"))
    sizes_df = messages_df.groupBy("conversation").agg(F.sum("n_bytes").alias("total"))
    long_keys_df, metrics = materialize_with_metrics(
        sizes_df.where(col("total") > part_bytes).drop("total"), count=count("*")
    )
    if not metrics["count"]:
        return _build_unsplit_views(messages_df)
    short_df = lookup_join(messages_df, long_keys_df, ["conversation"], "anti")
    long_df = lookup_join(messages_df, long_keys_df, ["conversation"], "semi")
    return _build_unsplit_views(short_df).unionByName(
        _build_split_views(long_df, part_bytes)
    )


def _build_unsplit_views(messages_df: DataFrame) -> DataFrame:
    parts_df = _collect_messages(messages_df.withColumn("part", lit(0).cast("long")))
    speakers = array_remove(array_distinct("messages.speaker"), SYSTEM)
    return parts_df.withColumn("speaker", explode(speakers))


def _build_split_views(messages_df: DataFrame, part_bytes: int) -> DataFrame:
    """Assign parts by a range-partitioned prefix sum of sizes, so no task holds all messages."""
    offsets_df = with_exclusive_prefix_sum(
        messages_df, ["conversation", "message"], "n_bytes", "position"
    )
    start_offsets_df = offsets_df.groupBy("conversation").agg(
        F.min("position").alias("first")
    )
    offsets_df = lookup_join(offsets_df, start_offsets_df, ["conversation"])
    parts_df = _collect_messages(
        offsets_df.withColumn("part", expr(f"(position - first) DIV {part_bytes}"))
    )
    speakers_df = messages_df.select("conversation", "message.speaker").distinct()
    return salted_join(
        parts_df, speakers_df.where(col("speaker") != SYSTEM), ["conversation"], "part"
    )


def _collect_messages(messages_df: DataFrame) -> DataFrame:
    sorted_messages = sort_array(collect_list("message")).alias("messages")
    return messages_df.groupBy("conversation", "part").agg(sorted_messages)


def _render_message(message: Column, assistant: Column) -> Column:
    speaker = message["speaker"]
    name = regexp_replace(_escape_special_tokens(speaker), r"\s", "_")
    header = (
        when(speaker == assistant, "assistant")
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(concat(lit("user name="), name))
    )
    return bind(
        concat(_escape_special_tokens(message["text"]), lit(END)),
        lambda body: struct(
            concat(lit(START), header, lit("\n"), body, lit("\n")).alias("whole"),
            when(speaker == assistant, length(body)).alias("n_trained"),
        ),
    )


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|"), lit("< |"))


def _compute_loss_spans(rendered: Column) -> Column:
    def build_span(message: Column, line_end: Column) -> Column:
        end = line_end - 1
        return struct((end - message["n_trained"]).alias("start"), end.alias("end"))

    end_offsets = prefix_scan(
        transform(rendered, lambda message: length(message["whole"])), add
    )
    return F.filter(
        zip_with(rendered, end_offsets, build_span),
        lambda span: span["start"].isNotNull(),
    )


def _tokenize_with_masks(
    texts: pa.Array, boundaries: RaggedArray, encoder: CachingEncoder
) -> pa.StructArray:
    segments = [
        text[start:end]
        for row_idx, text in enumerate(texts.to_pylist())
        for start, end in pairwise([0, *boundaries[row_idx].tolist(), len(text)])
    ]
    token_ids = encoder.encode(pa.array(segments, pa.string()))
    n_segments = boundaries.lengths + 1
    is_loss_segment = concat_ranges(np.zeros_like(n_segments), n_segments) % 2 == 1
    input_ids = RaggedArray(
        token_ids.values.astype(np.int32),
        token_ids.offsets[lengths_to_offsets(n_segments)],
    )
    columns = [
        input_ids.to_lists(),
        input_ids.holding(token_ids.spread(is_loss_segment)).to_lists(),
    ]
    return pa.StructArray.from_arrays(columns, ["input_ids", "loss_mask"])
