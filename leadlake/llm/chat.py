"""Columnar formatting of conversations as templated text with a loss mask."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType

from leadlake.llm.buffers import (
    PORTION_BYTES,
    to_flat_bytes,
    sizes_to_offsets,
    iter_batch_slices,
    concat_ranges,
)
from leadlake.llm.frames import text_or_empty
from leadlake.operators.joins import join_on, lookup_join
from leadlake.operators.ordered import OrderedGroups, exclusive_running_sum
from leadlake.schemas import STRING, make_struct
from leadlake.sources.scratch import release_staged, stage

ESCAPE = "\\"

# A turn occupies one slot in its part per this many bytes, rounded up.
TURN_SLOT_BYTES = 8192

_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    The three delimiters and the ``reserved`` strings are escaped to prevent injection: inside a
    role or text, a backslash is inserted after their first character, and existing backslashes are
    doubled.
    """

    opening: str = "<|role|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.controls
        if len(set(controls)) < len(controls):
            raise ValueError("The control strings must differ.")
        if any(len(control) < 2 or ESCAPE in control for control in controls):
            raise ValueError(
                "A control string has two or more characters and no backslash."
            )
        for left in controls:
            for right in controls:
                suffixes = [left[i:] for i in range(left == right, len(left))]
                if any(
                    right.startswith(suffix) or suffix.startswith(right)
                    for suffix in suffixes
                ):
                    raise ValueError(
                        f"The control strings {left} and {right} can overlap."
                    )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which only the template may emit unescaped."""
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes and control strings in ``texts``. Reversed by ``unescape``."""
        texts = pc.replace_substring(texts, ESCAPE, 2 * ESCAPE)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + ESCAPE + control[1:]
            )
        return texts

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into the original (role, text) pair of each turn."""
        turns = (
            turn.removeprefix(self.opening)
            for turn in formatted.split(self.closing)[:-1]
        )
        return [tuple(map(unescape, turn.split(self.separator))) for turn in turns]


def unescape(text: str) -> str:
    """Restore an escaped role or text to its original value."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``text`` rows as one row per conversation part.

    The output has ``conv_id``, ``part``, the ``formatted`` text, and ``loss_spans``: the ``start``
    and exclusive ``end`` offsets, in code points, of each trained role's text. A part holds at most
    ``turns_per_part`` turns (fewer if they are long), so a very long conversation is distributed
    across tasks regardless of its turn numbering. Parts are numbered from 0, and concatenating them
    in order gives the full conversation.

    A null text or role is treated as empty, and a single text is never split across parts. Turns
    with a null number sort last. Turns with the same number, including duplicate rows, are all kept
    and ordered by role and text. Rows with a null ID form one conversation. Empty input produces
    empty output, and other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("A part holds at least one turn.")
    role = F.coalesce("role", F.lit("")).alias("role")
    normalized_df = turns.select("conv_id", "turn", role, text_or_empty().alias("text"))
    sized_df = normalized_df.withColumn(
        "size", F.octet_length("role") + F.octet_length("text")
    )
    turn = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role", "text")
    parts_df = (
        _assign_parts(sized_df, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.sum("size").alias("size"),
        )
    )

    @F.arrow_udf("formatted string, loss_spans array<struct<start: long, end: long>>")
    def render_batch(chats: pa.Array, sizes: pa.Array) -> pa.Array:
        slices = iter_batch_slices(sizes.to_numpy(), PORTION_BYTES)
        return pa.concat_arrays(
            [_render_chats(chats[row_slice], template) for row_slice in slices]
        )

    rendered_df = parts_df.withColumn("chat", render_batch("turns", "size"))
    return rendered_df.select("conv_id", "part", "chat.*")


def _assign_parts(turns: DataFrame, slots_per_part: int) -> DataFrame:
    """Assign each turn a ``part`` based on the slots used by earlier turns in its conversation.

    Conversations that fit in one part always get part 0, so only oversized ones need sorting.
    """
    slots = F.least(
        F.ceil(F.greatest("size", F.lit(1)) / TURN_SLOT_BYTES), F.lit(slots_per_part)
    )
    oversized_df = stage(
        turns.groupBy("conv_id")
        .agg(F.count("*").alias("count"), F.sum(slots).alias("places"))
        .where(F.col("places") > slots_per_part)
    )
    first_part = F.lit(0).cast("long")
    if oversized_df.isEmpty():
        release_staged(oversized_df)
        return turns.withColumn("part", first_part)
    single_part_df, multipart_df = (
        lookup_join(
            turns,
            oversized_df.select("conv_id"),
            ["conv_id"],
            how,
            True,
            counts=oversized_df,
        )
        for how in ("left_anti", "left_semi")
    )
    # Duplicate rows are interchangeable, so the source partition ID is a safe tiebreaker that lets
    # them be split across ranges.
    order_by = [F.asc_nulls_last("turn"), "role", "text", "origin"]
    groups = OrderedGroups(
        multipart_df.withColumn("origin", F.spark_partition_id()), ["conv_id"], order_by
    )
    numbered_df = groups.scan(taken=exclusive_running_sum(slots)).selectExpr(
        *turns.columns, f"taken DIV {slots_per_part} AS part"
    )
    return single_part_df.withColumn("part", first_part).union(numbered_df)


def _render_chats(chats: pa.Array, template: ChatTemplate) -> pa.Array:
    turns = chats.flatten()
    chat_offsets = sizes_to_offsets(chats.value_lengths().to_numpy())
    segments = [
        pa.repeat(template.opening, len(turns)),
        template.escape(turns.field("role")),
        pa.repeat(template.separator, len(turns)),
        template.escape(turns.field("text")),
        pa.repeat(template.closing, len(turns)),
    ]
    is_trained = pc.is_in(
        turns.field("role"), pa.array(template.trained_roles, pa.string())
    )
    formatted = _scatter_segments(segments, chat_offsets)
    spans = _compute_text_spans(segments, chat_offsets, np.flatnonzero(is_trained))
    return pa.StructArray.from_arrays([formatted, spans], ["formatted", "loss_spans"])


def _scatter_segments(
    segments: Sequence[pa.Array], chat_offsets: np.ndarray
) -> pa.Array:
    """Interleave the segment columns into a single buffer, giving one string per conversation."""
    columns = [to_flat_bytes(segment) for segment in segments]
    sizes = np.stack([np.diff(column_offsets) for _, column_offsets in columns], axis=1)
    offsets = sizes_to_offsets(sizes.ravel())
    buffer = pa.allocate_buffer(int(offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for i, (data, _) in enumerate(columns):
        output[concat_ranges(offsets[i : -1 : len(columns)], sizes[:, i])] = data
    value_offsets = pa.py_buffer(offsets[chat_offsets * len(columns)])
    return pa.LargeStringArray.from_buffers(
        len(chat_offsets) - 1, value_offsets, buffer
    ).cast(pa.string())


def _compute_text_spans(
    segments: Sequence[pa.Array], chat_offsets: np.ndarray, turn_indices: np.ndarray
) -> pa.Array:
    """Return the spans of the given turns' text (segment index 3), grouped by conversation."""
    lengths = np.stack(
        [pc.utf8_length(segment).to_numpy() for segment in segments], axis=1
    )
    starts = sizes_to_offsets(lengths.ravel())[:-1].reshape(lengths.shape)
    chat_indices = np.searchsorted(chat_offsets, turn_indices, side="right") - 1
    start = starts[turn_indices, 3] - starts[chat_offsets[chat_indices], 0]
    spans = pa.StructArray.from_arrays(
        [start, start + lengths[turn_indices, 3]], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(turn_indices, chat_offsets).astype(np.int32), spans
    )


def digest_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute digests of formatted conversations for validation against the input turns.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256``, computed over each turn's
    role and text, each followed by a newline; ``loss_chars`` and ``loss_sha256``, computed over the
    unescaped text in the loss spans; and ``formatted_chars``. A conversation's parts are hashed
    incrementally, in order.
    """
    count_type = LongType()
    schema = make_struct(
        conv_id=chats.schema["conv_id"].dataType,
        n_turns=count_type,
        turns_sha256=STRING,
        loss_chars=count_type,
        loss_sha256=STRING,
        formatted_chars=count_type,
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        conversations = groupby(parts, lambda part: part["conv_id"])
        digests = (
            {"conv_id": key, **_compute_digest(group, template)}
            for key, group in conversations
        )
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Only the few multipart conversations need another shuffle.
    multipart_ids_df = stage(chats.where("part > 0").select("conv_id").distinct())
    single_part_df, multipart_df = (
        join_on(chats, multipart_ids_df, ["conv_id"], how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    sorted_df = multipart_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part")
    )
    return single_part_df.mapInArrow(digest_partition, schema).union(
        sorted_df.mapInArrow(digest_partition, schema)
    )


def _compute_digest(parts: Iterator[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
