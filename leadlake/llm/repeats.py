"""Exact substring deduplication of a corpus using suffix arrays.

A fixed-length byte window is a duplicate if its suffix, truncated to the window length, equals
another in the suffix array. The array is built one bucket at a time. Suffixes are bucketed by their
window's anchor and shuffled as the text chunks (the ``piece`` column) that contain them. A bucket
with one chunk needs no sorting, so anchors are counted first and only the text around recurring
anchors is shuffled.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlake.functions.json_text import evaluate_once
from leadlake.llm.anchors import find_anchored_chunks
from leadlake.llm.buffers import (
    to_flat_bytes,
    sizes_to_offsets,
    iter_batch_slices,
    concat_ranges,
    iter_text_slices,
)
from leadlake.llm.frames import (
    DOC_KEY,
    join_results,
    gaps_between,
    select_keyed_text,
    text_or_empty,
)
from leadlake.llm.suffix_sort import compute_suffix_ranks
from leadlake.operators.joins import join_on, lookup_join
from leadlake.operators.sizing import get_shuffle_partitions
from leadlake.sources.scratch import release_staged, release_shuffles, stage

# Buckets with more distinct chunks than this are skewed, and are split on more window content.
BUCKET_PIECES = 1000

# Target number of distinct chunks per sort batch. A bucket is never split across batches.
_PIECES_AT_ONCE = 1000


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Add columns holding each full text with its duplicated substrings removed.

    A UTF-8 byte is removed if it lies in a ``length``-byte substring that also occurs elsewhere in
    the corpus, including in the same text. All occurrences are removed, overlapping occurrences
    count as duplicates, and substrings never cross text boundaries.

    - ``removed``: the maximal removed spans, as byte offsets ``start`` and exclusive ``end``.
    - ``kept_bytes``: exactly the remaining bytes.
    - ``kept_text``: the remaining bytes as text, without partial characters at span boundaries.

    Null text is treated as empty, and text shorter than ``length`` bytes is unchanged. IDs may be
    null or duplicated. Duplicate rows are retained and count as copies of each other. Empty input
    gives empty output, and other columns pass through unless they share an output column's name.
    """
    text_bytes = text_or_empty().cast("binary")
    with_spans = join_results(docs, find_repeated_spans(docs, length))
    with_spans = with_spans.withColumn("removed", F.coalesce("removed", F.array()))

    def extract_kept_segments(raw: Column) -> Column:
        gaps = gaps_between(F.col("removed"), F.length(raw))
        return F.transform(
            gaps,
            lambda gap: raw.substr(gap.start + 1, gap.end - gap.start).cast("string"),
        )

    def trim_partial_chars(segment: Column) -> Column:
        repaired = F.btrim(
            F.make_valid_utf8(segment), F.lit("\N{REPLACEMENT CHARACTER}")
        )
        return F.coalesce(F.try_validate_utf8(segment), repaired)

    segments = evaluate_once(text_bytes, extract_kept_segments)
    return with_spans.withColumns(
        {
            "kept_bytes": F.array_join(segments, "").cast("binary"),
            "kept_text": F.array_join(F.transform(segments, trim_partial_chars), ""),
        }
    )


def find_repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return the ``removed`` spans of ``remove_repeats`` for each ``DOC_KEY`` that has any."""
    if length < 1:
        raise ValueError("A repeat is at least one byte long.")
    texts = select_keyed_text(docs)
    doc_anchors = _find_recurring_anchors(texts, length)
    pieces = stage(
        _extract_chunks(
            join_on(texts, doc_anchors, DOC_KEY, "inner", nulls_match=True), length
        )
    )
    release_staged(doc_anchors)
    release_shuffles(docs.sparkSession)
    pieces = _split_skewed_buckets(pieces, length)

    occurrences = pieces.select(*DOC_KEY, "start", "echo", _chunk_id())
    repeated = stage(_repeated_windows(pieces, length))
    span = F.expr(
        f"(int(start + first) AS start, int(start + last + echo + {length}) AS `end`)"
    )
    spans = stage(
        lookup_join(
            occurrences,
            repeated,
            ["piece_id"],
            "inner",
            counts=repeated,
            spread_by=DOC_KEY,
        )
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(span).alias("spans"))
        .select(*DOC_KEY, _merge_spans(F.col("spans")).alias("removed"))
    )
    release_staged(pieces, repeated)
    release_shuffles(docs.sparkSession)
    return spans


def _chunk_id() -> Column:
    return F.unhex(F.left(F.sha2("piece", 256), F.lit(32))).alias("piece_id")


def _schema_with_key(texts: DataFrame, columns_ddl: str) -> StructType:
    return StructType(
        [*texts.select(*DOC_KEY).schema, *StructType.fromDDL(columns_ddl)]
    )


def _iter_chunk_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple]:
    """Yield each batch slice with its byte buffer, text offsets and anchored chunks."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            data, offsets = to_flat_bytes(batch["text"][row_slice])
            yield batch[row_slice], data, offsets, find_anchored_chunks(
                data, offsets, length
            )


def _find_recurring_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Return, per ``DOC_KEY``, the ``anchors`` that occur in more than one chunk of the corpus."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _, chunk_arrays in _iter_chunk_batches(batches, length):
            runs = [np.empty((3, 0), np.int64)]
            for text_idx, anchor, *_ in chunk_arrays:
                starts = np.flatnonzero(
                    np.diff(text_idx, prepend=-1) | np.diff(anchor, prepend=0)
                )
                runs.append(
                    [
                        text_idx[starts],
                        anchor[starts],
                        np.diff(starts, append=len(text_idx)),
                    ]
                )
            text_idx, anchor, run_lengths = np.concatenate(runs, axis=1)
            keys = rows.select(DOC_KEY).take(text_idx)
            yield keys.append_column("anchor", anchor).append_column(
                "times", run_lengths
            )

    anchors = stage(
        texts.mapInArrow(
            count_anchors, _schema_with_key(texts, "anchor long, times long")
        )
    )
    recurring = stage(
        anchors.groupBy("anchor").agg(F.sum("times").alias("count")).filter("count > 1")
    )
    doc_anchors = stage(
        lookup_join(
            anchors,
            recurring.select("anchor"),
            ["anchor"],
            "left_semi",
            counts=recurring,
            spread_by=DOC_KEY,
        )
        .groupBy(*DOC_KEY)
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    release_staged(anchors, recurring)
    release_shuffles(texts.sparkSession)
    return doc_anchors


def _extract_chunks(texts: DataFrame, length: int) -> DataFrame:
    """Extract each chunk (``piece``) that has a recurring anchor, with the anchor as ``bucket``.

    ``start`` is the chunk's offset in the text, and ``lead`` is the anchor's offset in the chunk.
    In periodic text the same chunk occurs many times in a row. Such a run is collapsed into one
    row, whose ``echo`` is the distance from the first copy to the last.
    """
    schema = _schema_with_key(
        texts, "start long, echo long, bucket long, lead long, piece binary"
    )
    names = schema.names

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets, chunk_arrays in _iter_chunk_batches(batches, length):
            anchors = set(rows["anchors"].flatten().to_numpy().tolist())
            if chunks := list(
                _iter_selected_chunks(data.tobytes(), chunk_arrays, anchors, length)
            ):
                text_idx, position, *other_cols = map(pa.array, zip(*chunks))
                start = position.to_numpy() - offsets[text_idx]
                yield pa.record_batch(
                    [*rows.select(DOC_KEY).take(text_idx).columns, start, *other_cols],
                    names,
                )

    return texts.mapInArrow(extract, schema)


def _iter_selected_chunks(
    data: bytes,
    chunk_arrays: Iterator[np.ndarray],
    selected_anchors: set[int],
    length: int,
) -> Iterator[tuple]:
    def group_key(chunk: list[int]) -> tuple | None:
        text_idx, anchor, position, num_windows, anchor_offset = chunk
        if anchor not in selected_anchors:
            return None
        return (
            text_idx,
            anchor,
            anchor_offset,
            data[position : position + num_windows + length - 1],
        )

    for key, run in groupby(
        (chunk for arr in chunk_arrays for chunk in arr.T.tolist()), group_key
    ):
        if key:
            text_idx, anchor, anchor_offset, chunk = key
            first = next(run)[2]
            last = max((position for _, _, position, _, _ in run), default=first)
            yield text_idx, first, last - first, anchor, anchor_offset, chunk


def _split_skewed_buckets(pieces: DataFrame, length: int) -> DataFrame:
    """Split buckets whose anchor occurs in too many contexts, such as at the edge of boilerplate.

    After the final pass, each split bucket covers one window and so has a single distinct chunk.
    """
    for windows_per_part in (math.isqrt(length), 1):
        skewed = stage(
            pieces.groupBy("bucket")
            .agg(
                F.count("*").alias("count"),
                F.count_distinct(F.xxhash64("piece")).alias("kinds"),
            )
            .filter(F.col("kinds") > BUCKET_PIECES)
        )
        if skewed.isEmpty():
            release_staged(skewed)
            break
        flagged = lookup_join(
            pieces, skewed.select("bucket", "kinds"), ["bucket"], spread_by=DOC_KEY
        )
        rebucketed = stage(
            _split_chunks(flagged, F.col("kinds").isNotNull(), windows_per_part, length)
        )
        release_staged(pieces, skewed)
        pieces = rebucketed
    return pieces


def _split_chunks(
    pieces: DataFrame, is_skewed: Column, windows_per_part: int, length: int
) -> DataFrame:
    """Split skewed chunks into parts of ``windows_per_part`` windows, counted from the anchor.

    The new bucket key hashes the bytes shared by all windows of a full part. Identical windows have
    the same anchor offset, so they stay in the same bucket.
    """
    chunk = F.col("piece")
    anchor_offset = F.col("lead")
    last_offset = anchor_offset - (F.length(chunk) - length)

    def slice_chunk(start: Column, size: Column) -> Column:
        return chunk.substr((start + 1).cast("int"), size.cast("int"))

    def build_part(part_idx: Column) -> Column:
        base = part_idx * windows_per_part
        high = F.least(anchor_offset, base + windows_per_part - 1)
        low = F.greatest(last_offset, base)
        shared_bytes = slice_chunk(
            anchor_offset - base, F.lit(length - windows_per_part + 1)
        )
        return F.struct(
            (F.col("start") + anchor_offset - high).alias("start"),
            F.xxhash64(shared_bytes, part_idx).alias("bucket"),
            high.alias("lead"),
            slice_chunk(anchor_offset - high, high - low + length).alias("piece"),
        )

    parts = F.transform(
        F.sequence(
            F.floor(last_offset / windows_per_part),
            F.floor(anchor_offset / windows_per_part),
        ),
        build_part,
    )
    unsplit = F.array(F.struct("start", "bucket", "lead", "piece"))
    return pieces.select(
        *DOC_KEY, "echo", F.inline(F.when(is_skewed, parts).otherwise(unsplit))
    )


def _repeated_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Return the ``count`` and the ``first`` and ``last`` repeated window of each distinct chunk.

    Chunks without repeated windows are omitted. All windows of a chunk overlap, so the first and
    last cover everything between them.
    """
    distinct_chunks = pieces.groupBy("bucket", "lead", "piece").agg(
        F.count("*").alias("count"), (F.max("echo") > 0).alias("periodic")
    )
    chunk_struct = F.struct(_chunk_id(), "lead", "piece", "count", "periodic")
    buckets = (
        distinct_chunks.repartition(get_shuffle_partitions(pieces), "bucket")
        .groupBy("bucket")
        .agg(F.collect_list(chunk_struct).alias("pieces"))
    )

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_lists = batch["pieces"]
            for rows in iter_batch_slices(
                chunk_lists.value_lengths().to_numpy(), _PIECES_AT_ONCE
            ):
                yield _sort_buckets(chunk_lists[rows], length)

    return buckets.select("pieces").mapInArrow(
        sort_partition, "piece_id binary, count long, first long, last long"
    )


def _sort_buckets(buckets: pa.Array, length: int) -> pa.RecordBatch:
    pieces = pa.RecordBatch.from_struct_array(buckets.flatten())
    data, offsets = to_flat_bytes(pieces["piece"])
    window_counts = np.diff(offsets) - length + 1
    chunk_idx = np.repeat(np.arange(len(pieces)), window_counts)
    starts = concat_ranges(offsets[:-1], window_counts)
    window_idx = starts - offsets[chunk_idx]

    bucket_idx = np.repeat(np.arange(len(buckets)), buckets.value_lengths().to_numpy())
    anchor_offset = pieces["lead"].to_numpy()[chunk_idx] - window_idx
    ranks = compute_suffix_ranks(
        data, starts, bucket_idx[chunk_idx] * length + anchor_offset, length
    )
    copy_counts = pieces["count"].to_numpy() + pieces["periodic"].to_numpy(
        zero_copy_only=False
    )
    is_repeated = np.bincount(ranks, copy_counts[chunk_idx])[ranks] > 1

    window_offsets = sizes_to_offsets(window_counts)[:-1]
    first = np.minimum.reduceat(
        np.where(is_repeated, window_idx, length), window_offsets
    )
    last = np.maximum.reduceat(np.where(is_repeated, window_idx, -1), window_offsets)
    result = {
        "piece_id": pieces["piece_id"],
        "count": pieces["count"],
        "first": first,
        "last": last,
    }
    return pa.record_batch(result).filter(last >= 0)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans by taking the complement of their gaps."""

    def invert_gaps(gaps: Column) -> Column:
        def span_before(gap: Column, i: Column) -> Column:
            return F.struct(gaps[i].end.alias("start"), gap.start.alias("end"))

        return F.transform(F.slice(gaps, 2, F.size(gaps)), span_before)

    return evaluate_once(gaps_between(spans, F.array_max(spans["end"])), invert_gaps)
