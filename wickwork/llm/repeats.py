"""Exact substring deduplication with suffix arrays, removing all copies of a repeated passage.

A *window* is a substring of the minimum length. It is repeated if it occurs elsewhere in the corpus.

1. Texts are split into overlapping chunks and grouped into small shards. Each shard's suffix array
   and longest common prefixes (LCP) identify the windows that repeat within it.
2. Cross-shard repeats are found by merging the shards' sorted suffixes, only some of which need to
   be shuffled. Each window has an *anchor*, a content-defined position (minimizer), so equal
   windows have equal anchors. About 70 consecutive windows share an anchor and are shuffled as one
   *bundle*: the suffix at the anchor and the preceding bytes. A first pass counts the anchors.
   Those unique to one chunk skip the shuffle, since no other chunk can contain their windows.
3. An anchor's bundles arrive as one sorted run per shard, and the runs are merged by binary search.
   Two windows are equal if their bundles match far enough on both sides of the anchor.

Skewed anchors, which occur in many chunks, are salted and merged in separate groups. Each group
emits a 128-bit digest per distinct window, and matching digests identify repeats across groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    get,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from wickwork.llm import suffixes
from wickwork.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    run_start_mask,
    sliding_uint64,
    flatten_bytes,
    splitmix64,
    find_true_runs,
)
from wickwork.llm.frames import (
    Batches,
    Columns,
    document_key,
    pack_rows,
    map_batches,
    explode_salts,
    salt,
    collect_salt_mask,
    slice_batches,
    stored,
    unpack_rows,
    align_batches_to_groups,
    sanitize_text,
)
from wickwork.sources.folders import scratch_scope

# A run of consecutive windows in a document, beginning at byte offset ``start``.
_WINDOWS_SCHEMA = "key struct<doc_id:long,text_hash:long>, start int, windows int"
_BUNDLE_SCHEMA = (
    "meeting long, is_part boolean, shard long, rank int, before binary, suffix binary"
)
_SPANS_TYPE = "array<struct<start:int,stop:int>>"

_POSITION_BITS = suffixes.MAX_BYTES.bit_length()


def find_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 1 << 18,
    skew_threshold: int = 1024,
) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges of each text covered by repeated windows.

    Spans are zero-based with an exclusive ``stop``. Every occurrence of a ``min_bytes`` window
    counts, including the first and overlapping ones, but windows never cross document boundaries.
    Anchors shared by more than ``skew_threshold`` chunks are salted and merged in separate groups.

    Null texts and texts shorter than a window have no spans. Each row counts as an occurrence, so
    the entire text of a duplicate row is a repeat. Ids may be null or non-unique. An existing
    ``spans`` column is replaced, and empty input yields empty output.
    """
    if not 16 <= min_bytes <= shard_bytes <= suffixes.MAX_BYTES // 2:
        raise ValueError(
            f"need 16 <= min_bytes <= shard_bytes <= {suffixes.MAX_BYTES // 2}"
        )

    def index_shards(batches: Batches) -> Iterator[Columns]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, batch in enumerate(
            slice_batches(batches, "bytes", shard_bytes), first_shard_id
        ):
            yield from _Shard(batch, min_bytes).index(shard_id)

    def merge_groups(batches: Batches) -> Iterator[Columns]:
        for batch in align_batches_to_groups(batches, "meeting"):
            yield from _merge_bundles(batch, min_bytes)

    with scratch_scope():
        chunks_df = _split_into_chunks(documents, min_bytes, shard_bytes)
        chunks_df = chunks_df.join(
            _find_shared_anchors(chunks_df, min_bytes, skew_threshold), "piece", "left"
        )
        indexed_df = stored(
            map_batches(chunks_df, index_shards, f"{_WINDOWS_SCHEMA}, {_BUNDLE_SCHEMA}")
        )

        bundles_df = indexed_df.filter(isnotnull("meeting")).repartition("meeting")
        bundles_df = bundles_df.sortWithinPartitions("meeting", "shard", "rank")
        merged_df = stored(
            map_batches(bundles_df, merge_groups, f"{_WINDOWS_SCHEMA}, digest binary")
        )

        digest_count = count("*").over(Window.partitionBy("digest"))
        within_shard_df, within_group_df, cross_group_df = (
            df.select("key", "start", "windows")
            for df in (
                indexed_df.filter(isnull("meeting")),
                merged_df.filter(isnull("digest")),
                merged_df.filter(isnotnull("digest"))
                .withColumn("parts", digest_count)
                .filter("parts > 1"),
            )
        )
        repeats_df = within_shard_df.union(within_group_df).union(cross_group_df)
        spans_df = stored(_spans(repeats_df, min_bytes), lasting=True)

    df = pack_rows(documents, document_key()).join(spans_df, "key", "left")
    return unpack_rows(
        df.withColumn("spans", coalesce("spans", array().cast(_SPANS_TYPE))), "spans"
    )


def remove_repeats(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove repeated spans from ``text`` and drop documents that become empty as a result.

    Characters partially covered by a span are removed entirely. See ``find_repeats``.
    """
    metadata = struct("*").withField("text", lit(""))
    df = find_repeats(
        documents.select("doc_id", "text", metadata.alias("row")), min_bytes
    )
    has_no_repeats = size("spans") == 0
    remaining_text = bytes_outside_spans(whole_characters=True).cast("string")
    text = when(has_no_repeats, col("text")).otherwise(remaining_text)
    df = df.withColumn("row", col("row").withField("text", text))
    return unpack_rows(df.filter(has_no_repeats | (col("row.text") != "")))


def bytes_outside_spans(whole_characters: bool = False) -> Column:
    """Return an expression for the bytes of ``text`` not covered by ``spans``."""

    def remove_spans(data: Column) -> Column:
        def align_to_character(offset: Column, step: int) -> Column:
            def is_boundary(pos: Column) -> Column:
                return ~substring(data, pos + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

            return F.filter(sequence(offset, offset + 3 * step), is_boundary)[0]

        def extract_segment(start: Column, stop: Column) -> Column:
            if whole_characters:
                start = align_to_character(start, 1)
                stop = align_to_character(stop, -1)
            return substring(data, start + 1, stop - start).cast("string")

        starts = array_prepend("spans.stop", 0)
        stops = array_append("spans.start", length(data))
        return array_join(zip_with(starts, stops, extract_segment), "").cast("binary")

    return _evaluate_once(sanitize_text().cast("binary"), remove_spans)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` per element in array functions."""
    return transform(array(value), func)[0]


def _split_into_chunks(
    documents: DataFrame, window_size: int, stride: int
) -> DataFrame:
    """Split texts into overlapping chunks so that exactly one chunk fully contains each window."""

    def split_bytes(data: Column) -> Column:
        offsets = sequence(lit(0), length(data) - window_size, lit(stride))
        offsets = when(length(data) >= window_size, offsets)
        return transform(
            offsets,
            lambda offset: substring(data, offset + 1, stride + window_size - 1),
        )

    chunks = posexplode(
        _evaluate_once(sanitize_text().cast("binary"), split_bytes)
    ).alias("number", "bytes")
    chunks_df = documents.select(document_key().alias("key"), "text").select(
        "key", chunks
    )
    return chunks_df.select(
        xxhash64("key", "number").alias("piece"),
        "key",
        (col("number") * stride).alias("offset"),
        "bytes",
    )


def _find_shared_anchors(
    chunks_df: DataFrame, window_size: int, skew_threshold: int
) -> DataFrame:
    """Return the anchors each chunk shares with others. Hash collisions only add false positives."""

    def list_anchors(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "bytes", 1 << 18):
            shard = _Shard(batch, window_size)
            order = np.lexsort((shard.anchors, shard.piece_of))
            anchors = shard.anchors[order]
            chunk_indices = shard.piece_of[order]
            is_first = run_start_mask(anchors) | run_start_mask(chunk_indices)
            yield anchors[is_first], batch["piece"].take(chunk_indices[is_first])

    anchors_df = map_batches(
        chunks_df.select("piece", "bytes"), list_anchors, "anchor long, piece long"
    )
    anchors_df = stored(anchors_df).withColumn("salt", salt("piece"))
    shared_df = anchors_df.groupBy("anchor").agg(
        count("*").alias("pieces"), collect_salt_mask()
    )
    # Cap splits at the square root; more would only shift the skew to the cross-group comparison.
    n_splits = ceil(least(col("pieces") / skew_threshold, sqrt("pieces")))
    shared_df = explode_salts(
        shared_df.filter("pieces > 1").select(
            "anchor", n_splits.alias("parts"), "salts"
        )
    )
    by_chunk = anchors_df.join(shared_df, ["anchor", "salt"]).groupBy("piece")
    return stored(by_chunk.agg(collect_set(struct("anchor", "parts")).alias("shared")))


def _spans(repeats_df: DataFrame, window_size: int) -> DataFrame:
    """Merge each document's windows into spans, sorting starts and stops separately to find gaps."""
    stop = col("start") + col("windows") - 1 + window_size
    span = struct("start", stop.alias("stop"))
    intervals_df = repeats_df.groupBy("key").agg(collect_set(span).alias("all"))
    endpoints_df = intervals_df.select(
        "key",
        sort_array("all.start").alias("starts"),
        sort_array("all.stop").alias("stops"),
    )
    starts = F.filter(
        "starts", lambda pos, i: coalesce(pos > get("stops", i - 1), lit(True))
    )
    stops = F.filter(
        "stops", lambda pos, i: coalesce(pos < get("starts", i + 1), lit(True))
    )
    return endpoints_df.select(
        "key", arrays_zip(starts, stops).cast(_SPANS_TYPE).alias("spans")
    )


class _Shard:
    """A buffer of concatenated chunks and their bundles.

    Every byte is incremented so that 0 can terminate each chunk. UTF-8 never uses 0xFF, so this
    cannot overflow.
    """

    def __init__(self, chunks: pa.RecordBatch, window_size: int) -> None:
        self.pieces, self.window = chunks, window_size
        data, offsets = flatten_bytes(chunks["bytes"])
        self.data = np.insert(data + 1, offsets[1:], 0)
        self.bounds = offsets + np.arange(len(offsets))
        run_lengths = np.column_stack(
            [np.diff(self.bounds) - window_size, np.full(len(chunks), window_size)]
        )
        self.starts_window = np.tile([True, False], len(chunks)).repeat(
            run_lengths.ravel()
        )

        words = sliding_uint64(self.data)
        anchor_positions = _find_minimizers(words[:-1], _anchor_range(window_size) + 1)
        run_starts = np.flatnonzero(
            run_start_mask(anchor_positions) | run_start_mask(self.starts_window)
        )
        is_bundle = self.starts_window[run_starts]
        self.firsts, self.sizes = (
            run_starts[is_bundle],
            np.diff(run_starts, append=len(self.data))[is_bundle],
        )
        self.piece_of, self.places = self._piece_at(self.firsts), anchor_positions[
            self.firsts
        ].astype(int)
        hashes = np.zeros(len(self.places), np.uint64)
        for offset in range(0, window_size - _anchor_range(window_size), 8):
            hashes = splitmix64(hashes ^ words[self.places + offset])
        self.anchors = hashes.view(np.int64)

    def index(self, shard_id: int) -> Iterator[Columns]:
        """Yield the windows that repeat within this shard, then the bundles to shuffle."""
        ranks = suffixes.suffix_ranks(self.data)
        predecessors, lcp = suffixes.longest_common_prefixes(self.data, ranks)
        is_duplicate = self.starts_window & (lcp >= self.window)
        is_repeated = is_duplicate.copy()
        is_repeated[predecessors[is_duplicate]] = True
        starts, stops = find_true_runs(is_repeated)
        yield [*self._located(starts, stops - starts), *[pa.nulls(len(starts))] * 6]

        shared_anchors = self.pieces["shared"].flatten()
        match_indices = pc.index_in(self.anchors, shared_anchors.field("anchor"))
        n_splits = (
            shared_anchors.field("parts").take(match_indices).fill_null(0).to_numpy()
        )
        # Only one occurrence of each window per shard needs to be shuffled.
        has_original = np.logical_or.reduceat(
            self.starts_window & ~is_duplicate, self.firsts
        )
        to_shuffle = np.flatnonzero((n_splits > 0) & has_original)
        bundle_starts = self.firsts[to_shuffle]
        anchor_positions = self.places[to_shuffle]
        n_splits = n_splits[to_shuffle]
        suffix_lengths = (
            self.bounds[self.piece_of[to_shuffle] + 1] - 1 - anchor_positions
        )
        yield [
            *self._located(bundle_starts, self.sizes[to_shuffle]),
            self.anchors[to_shuffle]
            + splitmix64(np.array([shard_id])).view(np.int64) % n_splits,
            n_splits > 1,
            np.full(len(to_shuffle), shard_id),
            ranks[anchor_positions],
            self._strings(bundle_starts, anchor_positions - bundle_starts),
            self._strings(anchor_positions, np.minimum(suffix_lengths, self.window)),
        ]

    def _piece_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def _located(self, starts: np.ndarray, window_counts: np.ndarray) -> Columns:
        chunk_indices = self._piece_at(starts)
        offsets = (
            self.pieces["offset"].to_numpy()[chunk_indices]
            + starts
            - self.bounds[chunk_indices]
        )
        return [self.pieces["key"].take(chunk_indices), offsets, window_counts]

    def _strings(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        windows = sliding_window_view(np.pad(self.data, (0, self.window)), self.window)[
            starts
        ]
        return to_binary_array(
            windows[np.arange(self.window) < lengths[:, None]],
            lengths_to_offsets(lengths),
        )


def _anchor_range(window_size: int) -> int:
    """Return the maximum anchor offset in a window, reserving about a third for the anchor hash."""
    return window_size - max(8, window_size // 24 * 8)


def _find_minimizers(words: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window of ``width`` words."""
    keys = (words * GOLDEN_GAMMA >> 32 + _POSITION_BITS).astype(
        np.uint32
    ) << _POSITION_BITS
    keys |= np.arange(len(words), dtype=np.uint32)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys[:-step] = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys & (1 << _POSITION_BITS) - 1


def _merge_bundles(bundles: pa.RecordBatch, window_size: int) -> Iterator[Columns]:
    """Yield repeated windows per merge group, plus digests of distinct windows in salted groups."""
    max_offset = _anchor_range(window_size)
    prefix_data, prefix_offsets = flatten_bytes(bundles["before"])
    suffix_data, suffix_offsets = flatten_bytes(bundles["suffix"])
    prefix_lengths = np.diff(prefix_offsets)
    window_counts = bundles["windows"].to_numpy()
    is_salted = bundles["is_part"].to_numpy(zero_copy_only=False)
    keys = bundles["key"]
    starts = bundles["start"].to_numpy()

    # One row per bundle, with all anchors aligned in the same column.
    aligned = np.zeros((len(prefix_lengths), max_offset + window_size), np.uint8)
    aligned[:, :max_offset][
        np.arange(max_offset, 0, -1) <= prefix_lengths[:, None]
    ] = prefix_data
    aligned[:, max_offset:][
        np.arange(window_size) < np.diff(suffix_offsets)[:, None]
    ] = suffix_data
    right_context = aligned[:, max_offset:]
    left_context = aligned[:, max_offset - 1 :: -1]
    right_order = suffixes.merge_runs(bundles["meeting"].to_numpy(), right_context)
    left_order = np.argsort(suffixes.as_byte_strings(left_context), kind="stable")
    right_lcp = suffixes.adjacent_prefix_lengths(right_context[right_order])
    left_lcp = suffixes.adjacent_prefix_lengths(left_context[left_order])
    right_ranks = np.argsort(right_order)
    left_ranks = np.argsort(left_order)

    is_repeated = np.zeros((len(prefix_lengths), max_offset + 2), bool)
    for anchor_offset in range(max_offset + 1):
        rows = np.flatnonzero(
            (anchor_offset <= prefix_lengths)
            & (anchor_offset > prefix_lengths - window_counts)
        )
        window_ids = (
            np.cumsum(right_lcp < window_size - anchor_offset)[right_ranks[rows]] << 32
        )
        window_ids |= np.cumsum(left_lcp < anchor_offset)[left_ranks[rows]]
        order = np.argsort(window_ids)
        rows = rows[order]
        is_first = run_start_mask(window_ids[order])
        is_repeated[rows, prefix_lengths[rows] - anchor_offset] = ~(
            is_first & np.roll(is_first, -1)
        )
        if len(rows := rows[is_first & is_salted[rows]]):
            digests = list(
                map(
                    xxh3_128_digest,
                    aligned[
                        rows,
                        max_offset
                        - anchor_offset : max_offset
                        - anchor_offset
                        + window_size,
                    ],
                )
            )
            yield keys.take(rows), starts[rows] + prefix_lengths[
                rows
            ] - anchor_offset, np.ones_like(rows), digests

    run_starts, run_stops = find_true_runs(is_repeated.ravel())
    rows, offsets = np.divmod(run_starts, max_offset + 2)
    yield keys.take(rows), starts[rows] + offsets, run_stops - run_starts, pa.nulls(
        len(rows)
    )
