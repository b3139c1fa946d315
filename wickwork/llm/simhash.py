"""SimHash near-duplicate detection, using a Gray-order index for exact Hamming distance search.

Fingerprints are deduplicated first, so any number of copies is searched once. Two fingerprints
within Hamming distance ``d`` match exactly in at least one of ``d + 1`` bands, so each is assigned
to one *bucket* per band, and tasks search the buckets with ``GrayIndex``. Each search emits at most
one edge per fingerprint rather than all matching pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    format_string,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wickwork.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    flatten_bytes,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
)
from wickwork.llm.components import EDGE_SCHEMA, connected_components
from wickwork.llm.frames import (
    Batches,
    Columns,
    document_key,
    pack_rows,
    map_batches,
    explode_salts,
    salt,
    collect_salt_mask,
    stored,
    unpack_rows,
    align_batches_to_groups,
    sanitize_text,
    with_computed_columns,
)
from wickwork.llm.gray_index import GrayIndex

_SEED = 42
# Shingles hashed per block, regardless of text length. Per-block bit counts must fit in 16 bits.
_BLOCK_SHINGLES = 1 << 13
# Maximum band width, which limits the bucket size table to 2**18 rows.
_BAND_BITS = 16


def fingerprints(texts: pa.Array, shingle_words: int = 4) -> np.ndarray:
    """Compute each text's SimHash fingerprint as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. ASCII
    letters are lowercased and repeated shingles count each time. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words, row_offsets = split_words(pc.ascii_lower(texts))
    data, word_offsets = flatten_bytes(words)
    joined_words = np.insert(data, word_offsets[1:], ord(" ")).tobytes()
    offsets = word_offsets + np.arange(len(word_offsets))

    word_counts = np.diff(row_offsets)
    widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - widths + 1
    shingle_starts = concat_ranges(row_offsets[:-1], shingle_counts)
    row_indices = offsets_to_row_indices(lengths_to_offsets(shingle_counts))
    bit_counts = np.zeros((len(shingle_counts), 64), np.int64)
    for pos in range(0, len(shingle_starts), _BLOCK_SHINGLES):
        starts = shingle_starts[pos : pos + _BLOCK_SHINGLES]
        rows = row_indices[pos : pos + _BLOCK_SHINGLES]
        spans = zip(
            offsets[starts].tolist(), (offsets[starts + widths[rows]] - 1).tolist()
        )
        hashes = np.array(
            [xxh64_intdigest(joined_words[a:b], _SEED) for a, b in spans], np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        row_starts = np.flatnonzero(run_start_mask(rows))
        bit_counts[rows[row_starts]] += [
            row_bits.sum(axis=0, dtype=np.uint16)
            for row_bits in np.split(bits, row_starts[1:])
        ]
    return np.packbits(bit_counts > shingle_counts[:, None] // 2).view(np.int64)


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_points: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected. Null or empty text has
    fingerprint zero, which matches like any other. ``component_id`` is the smallest id in the
    connected component and is null only if all its ids are null. Duplicate rows are preserved,
    other columns are ignored, and empty input yields empty output.
    """
    clustered_df = _with_representatives(
        documents, shingle_words, max_distance, cell_points
    )
    return clustered_df.select(
        "key.doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("representative.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_points: int = 1 << 20,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, choosing one with the smallest id."""
    clustered_df = _with_representatives(
        documents, shingle_words, max_distance, cell_points
    )
    representatives_df = (
        clustered_df.filter(col("key") == col("representative"))
        .select("key")
        .distinct()
    )
    distinct_df = pack_rows(documents, document_key()).dropDuplicates(["key"])
    return unpack_rows(distinct_df.join(representatives_df, "key"))


def build_similarity_edges(
    fingerprints_df: DataFrame, max_distance: int, cell_points: int
) -> DataFrame:
    """Build a sparse edge list over distinct ``fingerprint`` values.

    The edges give the same connected components as linking every pair within ``max_distance``.
    """

    def find_edges(batches: Batches) -> Iterator[Columns]:
        for batch in align_batches_to_groups(batches, "cell"):
            index = GrayIndex(
                batch["cell"].to_numpy(), batch["fingerprint"].to_numpy().view("u8")
            )
            values = index.fingerprints.view("i8")
            components = index.components(max_distance)
            component_min = values.copy()
            np.minimum.at(component_min, components, values)
            is_non_root = values != component_min[components]
            yield values[is_non_root], component_min[components[is_non_root]]

    cells_df = _assign_cells(fingerprints_df, max_distance, cell_points)
    return map_batches(
        cells_df.repartition("cell").sortWithinPartitions("cell"),
        find_edges,
        EDGE_SCHEMA,
    )


def _assign_cells(
    fingerprints_df: DataFrame, max_distance: int, cell_points: int
) -> DataFrame:
    """Assign fingerprints to search cells: one per bucket, or one per pair of splits if skewed."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    band_offsets = [64 * band // (max_distance + 1) for band in range(max_distance + 2)]
    bands = (
        shiftrightunsigned("fingerprint", low).bitwiseAND(
            2 ** min(high - low, _BAND_BITS) - 1
        )
        for low, high in itertools.pairwise(band_offsets)
    )
    bucket_cols = ["band", "bits"]
    banded_df = fingerprints_df.select(
        "fingerprint", posexplode(array(*bands)).alias(*bucket_cols)
    )
    skewed_df = (
        banded_df.groupBy(bucket_cols).count().filter(col("count") > cell_points)
    )
    skewed_df = skewed_df.select(
        *bucket_cols, ceil(2 * col("count") / cell_points).alias("parts")
    )

    n_splits = coalesce("parts", lit(1))
    own_split = pmod(xxhash64("fingerprint"), n_splits)
    other_split = col("other")
    cell = xxhash64(
        *bucket_cols, least(own_split, other_split), greatest(own_split, other_split)
    )
    return (
        banded_df.join(broadcast(skewed_df), bucket_cols, "left")
        .withColumn("other", explode(sequence(lit(0), n_splits - 1)))
        .filter((other_split != own_split) | (n_splits == 1))
        .select(cell.alias("cell"), "fingerprint")
    )


def _with_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int, cell_points: int
) -> DataFrame:
    """Return each row's key, fingerprint and the smallest key in its component (null ids last)."""
    hashed_df = with_computed_columns(
        documents.select(document_key().alias("key"), "text"),
        sanitize_text(),
        lambda texts: [fingerprints(texts, shingle_words)],
        "fingerprint long",
        keep=["key"],
    )
    hashed_df = stored(
        hashed_df.withColumn("salt", salt(monotonically_increasing_id()))
    )
    min_key = F.min(struct(isnull("key.doc_id").alias("has_no_id"), "key")).alias(
        "earliest"
    )
    fingerprints_df = stored(
        hashed_df.groupBy("fingerprint").agg(min_key, collect_salt_mask())
    )

    components_df = connected_components(
        build_similarity_edges(fingerprints_df, max_distance, cell_points)
    )
    fingerprints_df = fingerprints_df.join(
        components_df, col("fingerprint") == col("node"), "left"
    ).withColumns(
        {"root": coalesce("root", "fingerprint"), "salt": salt("fingerprint")}
    )
    representatives_df = fingerprints_df.groupBy("root").agg(
        F.min("earliest").key.alias("representative"), collect_salt_mask()
    )
    fingerprints_df = fingerprints_df.join(
        explode_salts(representatives_df), ["root", "salt"]
    )
    fingerprints_df = explode_salts(
        fingerprints_df.select("fingerprint", "representative", "salts")
    )
    return hashed_df.join(fingerprints_df, ["fingerprint", "salt"])
