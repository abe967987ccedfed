"""Per-file Bloom filters for a keyed table, used to skip files that cannot contain the requested keys."""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickembed.functions.arrays import to_contiguous_array
from clickembed.functions.draws import mix64
from clickembed.limits import BROADCAST_BYTES, TILE_BYTES
from clickembed.sources.staging import Sized

# A false positive reads a whole file and a batch looks up many keys, so these keep the rate to one in three million.
BITS_PER_KEY, PROBES = 32, 16

BLOOM_FILTER_SCHEMA = (
    "file string, n_rows bigint, lowest bigint, highest bigint, bits binary"
)


def build_bloom_filters(df: DataFrame) -> DataFrame:
    """Aggregate ``key_hash`` values into one ``BLOOM_FILTER_SCHEMA`` row per ``file``, with its min and max hash."""

    def build_filter(table: pa.Table) -> pa.Table:
        hashes = to_contiguous_array(table["hashes"]).flatten().to_numpy()
        bits = np.zeros(BITS_PER_KEY * len(hashes), bool)
        for probe in range(PROBES):
            bits[_bit_positions(hashes, probe, len(bits))] = True
        stats = {
            "n_rows": [len(hashes)],
            "lowest": [hashes.min()],
            "highest": [hashes.max()],
        }
        packed_bits = np.packbits(bits, bitorder="little").tobytes()
        return pa.table({"file": table["file"][:1], **stats, "bits": [packed_bits]})

    hashes_by_file = df.groupBy("file").agg(F.collect_list("key_hash").alias("hashes"))
    return hashes_by_file.groupBy("file").applyInArrow(
        build_filter, BLOOM_FILTER_SCHEMA
    )


def find_candidate_files(filters: DataFrame, hashes: Sized) -> DataFrame:
    """Return every ``file`` containing a given ``key_hash``, with rare false positives and possible duplicates.

    Small hash sets are broadcast. Large ones are bucketed by range, and each filter is copied to the buckets it spans.
    """
    if hashes.fits(BROADCAST_BYTES):
        broadcast_hashes = filters.sparkSession.sparkContext.broadcast(
            np.sort(hashes.frame.toArrow()["key_hash"])
        )
        return filters.mapInArrow(
            lambda batches: iter(
                _passing(batches, broadcast_hashes.value).to_batches()
            ),
            "file string",
        )

    def bucket_id(hash_col: str) -> Column:
        n_buckets = math.ceil(hashes.bytes / TILE_BYTES.of(filters.sparkSession))
        return F.shiftright(hash_col, 64 - max(n_buckets.bit_length(), 1))

    def probe_bucket(bucket_filters: pa.Table, bucket_hashes: pa.Table) -> pa.Table:
        return _passing(bucket_filters.to_batches(), np.sort(bucket_hashes["key_hash"]))

    filters_by_bucket = filters.withColumn(
        "lane", F.explode(F.sequence(bucket_id("lowest"), bucket_id("highest")))
    ).groupBy("lane")
    hashes_by_bucket = hashes.frame.withColumn("lane", bucket_id("key_hash")).groupBy(
        "lane"
    )
    return filters_by_bucket.cogroup(hashes_by_bucket).applyInArrow(
        probe_bucket, "file string"
    )


def _passing(filters: Iterable[pa.RecordBatch], sorted_hashes: np.ndarray) -> pa.Table:
    matching_files = []
    for row in (row for batch in filters for row in batch.to_struct_array()):
        bits = np.frombuffer(row["bits"].as_buffer(), np.uint8)
        start = np.searchsorted(sorted_hashes, row["lowest"].as_py())
        candidates = sorted_hashes[
            start : np.searchsorted(sorted_hashes, row["highest"].as_py(), "right")
        ]
        for probe in range(PROBES):
            positions = _bit_positions(candidates, probe, 8 * len(bits))
            candidates = candidates[bits[positions >> 3] >> (positions & 7) & 1 > 0]
        matching_files += [row["file"].as_py()] if len(candidates) else []
    return pa.table({"file": pa.array(matching_files, pa.string())})


def _bit_positions(hashes: np.ndarray, probe: int, n_bits: int) -> np.ndarray:
    # A file's hashes fall in a narrow range, so rehash them to distribute the bits evenly.
    return (mix64(hashes.view(np.uint64) + np.uint64(probe)) % np.uint64(n_bits)).view(
        np.int64
    )
