"""Near-duplicate detection with SimHash fingerprints, bucketed by the anchor points of a covering code.

The anchors are the codewords of the length-31 Hamming code, whose covering radius is 1: every 31-bit value is within
one bit flip of exactly one anchor, under which it is indexed. A value within `t` bits of another is within `1 + t` bits
of the other's anchor. Each fingerprint therefore probes every anchor within the covering radius plus the threshold, and
is compared with the candidates indexed there (Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances
Using MapReduce", 2014).

A single code over all 64 bits would need thousands of probes. Instead, each half is covered separately, with thresholds
chosen so that a matching pair must meet at least one: 2 and 1 for a distance of 4, which gives about 170 probes.

Each half has 2^26 anchors, so buckets grow large with billions of fingerprints. At that scale, each bucket is split
into sub-buckets keyed by blocks of the other half. A probe that uses `s` of the `d` allowed bit differences differs
from its matches in at most `d - s` bits of the other half, so they agree on at least one of `d - s + 1` blocks. This
triples the number of probes but reduces comparisons about 200-fold, and finds the same matches.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    expr,
    format_string,
)
from xxhash import xxh64_intdigest

from cardmart.llm.batches import Words, batch_udf, strings_to_buffers
from cardmart.llm.columns import null_to_empty, unique_column_name
from cardmart.llm.corpus import read_table
from cardmart.operators.graph import connected_components
from cardmart.operators.skew import (
    MAX_HEAVY_KEYS,
    MAX_SALTS,
    find_skewed_keys,
    salted_join,
)
from cardmart.sources.frames import broadcast_if_small, literal_frame
from cardmart.sources.scratch import spilled

SEED = 42
COVERING_RADIUS = 1
MAX_DISTANCE = 7

# Each half's code uses bits 1 to 31, so the syndrome equals the position of a flipped bit. Bit 0 is not covered.
_CODE_BITS = range(1, 32)
_CODE_MASK = sum(1 << bit for bit in _CODE_BITS)

# Per anchor, the target number of indexed fingerprints per row and of probes per task.
_TILE = 256

# Distinct fingerprint count that averages 64 per anchor. Above it, sub-buckets are worth the extra shuffle.
DIVIDE_ABOVE = 64 << 26


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's fingerprint and the minimum `doc_id` transitively linked within Hamming distance 4."""
    groups = simhash_groups(read_table(spark, location, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash: the bitwise majority of the XXH64 hashes of the word shingles, with A-Z lowercased.

    A text shorter than `shingle_words` is a single shingle. Tied bits are 0. Null and blank texts have fingerprint 0.
    """
    return batch_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def simhash_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each input row's id, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints within Hamming distance `max_distance` are linked, and links are followed transitively. Only distinct
    fingerprints are compared, so exact duplicates add no comparisons.

    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows get identical results.
    `component_id` is null only if every id in the component is null. Other columns are dropped.
    """
    fingerprint = simhash(null_to_empty(text_column), shingle_words)
    hashed = spilled(
        docs.select(col(id_column).alias("id"), fingerprint.alias("fingerprint"))
    )
    distinct = spilled(hashed.groupBy("fingerprint").agg(F.min("id").alias("id")))

    edges = spilled(
        spanning_edges(
            distinct.select("fingerprint"),
            max_distance,
            distinct.count() > DIVIDE_ABOVE,
        )
    )
    components = connected_components(
        edges.selectExpr("explode(array(fingerprint, other)) AS node", "other AS group")
    )
    nodes = distinct.join(components, col("fingerprint") == col("node"), "left")
    nodes = spilled(
        nodes.selectExpr(
            "fingerprint", "id", "coalesce(component, fingerprint) AS root"
        )
    )
    # Materialise first, because adaptive query execution cannot split a skewed partition in a join to an aggregate.
    component_ids = spilled(
        nodes.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    labelled = salted_join(
        nodes.drop("id"),
        component_ids,
        find_skewed_keys(nodes, "root"),
        spread_by=["fingerprint"],
    )
    grouped = salted_join(
        hashed,
        labelled.drop("root"),
        find_skewed_keys(hashed, "fingerprint"),
        spread_by=["id"],
    )
    return grouped.select(col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Deduplicate documents, keeping the minimum id in each `simhash_groups` component.

    Rows that share an id are kept or dropped together. Rows with a null id are always kept.
    """
    key = unique_column_name(docs, "_duplicate")
    groups = simhash_groups(docs, id_column, **options)
    duplicates = spilled(
        groups.where(col(id_column) != col("component_id")).select(
            col(id_column).alias(key)
        )
    )
    return docs.join(
        broadcast_if_small(duplicates, duplicates.count()),
        col(id_column) == col(key),
        "left_anti",
    )


def spanning_edges(
    fingerprints: DataFrame, max_distance: int, divided: bool = False
) -> DataFrame:
    """Return edges (`fingerprint`, `other`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be distinct. Indexed fingerprints are packed into bounded tiles, probes of skewed anchors are
    salted across tasks, and each task reduces its matches to a spanning forest before the next shuffle.
    """
    index, probes = build_index_and_probes(fingerprints, max_distance, divided)
    tiles, skewed_anchors = _tile_index(index)
    probes = probes.join(broadcast(skewed_anchors), "anchor", "left").fillna(1, "salts")
    joined = probes.selectExpr(
        "fingerprint", "anchor", "pmod(xxhash64(fingerprint), salts) AS salt"
    )
    joined = (
        joined.join(tiles, ["anchor", "salt"])
        .where("least < fingerprint")
        .select("fingerprint", "residents")
    )
    return joined.mapInArrow(
        partial(_match_probes, max_distance=max_distance),
        "fingerprint bigint, other bigint",
    )


def build_index_and_probes(
    fingerprints: DataFrame, max_distance: int, divided: bool
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames pairing each `fingerprint` with an `anchor`: where it is indexed, and where it probes.

    If `divided` is true, `anchor` is a hash identifying a sub-bucket. Hash collisions only add comparisons.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    spark = fingerprints.sparkSession
    halves = fingerprints.selectExpr(
        "fingerprint",
        f"explode(array(fingerprint & {_CODE_MASK}, shiftrightunsigned(fingerprint, 32) | 1)) AS half",
    )
    # Bit 0 marks the half as low or high, so anchors from the two codes never collide.
    halves = halves.withColumns(
        {"side": expr("int(half & 1)"), "syndrome": _syndrome(col("half"))}
    )
    schema = {"side": "int", "syndrome": "int", "flips": "bigint", "block": "bigint"}
    other_half = "shiftrightunsigned(fingerprint, 32 - 32 * side)"
    anchor = (
        f"xxhash64(half ^ flips, block, {other_half} & block)"
        if divided
        else "half ^ flips"
    )

    def assign_anchors(df: DataFrame, masks: list[tuple]) -> DataFrame:
        lookup = broadcast(literal_frame(spark, masks, schema))
        return df.join(lookup, ["side", "syndrome"]).selectExpr(
            "fingerprint", f"{anchor} AS anchor"
        )

    probe_masks = [
        (side, syndrome, flips, block)
        for side, syndrome, flips in anchor_flip_masks(max_distance)
        for block in (
            _block_masks(max_distance - max(flips.bit_count() - COVERING_RADIUS, 0) + 1)
            if divided
            else [0]
        )
    ]
    blocks = sorted({(side, block) for side, _, _, block in probe_masks})
    index_masks = [
        (side, syndrome, 1 << syndrome & _CODE_MASK, block)
        for side, block in blocks
        for syndrome in range(32)
    ]
    # Repartition first, because partitions sized for the fingerprints would be far too large after the probe fan-out.
    repartitioned = halves.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "fingerprint"
    )
    return assign_anchors(halves, index_masks), assign_anchors(
        repartitioned, probe_masks
    )


def anchor_flip_masks(max_distance: int) -> list[tuple[int, int, int]]:
    """For each side and syndrome, return the XOR masks that reach an anchor within covering radius plus threshold.

    The two thresholds sum to `max_distance - 1`, so a matching pair cannot exceed both.
    """
    thresholds = [max_distance // 2, (max_distance - 1) // 2]
    return [
        (side, reduce(xor, bits, 0), sum(1 << bit for bit in bits))
        for side, threshold in enumerate(thresholds)
        for count in range(COVERING_RADIUS + threshold + 1)
        for bits in combinations(_CODE_BITS, count)
    ]


def _block_masks(count: int) -> list[int]:
    """Return bit masks that partition the 32 bits of a half into `count` blocks."""
    return [sum(1 << bit for bit in range(first, 32, count)) for first in range(count)]


def _tile_index(index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the index in tiles of about `_TILE`, replicated per `salt`, and the `salts` of the most skewed anchors."""
    tile_counts = index.groupBy("anchor").agg(ceil(F.count("*") / _TILE).alias("tiles"))
    multi_tile = spilled(tile_counts.where("tiles > 1"))
    skewed_anchors = multi_tile.orderBy(desc("tiles"), "anchor").limit(MAX_HEAVY_KEYS)
    skewed_anchors = skewed_anchors.selectExpr(
        "anchor", f"least(tiles, {MAX_SALTS}) AS salts"
    )
    with_counts = salted_join(
        index,
        multi_tile,
        find_skewed_keys(index, "anchor"),
        "left",
        spread_by=["fingerprint"],
    )
    tiles = (
        with_counts.groupBy(
            "anchor", expr("pmod(xxhash64(fingerprint), coalesce(tiles, 1))")
        )
        .agg(
            collect_list("fingerprint").alias("residents"),
            F.min("fingerprint").alias("least"),
        )
        .join(broadcast(skewed_anchors), "anchor", "left")
        .selectExpr(
            "anchor",
            "residents",
            "least",
            "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt",
        )
    )
    return tiles, skewed_anchors


def _syndrome(half: Column) -> Column:
    """Return the Hamming syndrome: the XOR of the positions of the set bits, which is 0 for a codeword."""
    masks = {
        weight: sum(1 << bit for bit in _CODE_BITS if bit & weight)
        for weight in (1, 2, 4, 8, 16)
    }
    return reduce(
        add,
        (
            bit_count(half.bitwiseAND(mask)) % 2 * weight
            for weight, mask in masks.items()
        ),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts)
    data, starts = strings_to_buffers(
        pc.binary_join_element_wise(words.values, "", " ")
    )
    data, starts, ends = data.tobytes(), starts[:-1], starts[1:] - 1
    bits = np.zeros((len(texts), 64), bool)
    for row in np.flatnonzero(np.diff(words.offsets)):
        first, last = words.offsets[row : row + 2]
        shingles = zip(
            starts[first:last].tolist(),
            ends[min(first + shingle_words, last) - 1 : last].tolist(),
        )
        hashes = np.array(
            [xxh64_intdigest(data[start:end], SEED) for start, end in shingles],
            np.uint64,
        )
        bits[row] = 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.uint32
        ) > len(hashes)
    return pa.array(np.packbits(bits).view(np.int64))


def _match_probes(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare probes with candidates and link each match to the minimum fingerprint in its batch-local component."""
    for batch in batches:
        candidates = batch["residents"].flatten().to_numpy()
        probes = (
            batch["fingerprint"]
            .to_numpy()
            .repeat(pc.list_value_length(batch["residents"]))
        )
        is_match = (
            np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
        ) & (candidates < probes)
        nodes, endpoints = np.unique(
            np.concatenate([probes[is_match], candidates[is_match]]),
            return_inverse=True,
        )
        roots = nodes[_min_component_labels(len(nodes), endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"fingerprint": nodes[nodes != roots], "other": roots[nodes != roots]}
        )


def _min_component_labels(count: int, edges: np.ndarray) -> np.ndarray:
    """Label each of `count` nodes with the minimum node in its component by alternating hooking and pointer jumping."""
    roots = np.arange(count)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
