"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

Identical sets are deduplicated first. Chosen-path trees over MinHash sketches then generate
candidate groups, whose members are compared on their full sets in tiles of bounded size. Each tile
emits only enough edges to connect its matches, rather than all pairs.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.llm import arrays
from tenderhouse.llm.chosen_paths import POSITIONS, Forest, compute_minhash_sketches
from tenderhouse.llm.tasks import Batches, map_batches, map_groups, chunk_text_batches
from tenderhouse.operators.components import connected_components, merge_roots
from tenderhouse.operators.joins import bloom_prefilter, lookup_join
from tenderhouse.operators.ranking import deduplicate_by_key
from tenderhouse.runtime.scratch import materialize, scratch_scope

# Target shingles per block. Long documents get smaller blocks so that a tile always fits in memory.
BLOCK_SHINGLES = 1_000_000
MATRIX_COLUMNS = 4_096


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.99,
    leaf_size: int = 64,
    block_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are ASCII-lowercased and split on ASCII whitespace. Two documents match if the Jaccard
    similarity of their shingle sets is at least ``similarity``. Pairs below the threshold never
    match, and a pair exactly at it is found with probability ``recall``. ``component_id`` is the
    smallest id in the connected component of matches, and that document is marked ``kept``.

    A text shorter than ``shingle_words`` yields one shingle; a null or blank text yields none and
    never matches. Rows with the same id count as one document with the matches of all its texts,
    and each appears in the output. Rows with a null id never match and are kept. Other columns are
    ignored.
    """
    forest = Forest.for_recall(similarity, recall, leaf_size)
    compare = partial(
        _compare_sets, shingle_words, Fraction(similarity).limit_denominator(10**6)
    )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("doc_id", "text").alias("member"),
        "text",
    )
    with scratch_scope() as keep:
        sketches = materialize(_compute_sketches(texts, shingle_words))
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        distinct_sets, duplicate_edges = _deduplicate_sets(valid_sketches)

        groups = materialize(forest.candidate_groups(distinct_sets))
        candidate_keys = materialize(
            distinct_sets.join(groups, "member", "semi").select("member", "n_shingles")
        )
        candidate_texts = bloom_prefilter(texts, candidate_keys, "member").join(
            candidate_keys, "member"
        )
        candidates = materialize(candidate_texts.dropDuplicates(["member", "doc_id"]))

        def verify_candidates(tiles: DataFrame) -> DataFrame:
            tile_texts = tiles.join(candidates, "member").select(
                F.explode("tiles").alias("tile"), "doc_id", "text"
            )
            return map_groups(tile_texts, "tile", compare, "node long, other long")

        members = _with_block_count(
            groups.join(candidates.drop("text"), "member"), block_size
        )
        components = connected_components(
            verify_candidates(_build_intra_block_tiles(members)).union(duplicate_edges)
        )
        if (
            tiles := _build_unconnected_tiles(members, components, block_size)
        ) is not None:
            components = connected_components(
                verify_candidates(tiles).union(components)
            )

        labelled = _with_component(sketches.select("doc_id", "n_shingles"), components)
        return keep(
            labelled.withColumn(
                "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
            )
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the kept row of each :func:`find_near_duplicates` cluster, with all its columns.

    If several rows share a kept id, the one whose text sorts first is retained.
    """
    duplicate_ids = materialize(
        find_near_duplicates(documents, **options)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
        .drop("count")
    )
    # The Bloom filter rules out most documents as duplicates, so their texts are never shuffled.
    excluded_ids = duplicate_ids.select(
        F.col("doc_id").cast(documents.schema["doc_id"].dataType)
    )
    false_positives = bloom_prefilter(documents, excluded_ids, "doc_id").join(
        excluded_ids, "doc_id", "anti"
    )
    deduplicated = bloom_prefilter(
        documents, excluded_ids, "doc_id", "anti"
    ).unionByName(false_positives)
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        full_rows = documents.select("doc_id", "text", F.struct("*").alias("row"))
        repeated_rows = full_rows.join(repeated_ids, "doc_id", "left_semi")
        first_rows = deduplicate_by_key(
            repeated_rows, ["doc_id"], [F.asc_nulls_last("text"), F.to_json("row")]
        )
        deduplicated = deduplicated.unionByName(first_rows.select("row.*"))
    return deduplicated


def _build_shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the size of each set."""
    texts = arrays.TextChunk(column, lower=True)
    shingles = arrays.shingle_hashes(texts.words, texts.hashes(texts.words), width)
    text_indices, elements, _ = arrays.distinct_per_text(*shingles)
    return elements, np.bincount(text_indices, minlength=len(texts))


def _compute_sketches(texts: DataFrame, width: int) -> DataFrame:
    """Replace each text with the size, 128-bit digest and MinHash sketch of its shingle set."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in chunk_text_batches(batches):
            elements, sizes = _build_shingle_sets(batch["text"], width)
            non_empty = sizes > 0
            starts = arrays.sizes_to_offsets(sizes)[:-1][non_empty]
            digests = np.zeros((len(batch), 2), np.uint64)
            digests[non_empty, 0] = np.add.reduceat(arrays.mix64(elements), starts)
            digests[non_empty, 1] = np.add.reduceat(arrays.mix64(~elements), starts)
            sketches = np.zeros((len(batch), POSITIONS), np.uint16)
            sketches[non_empty] = compute_minhash_sketches(elements, starts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "member": batch["member"],
                    "n_shingles": sizes,
                    "digest": arrays.pack_rows(digests),
                    "sketch": arrays.pack_rows(sketches),
                }
            )

    schema = "doc_id long, member long, n_shingles long, digest binary, sketch binary"
    return map_batches(texts, sketch_batches, schema)


def _deduplicate_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document per distinct shingle set, and edges to it from its duplicates."""
    representative = F.min(F.struct("doc_id", "member", "n_shingles", "sketch")).alias(
        "first"
    )
    distinct_sets = materialize(
        sketches.groupBy("digest")
        .agg(representative, F.count("*").alias("copies"))
        .select("digest", "copies", "first.*")
    )
    duplicates = distinct_sets.filter(F.col("copies") > 1).selectExpr(
        "digest", "copies", "doc_id AS other"
    )
    nodes = sketches.selectExpr("digest", "doc_id AS node")
    return distinct_sets, lookup_join(
        nodes, duplicates, ["digest"], "inner", size="copies"
    ).select("node", "other")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return labelled.select(
        *df.columns, F.coalesce("component", "doc_id").alias("component_id")
    )


def _required_block_count(block_size: int) -> Column:
    return F.ceil(
        F.greatest(F.count("*") / block_size, F.sum("n_shingles") / BLOCK_SHINGLES)
    )


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("member", "anchor"), F.col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(block_count_col) - 1)


def _with_block_count(members: DataFrame, block_size: int) -> DataFrame:
    """Add the number of ``blocks`` into which each member's group is partitioned."""
    group_sizes = members.groupBy("anchor").agg(
        F.count("*").alias("size"), _required_block_count(block_size).alias("blocks")
    )
    return materialize(
        lookup_join(members, group_sizes, ["anchor"], "inner", size="size").drop("size")
    )


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, including the group's anchor. Fully covers single-block groups."""
    is_anchor = F.col("member") == F.col("anchor")
    block_ids = F.when(is_anchor, _all_block_ids("blocks")).otherwise(
        F.array(_block_id("blocks"))
    )
    tiles = F.transform(block_ids, lambda block_id: F.xxhash64("anchor", block_id))
    return members.select("member", tiles.alias("tiles"))


def _build_unconnected_tiles(
    members: DataFrame, components: DataFrame, block_size: int
) -> DataFrame | None:
    """Build tiles that compare a multi-block group's unconnected members with all its blocks.

    Unconnected members are those outside the group's largest component; returns None if there are
    none. Further edges within that component would be redundant, so the cost of a large cluster of
    near duplicates is linear in its size.
    """
    large_groups = materialize(
        _with_component(members.filter(F.col("blocks") > 1), components)
    )
    component_sizes = large_groups.groupBy("anchor", "component_id").count()
    main_component = F.max_by("component_id", F.struct("count", "component_id")).alias(
        "main"
    )
    split_groups = materialize(
        component_sizes.groupBy("anchor")
        .agg(main_component, F.count("*").alias("parts"))
        .filter(F.col("parts") > 1)
    )
    if split_groups.isEmpty():
        return None
    large_groups = lookup_join(large_groups, split_groups, ["anchor"], "inner")
    is_unconnected = F.col("component_id") != F.col("main")
    bands = (
        large_groups.filter(is_unconnected)
        .groupBy("anchor")
        .agg(_required_block_count(block_size).alias("bands"))
    )
    block_tiles = F.transform(
        _all_block_ids("bands"), lambda b: F.xxhash64("anchor", b, _block_id("blocks"))
    )
    band_tiles = F.transform(
        _all_block_ids("blocks"), lambda b: F.xxhash64("anchor", _block_id("bands"), b)
    )
    tiles = F.when(is_unconnected, F.array_union(block_tiles, band_tiles)).otherwise(
        block_tiles
    )
    return lookup_join(large_groups, bands, ["anchor"], "inner").select(
        "member", tiles.alias("tiles")
    )


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Elements that occur in only one set are skipped, so only off-diagonal entries are valid.
    """
    _, element_ids, frequency = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = frequency > 1
    shared_mask = is_shared[element_ids]
    row = np.repeat(np.arange(len(sizes)), sizes)[shared_mask]
    column = (np.cumsum(is_shared) - 1)[element_ids[shared_mask]]
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, num_columns := int(is_shared.sum()), MATRIX_COLUMNS):
        in_chunk = (column >= start) & (column < start + MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sizes), min(num_columns - start, MATRIX_COLUMNS)), np.float32
        )
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _compare_sets(
    width: int, similarity: Fraction, batch: pa.RecordBatch, offsets: np.ndarray
) -> Batches:
    """Cluster each tile by exact Jaccard similarity and emit edges to each cluster's first document."""
    texts, tile_roots = batch["text"], []
    for start, end in pairwise(offsets.tolist()):
        tile = texts[start:end]
        shingle_sets = [
            _build_shingle_sets(tile[chunk], width) for chunk in arrays.chunks(tile)
        ]
        elements, sizes = map(np.concatenate, zip(*shingle_sets))
        intersections = _intersection_sizes(elements, sizes)
        unions = sizes[:, None] + sizes - intersections
        is_match = np.triu(
            similarity.denominator * intersections >= similarity.numerator * unions, 1
        )
        tile_roots.append(
            start + merge_roots(np.arange(len(tile)), *np.nonzero(is_match))
        )
    ids = batch["doc_id"].to_numpy()
    roots = np.concatenate(tile_roots)
    yield pa.record_batch({"node": ids, "other": ids[roots]}).filter(ids != ids[roots])
