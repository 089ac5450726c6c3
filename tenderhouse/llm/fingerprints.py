"""Merkle tree fingerprints: equal roots mean equal texts, and differing branches locate edits.

Each leaf represents a paragraph (one line). Sections use content-defined chunking: a section ends
after a blank line or a paragraph whose digest meets the boundary condition, so an insertion changes
one section without shifting the others. This module uses only built-in Spark expressions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderhouse.llm.expressions import let

# A leaf is this many hex digits of the paragraph's SHA-256, followed by the paragraph's length.
LEAF_DIGITS = 32


def _build_leaf(paragraph: Column) -> Column:
    digest = F.substring(F.sha2(paragraph, 256), 1, LEAF_DIGITS)
    return F.concat(digest, F.length(paragraph).cast("string"))


def _width(leaf: Column) -> Column:
    """Return the length of a leaf's paragraph in code points, including the trailing newline."""
    return F.substring(leaf, LEAF_DIGITS + 1, 10).cast("long") + 1


def _total_width(leaves: Column) -> Column:
    return F.aggregate(
        leaves, F.lit(0).cast("long"), lambda total, leaf: total + _width(leaf)
    )


def _hash_parent(level: str, children: Column) -> Column:
    return F.sha2(F.concat_ws(",", F.lit(level), children), 256)


def merkle_tree(text: Column | str, paragraphs_per_section: int = 8) -> Column:
    """Build a struct of the ``root`` digest and ``sections``, each with a ``digest`` and ``leaves``.

    Without blank lines, sections average ``paragraphs_per_section``. Null text is treated as empty.
    """

    def is_section_end(leaf: Column) -> Column:
        is_hash_boundary = (
            F.conv(F.substring(leaf, 1, 7), 16, 10).cast("int") % paragraphs_per_section
            == 0
        )
        return is_hash_boundary | (_width(leaf) == 1)

    def build_section(leaves: Column) -> Column:
        return F.struct(
            _hash_parent("section", leaves).alias("digest"), leaves.alias("leaves")
        )

    def split_into_sections(leaves: Column) -> Column:
        def slice_leaves(boundaries: Column) -> Column:
            ends = F.slice(boundaries, 2, F.size(boundaries))
            return F.transform(
                ends,
                lambda end, i: F.slice(leaves, boundaries[i] + 1, end - boundaries[i]),
            )

        def is_boundary(offset: Column) -> Column:
            return (
                (offset == 0)
                | (offset == F.size(leaves))
                | is_section_end(F.get(leaves, offset - 1))
            )

        boundaries = F.filter(F.sequence(F.lit(0), F.size(leaves)), is_boundary)
        return F.transform(let(boundaries, slice_leaves), build_section)

    def build_tree(sections: Column) -> Column:
        return F.struct(
            _hash_parent("root", sections["digest"]).alias("root"),
            sections.alias("sections"),
        )

    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    return let(
        let(F.transform(paragraphs, _build_leaf), split_into_sections), build_tree
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the length-weighted Jaccard similarity of two trees' paragraphs; 1 only for equal roots."""
    left_leaves = F.flatten(left["sections"]["leaves"])
    right_leaves = F.flatten(right["sections"]["leaves"])
    intersection = F.array_intersect(left_leaves, right_leaves)
    union = F.array_union(left_leaves, right_leaves)
    similarity = _total_width(intersection) / (_total_width(union) + 1)
    return F.when(left["root"] == right["root"], 1.0).otherwise(similarity)


def fingerprint(
    documents: DataFrame,
    text_col: str = "text",
    output_col: str = "tree",
    paragraphs_per_section: int = 8,
) -> DataFrame:
    """Add the :func:`merkle_tree` of the full text in ``text_col`` as ``output_col``.

    Null and empty texts both produce a tree with one empty paragraph. Rows are neither shuffled nor
    deduplicated. Other columns are preserved, but an existing ``output_col`` is overwritten.
    """
    return documents.withColumn(
        output_col, merkle_tree(text_col, paragraphs_per_section)
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute a paragraph-level diff of two corpus versions with ``doc_id`` and ``tree`` columns.

    Returns ``doc_id``, ``change`` (``removed`` from ``before`` or ``added`` in ``after``), and the
    ``section``, ``start`` and ``end`` in that version (zero-based code point offsets, end exclusive).
    Only documents whose roots differ are expanded, and within them only sections whose digests differ.

    Moved paragraphs are not reported. If a document exists in only one version, all its paragraphs
    are reported. Null ids are ignored, and duplicate ids resolve to the row with the smallest root.
    """

    def deduplicate_trees(df: DataFrame, alias: str) -> DataFrame:
        valid_rows = df.filter(F.col("doc_id").isNotNull())
        return valid_rows.groupBy("doc_id").agg(
            F.min_by("tree", "tree.root").alias(alias)
        )

    def filter_unmatched(nodes: DataFrame, digest_col: str) -> DataFrame:
        """Keep nodes with no match in the other version, matching on digest and occurrence number."""
        occurrence_window = Window.partitionBy("doc_id", "change", digest_col).orderBy(
            "start"
        )
        numbered = nodes.withColumn("nth", F.row_number().over(occurrence_window))
        version_count = F.count("*").over(
            Window.partitionBy("doc_id", digest_col, "nth")
        )
        return numbered.withColumn("versions", version_count).filter(
            F.col("versions") == 1
        )

    def compute_start_offset(partition_cols: list[str], order_col: str) -> Column:
        running_window = Window.partitionBy(
            "doc_id", "change", *partition_cols
        ).orderBy(order_col)
        return F.sum("width").over(running_window) - F.col("width")

    changed = (
        deduplicate_trees(before, "removed")
        .join(deduplicate_trees(after, "added"), "doc_id", "full")
        .filter(~F.col("removed.root").eqNullSafe(F.col("added.root")))
        .unpivot("doc_id", ["removed", "added"], "change", "tree")
        .repartition("doc_id")
    )
    sections = (
        changed.select(
            "doc_id", "change", F.posexplode("tree.sections").alias("section", "node")
        )
        .select("doc_id", "change", "section", "node.*")
        .withColumn("width", _total_width(F.col("leaves")))
        .withColumn("start", compute_start_offset([], "section"))
    )
    paragraphs = (
        filter_unmatched(sections, "digest")
        .select(
            "doc_id",
            "change",
            "section",
            "start",
            F.posexplode("leaves").alias("n", "leaf"),
        )
        .withColumn("width", _width(F.col("leaf")))
        .withColumn("start", F.col("start") + compute_start_offset(["section"], "n"))
    )
    end = (F.col("start") + F.col("width") - 1).alias("end")
    return filter_unmatched(paragraphs, "leaf").select(
        "doc_id", "change", "section", "start", end
    )
