"""Detect each file's licence from its own notice, falling back to the nearest ancestor licence file.

Notices and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors of
unigrams and bigrams. Passages are deduplicated, so each is scored only once. Only built-in Spark
expressions are used, and the texts are scanned once and never shuffled.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderhouse.llm.expressions import let
from tenderhouse.llm.license_templates import PROPRIETARY, TEMPLATES
from tenderhouse.operators.joins import lookup_join
from tenderhouse.runtime.scratch import materialize, scratch_scope

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[sc]e|copying)([-_][\w.-]+|\.(txt|md|rst|lesser))?$"
)
# Lines that match this pattern may be part of a licence notice.
LEGAL_TERMS_PATTERN = (
    r"(?i)licen[sc]|copyright|rights reserved|warrant|permission|distribut|liab|public domain"
    r"|released under|creative commons|cc[ -]by|cc0|gpl"
)
# Maximum number of non-matching lines between two matching lines of the same notice.
NOTICE_GAP_LINES = 3


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Detect the licence of each row of ``files`` (``doc_id``, ``repository``, ``path``, ``text``).

    Returns the first three columns, ``own_license``, and the effective ``license`` with its
    ``cosine``, ``origin`` (``notice``, ``license_file`` or ``inherited``) and the
    ``license_path`` that declares it. ``templates`` are (identifier, text) pairs. The most similar
    template is selected, with ties broken by the smallest identifier, but any licence grant takes
    precedence over a proprietary notice. A licence file that matches no template is
    ``NOASSERTION`` and overrides licence files in its ancestor directories.

    The licence columns are null if no licence applies. A null or empty text has no notice but can
    inherit a licence. Rows with a null repository or path neither inherit nor propagate one.
    Duplicate rows are preserved, and other columns are ignored.
    """
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = (
        F.try_element_at(path_parts, F.lit(-1))
        .rlike(LICENSE_FILE_PATTERN)
        .eqNullSafe(True)
    )
    full_text = F.when(
        is_license_file, F.array(F.coalesce("text", F.lit("")))
    ).otherwise(F.array())
    scanned = files.select(
        "doc_id",
        "repository",
        "path",
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "folders"
        ),
        is_license_file.alias("is_license_file"),
        F.array_union(full_text, _extract_notices(F.col("text"))).alias("passages"),
    ).withColumn(
        "wording", F.when(F.size("passages") > 0, F.md5(F.to_json("passages")))
    )

    with scratch_scope() as keep:
        scanned = materialize(scanned)
        passage_sets = scanned.filter(F.col("wording").isNotNull()).select(
            "wording", "passages"
        )
        best_matches = _find_best_matches(
            passage_sets.dropDuplicates(["wording"]), templates, min_cosine
        )
        own_license = F.coalesce(
            "license", F.when(F.col("is_license_file"), UNRECOGNISED)
        )
        matched = materialize(
            lookup_join(scanned.drop("passages"), best_matches, ["wording"])
            .withColumn("own_license", own_license)
            .withColumn("directory", F.array_join("folders", "/"))
            .drop("license", "wording")
        )
        origin = F.when(F.col("is_license_file"), "license_file").otherwise("notice")
        own_match = F.when(
            F.col("own_license").isNotNull(), _license_match_struct(origin)
        )
        return keep(
            lookup_join(
                matched,
                _resolve_inherited_licenses(matched),
                ["repository", "directory"],
            )
            .withColumn("effective", F.coalesce(own_match, "inherited"))
            .select("doc_id", "repository", "path", "own_license", "effective.*")
        )


def _license_match_struct(origin: Column) -> Column:
    return F.struct(
        F.col("own_license").alias("license"),
        "cosine",
        origin.alias("origin"),
        F.col("path").alias("license_path"),
    )


def _extract_notices(text: Column) -> Column:
    """Extract every block of lines and every individual sentence that contains legal terms."""

    def extract_blocks(lines: Column, legal_indices: Column) -> Column:
        def exceeds_gap(earlier: Column, later: Column) -> Column:
            return F.coalesce(later - earlier > NOTICE_GAP_LINES + 1, F.lit(True))

        starts = F.filter(
            legal_indices,
            lambda line, i: exceeds_gap(F.get(legal_indices, i - 1), line),
        )
        ends = F.filter(
            legal_indices,
            lambda line, i: exceeds_gap(line, F.get(legal_indices, i + 1)),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.array_join(
                F.slice(lines, start + 1, end - start + 1), " "
            ),
        )

    def extract_sentences(passage: Column) -> Column:
        return F.filter(
            F.split(passage, r"(?<=\w\w[.;]|\d\.) "),
            lambda s: s.rlike(LEGAL_TERMS_PATTERN),
        )

    def extract_passages(lines: Column) -> Column:
        line_indices = F.transform(
            lines, lambda line, i: F.when(line.rlike(LEGAL_TERMS_PATTERN), i)
        )
        return let(
            F.array_compact(line_indices),
            lambda indices: F.concat(
                extract_blocks(lines, indices),
                F.flatten(F.transform(indices, lambda i: extract_sentences(lines[i]))),
            ),
        )

    return let(F.split(F.coalesce(text, F.lit("")), "\n"), extract_passages)


def _term_frequencies(passages: DataFrame, *key_cols: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram per ``passage``."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.concat(
            words,
            F.transform(next_words, lambda word, i: F.concat_ws(" ", words[i], word)),
        )

    normalized = F.replace(F.lower("passage"), F.lit("licence"), F.lit("license"))
    words = F.regexp_extract_all(normalized, F.lit(r"\p{L}++|\d++(?:\.\d++)*+"), 0)
    terms = passages.select(
        *key_cols, F.explode(let(words, append_bigrams)).alias("term")
    )
    return terms.groupBy(*key_cols, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index from ``term`` to ``idf`` across licences and template ``postings``."""
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    template_rows = (
        spark.range(0, 1, 1, 1)
        .select(F.posexplode(template_array))
        .selectExpr("pos AS template", "col[0] AS license", "col[1] AS passage")
        .coalesce(1)
    )
    licenses_with_term = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return (
        _term_frequencies(template_rows, "template", "license")
        .withColumn("idf", _idf(licenses_with_term, templates))
        .withColumn("weight", weight / norm)
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("template", "license", "weight")).alias("postings")
        )
    )


def _idf(licenses_with_term: Column, templates: Sequence[tuple[str, str]]) -> Column:
    return F.log(1 + len(dict(templates)) / licenses_with_term)


def _find_best_matches(
    passage_sets: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the best ``license`` and ``cosine`` for each ``wording`` with matching ``passages``."""
    passages = materialize(
        passage_sets.select(
            "wording", F.explode("passages").alias("passage")
        ).withColumn("passage_key", F.md5("passage"))
    )
    # Safe to broadcast: the index size depends on the templates, not on the corpus.
    index = F.broadcast(_build_template_index(passage_sets.sparkSession, templates))
    # Out-of-vocabulary terms get the maximum IDF and only contribute to the passage's norm.
    weight = F.col("tf") * F.coalesce("idf", _idf(F.lit(1), templates))
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("passage_key")))
    cosine = F.round(F.sum(F.col("unit") * F.col("weight")), 9).alias("cosine")
    sort_key = F.struct(F.col("license") == PROPRIETARY, -F.col("cosine"), "license")
    best_match = F.min_by(F.struct("license", "cosine"), sort_key).alias("closest")
    passage_matches = (
        _term_frequencies(passages.dropDuplicates(["passage_key"]), "passage_key")
        .join(index, "term", "left")
        .withColumn("unit", weight / norm)
        .select("passage_key", "unit", F.inline("postings"))
        .groupBy("passage_key", "template", "license")
        .agg(cosine)
        .filter(F.col("cosine") >= min_cosine)
        .groupBy("passage_key")
        .agg(best_match)
        .select("passage_key", "closest.*")
    )
    matched = lookup_join(
        passages.drop("passage"), passage_matches, ["passage_key"], "inner"
    )
    return matched.groupBy("wording").agg(best_match).select("wording", "closest.*")


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Resolve each directory's inherited licence from its nearest ancestor with a licence file."""
    files_with_path = files.dropna(subset=["repository", "directory"])
    sort_key = F.struct(-F.coalesce("cosine", F.lit(0)), "own_license", "path")
    declared_licenses = (
        files_with_path.filter("is_license_file")
        .groupBy("repository", F.col("directory").alias("ancestor"))
        .agg(
            F.min_by(_license_match_struct(F.lit("inherited")), sort_key).alias(
                "inherited"
            )
        )
    )
    ancestors = (
        files_with_path.select("repository", "directory", "folders")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("folders"))))
        .withColumn(
            "ancestor", F.array_join(F.slice("folders", 1, F.col("depth")), "/")
        )
        .drop("folders")
    )
    return (
        lookup_join(ancestors, declared_licenses, ["repository", "ancestor"], "inner")
        .groupBy("repository", "directory")
        .agg(F.max_by("inherited", "depth").alias("inherited"))
    )
