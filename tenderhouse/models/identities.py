"""Entity resolution for supplier names and tax ids.

Matching rules, from strongest to weakest:

1. Records with the same normalized tax id are one supplier, regardless of name.
2. Tax ids that share a name are merged if they are branches of one company or differ by a typo.
   Otherwise they stay separate. Optionally, all branches of a company are merged regardless of
   name.
3. A name without a tax id is assigned to an entity by exact name match, falling back to a match
   within one typo. Ties go to the entity with the most contracts. This never merges two entities.
4. The remaining unmatched names are clustered with each other in the same way.

Fuzzy matching joins on blocking keys instead of comparing pairs: two strings are within one typo
if they are equal after deleting at most one character from each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.analytics.concentration import cnpj_root
from tenderhouse.functions.numbers import null_to_zero
from tenderhouse.functions.text import fold, normalize_whitespace, text_or_null
from tenderhouse.operators.components import connected_components, build_edges_by_key
from tenderhouse.operators.joins import lookup_join
from tenderhouse.operators.ranking import deduplicate_by_key, top_n
from tenderhouse.plans.cleaning import has_plausible_amount
from tenderhouse.runtime.scratch import materialize

# Legal suffixes of a case- and accent-folded name. They can change or be omitted for one company.
LEGAL_SUFFIX_PATTERN = (
    r"(?: (?:LTDA|LIMITADA|S A|SA|ME|EPP|EIRELI|MEI|INC|LLC|LTD|GMBH))+\z"
)

# In shorter strings, a one-character difference is too significant to treat as a typo.
MIN_FUZZY_LENGTH = 11

CNPJ_LENGTH = 14
NAME_ONLY_PREFIX = "nome:"


def normalize_tax_id(tax_id: Column | str) -> Column:
    """Strip punctuation from a tax id. Placeholders of one repeated digit become null."""
    key = F.replace(fold(text_or_null(tax_id)), F.lit(" "))
    return F.when(key.rlike("[0-9]") & ~key.rlike(r"\A(.)\1*+\z"), key)


def normalize_name(name: Column | str) -> Column:
    """Normalize a name's case and strip its accents, punctuation and legal suffixes."""
    return F.nullif(
        F.regexp_replace(fold(text_or_null(name)), LEGAL_SUFFIX_PATTERN, ""), F.lit("")
    )


def _fuzzy_blocking_keys(text_col: str, min_length: int) -> Column:
    """Return hashes of the text and, if it is long enough, of its single-character deletions."""
    text = F.col(text_col)
    deletion_hashes = F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda position: F.xxhash64(F.overlay(text, F.lit(""), position, 1)),
    )
    variants = F.when(F.length(text) >= min_length, deletion_hashes).otherwise(
        F.array()
    )
    return F.array_append(variants, F.xxhash64(text))


def _aggregate_name_variants(silver: DataFrame) -> DataFrame:
    amount = F.when(has_plausible_amount(), F.col("valor_global"))
    return (
        silver.groupBy("ni_fornecedor", "nome_contratada")
        .agg(
            F.count("*").alias("n_contratos"),
            null_to_zero(F.sum(amount)).alias("valor_total"),
        )
        .withColumns(
            {
                "tax": normalize_tax_id("ni_fornecedor"),
                "name": normalize_name("nome_contratada"),
            }
        )
    )


def _resolve_tax_ids(
    with_tax_id: DataFrame, min_length: int, merge_branches: bool
) -> DataFrame:
    tax_id = F.col("tax")
    root_key = F.when(
        F.length(tax_id) == CNPJ_LENGTH, F.xxhash64(cnpj_root(tax_id), F.lit("root"))
    )
    is_shared = F.min(F.xxhash64(tax_id)) < F.max(F.xxhash64(tax_id))
    shared_names = (
        with_tax_id.groupBy("name")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
    )
    blocking_keys = F.array_compact(
        F.array_append(_fuzzy_blocking_keys("tax", min_length), root_key)
    )
    node_keys = (
        lookup_join(with_tax_id, shared_names, ["name"], "inner", row_key="tax")
        .withColumn("near", F.explode(blocking_keys))
        .select(
            tax_id.alias("node"),
            F.struct(F.xxhash64("name").alias("name"), "near").alias("key"),
        )
    )
    edges = build_edges_by_key(materialize(node_keys))
    if merge_branches:
        edges = edges.union(
            build_edges_by_key(with_tax_id.select(tax_id, root_key).toDF("node", "key"))
        )
    components = connected_components(edges).toDF("tax", "component")
    resolved = lookup_join(with_tax_id, components, ["tax"])
    return resolved.withColumn("entidade", F.coalesce("component", tax_id)).drop(
        "component"
    )


def _resolve_names(
    without_tax_id: DataFrame, with_tax_id: DataFrame, min_length: int
) -> DataFrame:
    names = without_tax_id.select("name").dropna()
    name_keys = materialize(
        names.withColumn("near", F.explode(_fuzzy_blocking_keys("name", min_length)))
    )
    entity_keys = (
        with_tax_id.filter(F.col("name").isNotNull())
        .groupBy(F.col("name").alias("known_name"), "entidade")
        .agg(F.sum("n_contratos").alias("weight"))
        .withColumn("near", F.explode(_fuzzy_blocking_keys("known_name", min_length)))
    )
    is_full_name_key = F.col("near") == F.xxhash64("known_name")
    candidates = lookup_join(
        entity_keys, name_keys.select("near").distinct(), ["near"], "inner"
    )
    best_per_key = deduplicate_by_key(
        candidates, ["near"], [is_full_name_key.desc(), F.desc("weight"), "entidade"]
    )
    is_exact_match = F.col("name") == F.col("known_name")
    matched = deduplicate_by_key(
        lookup_join(name_keys, best_per_key, ["near"], "inner"),
        ["name"],
        [is_exact_match.desc(), F.desc("weight"), "entidade"],
    )
    matched = materialize(matched.select("name", "entidade"))

    unmatched = name_keys.join(matched, "name", "left_anti").toDF("node", "key")
    components = connected_components(build_edges_by_key(unmatched)).toDF(
        "name", "component"
    )
    fallback_id = F.concat(F.lit(NAME_ONLY_PREFIX), F.coalesce("component", "name"))
    resolved = lookup_join(
        lookup_join(without_tax_id, matched, ["name"]), components, ["name"]
    )
    return resolved.withColumn("entidade", F.coalesce("entidade", fallback_id)).drop(
        "component"
    )


def match_suppliers(
    silver: DataFrame,
    min_fuzzy_length: int = MIN_FUZZY_LENGTH,
    merge_branches: bool = False,
) -> DataFrame:
    """Return one row per raw tax id and name pair in silver, with its resolved entity.

    ``entidade`` is the entity's smallest tax id, or a name prefixed with ``nome:`` if it has none;
    it is null only if both are missing. ``nome_entidade`` is its most frequent spelling.
    ``n_contratos`` counts the pair's contracts and ``valor_total`` sums their plausible amounts.

    Names and tax ids shorter than ``min_fuzzy_length`` generate no deletion variants.
    ``merge_branches`` merges all tax ids that share a CNPJ root, even under different names.
    """
    variants = materialize(_aggregate_name_variants(silver))
    has_tax_id = F.col("tax").isNotNull()
    with_tax_id = _resolve_tax_ids(
        variants.filter(has_tax_id), min_fuzzy_length, merge_branches
    )
    without_tax_id = _resolve_names(
        variants.filter(~has_tax_id), with_tax_id, min_fuzzy_length
    )
    resolved = with_tax_id.unionByName(without_tax_id)

    name_counts = (
        resolved.filter(F.col("name").isNotNull())
        .groupBy(
            "entidade", normalize_whitespace("nome_contratada").alias("nome_entidade")
        )
        .agg(F.sum("n_contratos").alias("uses"))
    )
    canonical_names = deduplicate_by_key(
        name_counts, ["entidade"], [F.desc("uses"), "nome_entidade"]
    ).drop("uses")
    return lookup_join(resolved, canonical_names, ["entidade"]).select(
        "ni_fornecedor",
        "nome_contratada",
        "entidade",
        "nome_entidade",
        "n_contratos",
        "valor_total",
    )


def top_entities(matches: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` entities from :func:`match_suppliers` by total value."""
    entities = (
        matches.filter(F.col("entidade").isNotNull())
        .groupBy("entidade", "nome_entidade")
        .agg(
            F.count("*").alias("n_grafias"),
            F.sum("n_contratos").alias("n_contratos"),
            F.sum("valor_total").alias("valor_total"),
        )
    )
    ranked = top_n(entities, n, [F.desc("valor_total"), "entidade"], "rank")
    return ranked.select("rank", *entities.columns)
