"""Score new contracts with models trained on those collected before a cut-off month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderhouse.analytics.measures import (
    is_amended,
    is_published_late,
    publication_delay_days,
)
from tenderhouse.models.effects import fit_effects
from tenderhouse.plans.cleaning import has_plausible_amount
from tenderhouse.schemas import MONTH_COLUMN


def _fit_and_score(
    facts: DataFrame,
    cut_off: str,
    target: Column,
    features: dict[str, Column],
    output_col: str,
) -> DataFrame:
    df = facts.withColumns(features)
    feature_cols = [*features, "orgao_entidade_id", "cnpj_contratada"]
    model = fit_effects(
        df.filter(F.col(MONTH_COLUMN) < cut_off), target, feature_cols, "id_contrato"
    )
    return model.predict(
        df.filter(F.col(MONTH_COLUMN) >= cut_off), output_col, "id_contrato"
    )


def late_publication_risk(facts: DataFrame, cut_off: str) -> DataFrame:
    """Return each contract's probability of late publication, ``risco``, and its actual outcome.

    Uses only features known at signing: type, category, amounts, agency and supplier.
    """
    features = {
        "type": F.col("id_modalidade"),
        "category": F.col("categoria_processo_id"),
        "size": F.struct(
            F.floor(F.log10("valor_global")).alias("digits"), is_amended().alias("grew")
        ),
    }
    published = facts.filter(publication_delay_days() >= 0)
    return _fit_and_score(
        published, cut_off, is_published_late(), features, "risco"
    ).select(
        "id_contrato",
        is_published_late().alias("tardia"),
        F.when(F.col("risco") < 0, 0.0)
        .when(F.col("risco") > 1, 1.0)
        .otherwise(F.col("risco"))
        .alias("risco"),
    )


def expected_amount(facts: DataFrame, cut_off: str) -> DataFrame:
    """Predict each contract's log amount and compute its residual.

    A ``desvio`` of 2 means 100 times the expected amount.
    """
    validity_days = F.datediff("data_vigencia_fim", "data_vigencia_inicio")
    features = {
        "type": F.col("id_modalidade"),
        "category": F.col("categoria_processo_id"),
        "duration": F.floor(F.log2(validity_days)),
    }
    log_amount = F.log10("valor_global")
    plausible = facts.filter(has_plausible_amount())
    return _fit_and_score(
        plausible, cut_off, log_amount, features, "log_previsto"
    ).select(
        "id_contrato",
        log_amount.alias("log_valor"),
        "log_previsto",
        (log_amount - F.col("log_previsto")).alias("desvio"),
    )
