"""Filter out documents that fail basic quality rules or are outliers for their language and source.

Each document is represented by a feature vector of transformed text statistics. Every cohort gets a robust estimate
of location and covariance, and documents beyond a Mahalanobis distance cutoff are rejected. No labels are needed,
and traits that are typical of a source, such as symbols in program code, are not penalized.
"""

from pyspark.sql import DataFrame

from orderwire.llm.robust_covariance import (
    fit_cohorts,
    shrink_to_parents,
    squared_distance,
)
from orderwire.llm.text_statistics import COUNT_COLUMNS, compute_text_statistics
from orderwire.llm.workers import select_id_and_text, map_texts
from orderwire.operators.keyed import lookup
from orderwire.sources.scratch import materialize

BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# A document's feature vector. Log and arcsine square root transforms stabilize the variance of sizes and proportions.
# Most prose has no symbols or digits, so as separate features they would have no variance to scale by. They are
# counted with punctuation and capitals instead.
FEATURES = (
    "ln(n_words)",
    "ln(n_lines)",
    "ln(word_chars / n_words)",
    "asin(sqrt(n_distinct_words / n_words))",
    "asin(sqrt(n_marks / word_chars))",
    "asin(sqrt((n_capitals + n_digits) / word_chars))",
)

# A document's cohorts from most to least specific: language and source, language, and the whole corpus.
_LANG_SOURCE_COHORT = "to_json(array(string(lang), string(source)))"
_COHORTS = f"array({_LANG_SOURCE_COHORT}, to_json(array(lang)), '[]')"
_VARIANT_HASH = f"xxhash64(coalesce(text, ''), {_LANG_SOURCE_COHORT})"


def _compute_verdicts(docs: DataFrame, false_alarms: float) -> DataFrame:
    def compute_batch_stats(batch):
        return (
            batch["doc_id"],
            batch["variant"],
            batch["lang"],
            batch["source"],
            *compute_text_statistics(batch["text"]),
        )

    texts = select_id_and_text(
        docs,
        f"{_VARIANT_HASH} AS variant",
        "string(lang) AS lang",
        "string(source) AS source",
    )
    schema = f"doc_id long, variant long, lang string, source string, {', '.join(f'{name} long' for name in COUNT_COLUMNS)}"
    doc_features = materialize(
        map_texts(texts, compute_batch_stats, schema)
        .selectExpr(
            "* EXCEPT (lang, source)",
            f"{_COHORTS} AS cohorts",
            f"{BASE_FAILURE_CONDITION} AS base_failed",
        )
        .selectExpr(
            "*", f"IF(base_failed, NULL, array({', '.join(FEATURES)})) AS point"
        )
    )
    cohort_members = doc_features.filter("NOT base_failed").selectExpr(
        "cohorts[0] AS cohort", "posexplode(cohorts) AS (width, ancestor)", "point"
    )
    # Deduplicate before fitting, or a large group of duplicates would be the densest region of its cohort.
    cohort_fits = fit_cohorts(
        materialize(
            cohort_members.selectExpr("ancestor AS cohort", "point").distinct()
        ),
        len(FEATURES),
    )
    models = materialize(
        shrink_to_parents(
            cohort_members.drop("point").distinct(), cohort_fits, len(FEATURES)
        )
    )

    # Text features have far heavier tails than a normal distribution, so use the distribution-free Chebyshev bound.
    cutoff = (len(FEATURES) / false_alarms) ** 0.5
    return (
        lookup(
            doc_features.selectExpr("*", "IF(base_failed, NULL, cohorts[0]) AS cohort"),
            models,
            ["cohort"],
        )
        .selectExpr(
            "doc_id",
            "variant",
            *COUNT_COLUMNS,
            "base_failed",
            "cohort",
            f"sqrt({squared_distance(len(FEATURES))}) distance",
        )
        .selectExpr("*", f"NOT base_failed AND distance <= {cutoff}D AS kept")
    )


def evaluate_quality(docs: DataFrame, *, false_alarms: float = 0.03) -> DataFrame:
    """Return ``COUNT_COLUMNS``, base_failed, cohort, distance and kept for ``docs`` (doc_id, text, lang, source).

    A document fails the base rules if it has under 50 words or over half of its words are in repeated trigrams. It
    then has no cohort or distance and is excluded from fitting. Other documents are kept up to a distance cutoff
    that bounds the false positive rate by ``false_alarms`` for any distribution with the estimated covariance.
    Estimates for small (language, source) cohorts are shrunk towards the language's, and those towards the corpus's.

    A null or empty text has no words and fails, and long texts are not truncated. A null language or source is
    treated as a regular value. Every row gets a result, including duplicates and rows with a null id, and identical
    documents get identical verdicts. Other columns are ignored, and empty input returns no rows.
    """
    return _compute_verdicts(docs, false_alarms).drop("variant")


def drop_low_quality(docs: DataFrame, *, false_alarms: float = 0.03) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns regardless of their names."""
    rejected_keys = (
        _compute_verdicts(docs, false_alarms)
        .filter("NOT kept")
        .selectExpr("struct(doc_id, variant) AS key")
    )
    keyed_docs = docs.selectExpr(
        f"struct(CAST(doc_id AS long) AS doc_id, {_VARIANT_HASH} AS variant) AS key",
        "struct(*) AS row",
    )
    return keyed_docs.join(rejected_keys, "key", "left_anti").select("row.*")
