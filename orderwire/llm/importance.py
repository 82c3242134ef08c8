"""Select documents similar to a target dataset by importance resampling on hashed n-grams (Xie et al., 2023).

The corpus and the target are each modelled as a bag of word n-grams hashed into buckets. A document's weight is its
log-likelihood ratio between the target and corpus models. Adding Gumbel noise and taking the top scores samples
without replacement, in proportion to the likelihood ratio. Weights are fixed-point integers (thousandths) and the
noise is derived from the id, so the sample is deterministic regardless of partitioning or task retries.

The corpus is scanned once. Its hashed features are materialized, then counted and scored. Neither the features nor
the text is shuffled.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderwire.llm.arrays import lengths_to_offsets, to_binary_array, flat_bytes
from orderwire.llm.ngram_checksums import compute_ngram_checksums
from orderwire.llm.workers import (
    DOCUMENT_KEY,
    TEXT_EXPR,
    map_batches,
    map_texts,
    once_per_worker,
)
from orderwire.operators.keyed import aggregate, first_per_key
from orderwire.operators.running import add_running_aggregates
from orderwire.sources.scratch import materialize

# Scale factor for storing logarithms as fixed-point integers.
_FIXED_POINT_SCALE = 1000
# Bytes of text that share one dictionary. With larger slices, the automaton no longer fits in a core's cache.
_SLICE_BYTES = 2**17


def _hash_ngram_features(texts: DataFrame, n_buckets: int, max_words: int) -> DataFrame:
    """Return (doc, n_words, buckets) for ``texts`` (doc, text), packing n-gram bucket ids in the smallest dtype."""

    def hash_batch(batch):
        bucket_lists = []
        row_indices = np.arange(batch.num_rows + 1)
        for checksums, text_indices in compute_ngram_checksums(
            batch["text"], max_words
        ):
            buckets = (checksums % n_buckets).astype(np.min_scalar_type(n_buckets))
            bucket_lists.append((buckets, np.searchsorted(text_indices, row_indices)))
        separator = pa.scalar(b"", pa.large_binary())
        packed = pc.binary_join_element_wise(
            *(to_binary_array(*pair) for pair in bucket_lists), separator
        )
        return batch["doc"], np.diff(bucket_lists[0][1]), packed

    return map_texts(
        texts,
        hash_batch,
        f"doc {dict(texts.dtypes)['doc']}, n_words long, buckets binary",
        _SLICE_BYTES,
    )


def _decode_buckets(
    features: pa.RecordBatch, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    (data, offsets), dtype = flat_bytes(features["buckets"]), np.min_scalar_type(
        n_buckets
    )
    return data.view(dtype), offsets // dtype.itemsize


def _count_buckets(features: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the n-grams in each bucket, pre-aggregating within each task before the shuffle."""

    def count_partition(batches):
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            counts += np.bincount(
                _decode_buckets(batch, n_buckets)[0], minlength=n_buckets
            )
        nonempty_buckets = np.flatnonzero(counts)
        yield nonempty_buckets, counts[nonempty_buckets]

    partial_counts = map_batches(
        features.select("buckets"), count_partition, "bucket int, n long"
    )
    totals = aggregate(partial_counts, ["bucket"], "sum(n) AS n").toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def bucket_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's fixed-point log-ratio of target to corpus probability, with add-one smoothing."""
    ratios = (
        (target + 1.0)
        * float(corpus.sum() + len(corpus))
        / ((corpus + 1.0) * float(target.sum() + len(target)))
    )
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def _score_and_sample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    min_words: int,
    max_words: int,
    n_buckets: int,
    seed: int,
) -> DataFrame:
    if not 0 <= share <= 1 or max_words < 1 or n_buckets < 1:
        raise ValueError(
            "share must lie between 0 and 1, and max_words and n_buckets must be at least 1"
        )
    features = materialize(
        _hash_ngram_features(
            docs.selectExpr(f"{DOCUMENT_KEY} AS doc", f"{TEXT_EXPR} text"),
            n_buckets,
            max_words,
        )
    )
    target_features = _hash_ngram_features(
        target.selectExpr("0 AS doc", f"{TEXT_EXPR} AS text"), n_buckets, max_words
    )
    log_ratios = bucket_log_ratios(
        _count_buckets(features, n_buckets), _count_buckets(target_features, n_buckets)
    )
    get_log_ratios = once_per_worker(docs.sparkSession, lambda: log_ratios)

    def compute_weights(batches):
        for batch in batches:
            buckets, offsets = _decode_buckets(batch, n_buckets)
            yield batch["doc"], batch["n_words"], np.diff(offsets), np.diff(
                lengths_to_offsets(get_log_ratios()[buckets])[offsets]
            )

    schema = "doc struct<doc_id long, variant long>, n_words long, n_features long, weight long"
    hash_expr = f"bigint(conv(left(sha2(concat_ws('', '{seed:d}:', string(doc.doc_id)), 256), 8), 16, 10))"
    noise_expr = (
        f"floor(-{_FIXED_POINT_SCALE}D * ln(-ln(({hash_expr} + 0.5D) / {2**32}D)))"
    )
    scored = materialize(
        map_batches(features, compute_weights, schema)
        .selectExpr(
            "*",
            f"weight + {noise_expr} AS score",
            f"n_words >= {min_words:d} AS eligible",
        )
        .selectExpr("*", "monotonically_increasing_id() AS row")
    )
    eligible = scored.filter("eligible").selectExpr(
        "*", "-score AS shortfall", "doc.doc_id IS NULL AS unnamed"
    )
    sample_size = math.floor(Fraction(str(share)) * eligible.count())
    return (
        add_running_aggregates(
            eligible,
            ["eligible"],
            ["shortfall", "unnamed", "doc", "row"],
            ahead=("sum", "1L"),
        )
        .fillna({"ahead": 0})
        .selectExpr(
            *scored.columns, f"IF(ahead < {sample_size}, ahead + 1, NULL) AS rank"
        )
        .unionByName(scored.filter("NOT eligible"), allowMissingColumns=True)
    )


def compute_importance_scores(
    docs: DataFrame,
    target: DataFrame,
    *,
    share: float = 0.05,
    min_words: int = 20,
    max_words: int = 3,
    n_buckets: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Score ``docs`` (doc_id, text) against ``target`` (text).

    Returns (doc_id, n_features, weight, score, rank, n_words). Features are all n-grams of 1 to ``max_words`` words.
    Among documents with at least ``min_words`` words, the top-scoring fraction ``share`` is sampled, rounding the
    count down. Sampled documents get a 1-based ``rank``; it is null for the rest.

    Null or empty text has no features and weight 0, and long text is not truncated. Ties are broken by ascending id,
    nulls last. A null id is hashed as an empty string to derive its noise. Duplicate rows are counted, scored and
    ranked separately. Other columns are ignored. Empty ``docs`` returns no rows, and an empty ``target`` is treated
    as a uniform distribution over buckets.
    """
    return _score_and_sample(
        docs, target, share, min_words, max_words, n_buckets, seed
    ).selectExpr("doc.doc_id", "n_features", "weight", "score", "rank", "n_words")


def resample_documents(
    docs: DataFrame,
    target: DataFrame,
    *,
    share: float = 0.05,
    min_words: int = 20,
    max_words: int = 3,
    n_buckets: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Return the rows of ``docs`` sampled by ``compute_importance_scores``, keeping all columns regardless of name.

    Rows are deduplicated on id and text, keeping the one whose other columns sort first when serialized as JSON.
    """
    ranked = _score_and_sample(
        docs, target, share, min_words, max_words, n_buckets, seed
    )
    sampled_keys = materialize(
        ranked.filter("rank IS NOT NULL").select("doc").distinct()
    )
    rows = docs.selectExpr(
        f"{DOCUMENT_KEY} AS doc",
        "to_json(struct(* EXCEPT (text))) AS others",
        "struct(*) AS row",
    )
    return first_per_key(
        rows.join(sampled_keys, "doc", "left_semi"), ["doc"], "others"
    ).select("row.*")
