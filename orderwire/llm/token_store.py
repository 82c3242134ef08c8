"""ORC storage for token ids, supporting stripe-by-stripe scans and lookups by document id.

Each row is (doc_id, n_tokens, token_ids). ORC stores all three as run-length-encoded integer streams. Files, stripes
and row groups are sorted by doc_id, so min/max statistics let a lookup skip nearly all of the store, and Bloom
filters skip the row groups whose range includes an id that they do not contain.
"""

import zlib
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwire.llm.arrays import to_list_array, flat_lists
from orderwire.llm.tokenizing import broadcast_encoder
from orderwire.llm.workers import select_id_and_text, map_batches, map_texts
from orderwire.operators.running import add_running_aggregates
from orderwire.sources.scratch import materialize

TOKEN_STORE_SCHEMA = "doc_id long, n_tokens long, token_ids array<int>"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int = 0,
    stripe_bytes: int = 2**25,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize ``docs`` (doc_id, text), append ``end_id`` to each, and write them to the new directory ``path``.

    Null or empty texts are stored as just ``end_id``, and long texts are not truncated. Duplicate rows are kept.
    Null ids sort first, and ties on id are ordered by text. Other columns are ignored. Empty input produces an
    empty store. The write fails if ``path`` already exists.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize(batch):
        ids, offsets = get_encoder().encode(batch["text"], end_id)
        return batch["doc_id"], offsets[1:] - offsets[:-1], to_list_array(ids, offsets)

    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    # Include a text prefix in the partition key so that a skewed id, such as null, is spread across many files.
    partitioned = select_id_and_text(docs).repartitionByRange(
        "doc_id", F.substring("text", 1, 32)
    )
    # Sort before tokenizing, because texts are smaller than their token ids.
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "text")
    map_texts(sorted_docs, tokenize, TOKEN_STORE_SCHEMA, 2**23).write.options(
        **orc_options
    ).orc(path)


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read a token store, optionally filtered to ``doc_ids``. Any filter on doc_id uses ORC predicate pushdown."""
    df = spark.read.schema(TOKEN_STORE_SCHEMA).orc(path)
    return df if doc_ids is None else df.filter(F.col("doc_id").isin(list(doc_ids)))


def audit_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Scan every token id in a store and return (doc_id, start, n_tokens, ids_crc32) per document.

    ``start`` is the total token count of all preceding documents. ``ids_crc32`` is the checksum of the document's
    token ids, encoded as little-endian 32-bit integers.
    """

    def compute_checksums(batches):
        rows_read = 0
        for batch in batches:
            ids, offsets = flat_lists(batch["token_ids"])
            ids = ids.astype("<i4", copy=False)
            checksums = [
                zlib.crc32(ids[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ]
            sort_keys = (
                batch["doc_id"],
                batch["file"],
                batch["split"],
                range(rows_read, rows_read + len(checksums)),
            )
            yield *sort_keys, offsets[1:] - offsets[:-1], checksums
            rows_read += len(checksums)

    # Rows with the same id are stored in order of file part number, split offset and position within the split.
    stored_docs = read_token_store(spark, path).selectExpr(
        "doc_id",
        "bigint(split_part(_metadata.file_name, '-', 2)) AS file",
        "_metadata.file_block_start AS split",
        "token_ids",
    )
    doc_checksums = materialize(
        map_batches(
            stored_docs,
            compute_checksums,
            "doc_id long, file long, split long, number long, n_tokens long, ids_crc32 long",
        )
    ).selectExpr("0 AS store", "*")
    with_offsets = add_running_aggregates(
        doc_checksums,
        ["store"],
        ["doc_id", "file", "split", "number"],
        earlier=("sum", "n_tokens"),
    )
    return with_offsets.selectExpr(
        "doc_id", "coalesce(earlier, 0) AS start", "n_tokens", "ids_crc32"
    )
