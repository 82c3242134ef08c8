from itertools import accumulate

import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from orderwire.llm.token_store import (
    audit_token_store,
    read_token_store,
    write_token_store,
)
from tests.brute_force.world import nulls_first
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    generate_edge_case_texts,
    documents,
    ids_crc32,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_random_text,
)


def test_writes_all_documents_in_sorted_order(
    spark, byte_tokenizer, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = list(enumerate(generate_edge_case_texts(300)))[::-1] + make_edge_case_rows()
    path = tmp_path / "store"
    write_token_store(documents(spark, rows), str(path), byte_tokenizer, end_id=7)

    rows.sort(key=lambda row: (nulls_first(row[0]), row[1] or ""))
    token_ids = [
        [*encoded, 7]
        for encoded in encode_with_reference_tokenizer(
            byte_tokenizer, [text for _, text in rows]
        )
    ]
    stored_table = pa.concat_tables(
        orc.read_table(file) for file in sorted(path.glob("*.orc"))
    )
    assert stored_table["token_ids"].to_pylist() == token_ids
    expected = zip(
        [row[0] for row in rows],
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(ids_crc32, token_ids),
    )
    assert_same_rows(audit_token_store(spark, str(path)), expected)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(documents(spark, []), str(path), byte_tokenizer)


def test_stripes_are_read_in_parallel_and_lookups_skip_row_groups(
    spark, byte_tokenizer, tmp_path, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.files.maxPartitionBytes": "200k",
        }
    )
    docs_df = spark.range(0, 60_000, 2).selectExpr(
        "id AS doc_id", "repeat(concat(' ', id % 977), 20) AS text"
    )
    write_token_store(
        docs_df, str(tmp_path / "store"), byte_tokenizer, stripe_bytes=2**16
    )
    (file,) = (tmp_path / "store").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 1 and orc.ORCFile(file).row_index_stride == 1000
    settings({"spark.sql.files.maxPartitionBytes": str(file.stat().st_size // 4)})
    assert (
        len(
            set(
                collect_rows(read_token_store(spark, str(file)), "spark_partition_id()")
            )
        )
        > 1
    )

    def count_matched_and_scanned_rows(doc_id):
        lookup_df = read_token_store(spark, str(file), [doc_id])
        n_matched = len(lookup_df.collect())
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return n_matched, scan.metrics().apply("numOutputRows").value()

    assert count_matched_and_scanned_rows(30_002) == (1, 1000)
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(30_003) == (0, 0)


def test_empty_input_writes_empty_store(spark, byte_tokenizer, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path / "store"), byte_tokenizer)
    assert audit_token_store(spark, str(tmp_path / "store")).isEmpty()


def test_skewed_doc_id_is_split_across_files_preserving_order(
    spark, settings, byte_tokenizer, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = sorted(generate_random_text(seed, 5 + seed % 20) for seed in range(1200))
    rows = list(zip([None] * 800 + list(range(400)), texts))
    path = str(tmp_path / "store")
    write_token_store(documents(spark, rows[::-1]), path, byte_tokenizer)
    rows_per_file_df = (
        read_token_store(spark, path)
        .select("_metadata.file_name")
        .groupBy("file_name")
        .count()
    )
    assert max(n_rows for _, n_rows in collect_rows(rows_per_file_df)) < 300
    token_ids = [
        [*encoded, 0]
        for encoded in encode_with_reference_tokenizer(byte_tokenizer, texts)
    ]
    expected = zip(
        (row[0] for row in rows),
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(ids_crc32, token_ids),
    )
    assert_same_rows(audit_token_store(spark, path), expected)
