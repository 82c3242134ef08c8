"""Queries that run the corpus operators with production settings on the Parquet tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwire.llm.bpe import encode_documents
from orderwire.llm.chat import DEFAULT_TEMPLATE, ChatTemplate
from orderwire.llm.importance import compute_importance_scores
from orderwire.llm.license_templates import KEY_PHRASES
from orderwire.llm.licenses import scan_licenses
from orderwire.llm.line_dedup import report_repeated_lines
from orderwire.llm.manifest import build_manifest, verify_documents
from orderwire.llm.near_dedup import find_near_duplicate_clusters
from orderwire.llm.packing import pack_documents
from orderwire.llm.quality import evaluate_quality
from orderwire.llm.substring_dedup import remove_repeated_substrings
from orderwire.llm.token_store import audit_token_store, write_token_store
from orderwire.llm.tokenizing import resolve_tokenizer_path
from orderwire.llm.top_k import quantize, top_inner_products
from orderwire.llm.url_filter import (
    compile_pattern_rules,
    compile_site_rules,
    evaluate_urls,
)
from orderwire.operators.keyed import aggregate
from orderwire.operators.scans import repartition_if_needed
from orderwire.session import apply_defaults
from orderwire.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Site-level crawl rules: (host, path, verdict).
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# URL patterns for gambling, adult content, spam, advertising and pages without prose: (pattern, verdict).
PATTERN_RULES = [
    ("^casino^", "block"),
    ("^poker^", "block"),
    ("^free^bets^", "block"),
    ("^adult^", "block"),
    ("^adult^education^", "allow"),
    ("^porn^", "block"),
    ("^xxx^", "block"),
    ("^cheap^pills^", "block"),
    ("^spam^", "block"),
    ("^ads^", "block"),
    ("/banner/*^click^", "block"),
    ("/wp-login.php^", "block"),
    ("^sessionid=", "block"),
]

# Brute-force DuckDB equivalent of ``nearest_embeddings`` that scores every pair.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def read_corpus_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a corpus table: documents, benchmark, conversations, embeddings or pages."""
    apply_defaults(spark)
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return repartition_if_needed(read_corpus_table(spark, input_dir, "documents"))


def _literal_rows(spark: SparkSession, rows: list[tuple], *columns: str) -> DataFrame:
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in zip(columns, row)))
        for row in rows
    )
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def audit_formatted_chats(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse the output of ``format_conversations`` and hash each conversation's turns and the text in its loss mask.

    Rows are parsed without a shuffle. SHA-256 digests cannot be combined from parts, so for a multi-row conversation
    both strings are concatenated across rows before hashing, and each must fit within Spark's 2 GB limit.
    """
    parsed = formatted.withColumns(
        {
            "turns": template.parse(F.col("text")),
            "trained": template.unescaped(
                F.expr("concat_ws('', filter(segments, segment -> segment.loss).text)")
            ),
        }
    ).selectExpr(
        "* EXCEPT (text, segments, turns)",
        "bigint(size(turns)) AS n_turns",
        "bigint(length(text)) AS formatted_chars",
        r"concat_ws('', transform(turns, turn -> turn.role || '\n' || turn.text || '\n')) AS spoken",
    )
    reassembled = aggregate(
        parsed.filter("NOT whole"),
        ["conv_id", "valid", "first_bad_turn"],
        "sum(n_turns) AS n_turns",
        "sum(formatted_chars) AS formatted_chars",
        "sort_array(collect_list(struct(first_turn, spoken, trained))) AS parts",
    ).selectExpr(
        "* EXCEPT (parts)",
        "concat_ws('', parts.spoken) AS spoken",
        "concat_ws('', parts.trained) AS trained",
    )
    conversations = (
        parsed.filter("whole").select(*reassembled.columns).union(reassembled)
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(spoken, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
        "valid",
        "first_bad_turn",
    )


def report_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's key phrase positions, detected licenses and proportion of license text."""
    key_labels = ", ".join(f"'{label}'" for label, _ in KEY_PHRASES)
    scan_results = scan_licenses(_read_documents(spark, input_dir))
    return scan_results.selectExpr(
        "*", f"filter(matches, found -> found.label IN ({key_labels})) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "score",
    )


def deduplicate_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line sequences and report deleted and spared line counts per document."""
    return report_repeated_lines(read_corpus_table(spark, input_dir, "documents"))


def nearest_embeddings(
    spark: SparkSession, input_dir: str, *, query_every: int = 50
) -> DataFrame:
    """Return the top five matches by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = quantize(read_corpus_table(spark, input_dir, "embeddings"), 256)
    return top_inner_products(
        vectors.filter(f"vec_id % {query_every} = 0"), vectors, k=5
    )


def report_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's text statistics, quality verdict and Mahalanobis distance from its cohort."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = evaluate_quality(_read_documents(spark, input_dir))
    return verdicts.select(
        "doc_id", *count_columns, "base_failed", "kept", "cohort", "distance"
    )


def filter_page_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each page's URL against ``SITE_RULES``, falling back to ``PATTERN_RULES`` if none matches."""
    rules = compile_site_rules(
        _literal_rows(spark, SITE_RULES, "host", "path", "verdict")
    ).union(
        compile_pattern_rules(_literal_rows(spark, PATTERN_RULES, "pattern", "verdict"))
    )
    return evaluate_urls(
        read_corpus_table(spark, input_dir, "pages"), rules
    ).selectExpr("page_id", "host", "path", "site_rule AS rule", "verdict", "pattern")


def group_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_clusters(
        _read_documents(spark, input_dir), shingle_words=5, threshold=0.8
    )


def store_token_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to an ORC store, read it back and return each document's position and checksum."""
    path = output_dir or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, input_dir, "documents")
    write_token_store(
        docs, path, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=0
    )
    return audit_token_store(spark, path)


def pack_related_documents(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return each piece's position and checksum."""
    pieces = pack_documents(
        _read_documents(spark, input_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        window=2048,
        end_id=1,
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_bytes) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def encode_and_decode(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode all documents with the token automaton and return digests of both results."""
    encoded = encode_documents(
        _read_documents(spark, input_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        with_decoded=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS long) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def audit_delivery(docs: DataFrame, delivered: DataFrame) -> DataFrame:
    """Build the manifest of ``docs`` and verify each ``delivered`` document against its Merkle proof."""
    return verify_documents(
        repartition_if_needed(delivered),
        build_manifest(repartition_if_needed(docs), fan_out=8),
    ).selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "sha2(array_join(transform(proof, siblings -> siblings.before || siblings.after), ''), 256) AS proof_sha256",
        "folded_root",
        "verified",
    )


def draw_like_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score all documents by similarity to the benchmark texts and rank the 5% that are sampled."""
    target = read_corpus_table(spark, input_dir, "benchmark")
    return compute_importance_scores(
        _read_documents(spark, input_dir), target, share=0.05, min_words=20, seed=42
    )


def deduplicate_substrings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes and return each document's removal counts and remaining-text digest."""
    return remove_repeated_substrings(
        _read_documents(spark, input_dir), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
