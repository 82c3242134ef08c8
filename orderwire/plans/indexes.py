"""Indexes for looking up landed payloads without a full scan.

Pages and bodies accumulate for years and are never copied. Each job reads new files incrementally and records each
payload's location in a narrow index. Reading an older payload then requires scanning only its partition.
"""

from pyspark.sql import DataFrame

from orderwire.functions.times import parse_timestamp
from orderwire.operators.bodies import BODY_KEY
from orderwire.operators.keyed import lookup, semi_join
from orderwire.sources.scratch import materialize
from orderwire.sources.warehouse import TableReader, Transaction

# A hash collision only costs one extra partition scan.
_BODY_HASH_EXPR = f"xxhash64({', '.join(BODY_KEY)}) AS key"


def read_unindexed_payloads(reader: TableReader, table: str) -> DataFrame:
    """Read the files of ``table`` that are not yet indexed, including each row's landing location."""
    return reader.landed(table).located(reader.new_files(table))


def read_candidate_bodies(reader: TableReader, messages: DataFrame) -> DataFrame:
    """Read the unindexed bodies, plus the partitions that the index lists for any of ``messages``."""
    bodies = read_unindexed_payloads(reader, "bodies")
    if reader.is_stored("body_index"):
        locations = semi_join(
            reader.read("body_index"), messages.selectExpr(_BODY_HASH_EXPR), ["key"]
        )
        bodies = bodies.union(reader.landed("bodies").located_at(locations))
    return bodies.drop("landing", "landed_at")


def index_bodies(transaction: Transaction) -> None:
    """Append the locations of new bodies to the body index, reading only their id columns."""
    if transaction.new_files("bodies"):
        transaction.append(
            "body_index",
            read_unindexed_payloads(transaction, "bodies").selectExpr(
                "*", _BODY_HASH_EXPR
            ),
        )
        transaction.mark_files_seen("bodies")


def get_indexed_page_seqs(reader: TableReader) -> DataFrame:
    """Return the ``page_seq`` of each page whose entries are in the feed index."""
    return (
        reader.read("feed_index")
        .filter("was_read AND coalesce(pos, 0) = 0")
        .select("page_seq")
    )


def filter_unindexed_pages(reader: TableReader, pages: DataFrame) -> DataFrame:
    """Drop pages that were already read. ``page_seq`` increases over time, so older index files are skipped."""
    if (
        not reader.is_stored("feed_index")
        or (min_page_seq := pages.selectExpr("min(page_seq)").first()[0]) is None
    ):
        return pages
    indexed_page_seqs = materialize(
        get_indexed_page_seqs(reader).filter(f"page_seq >= {min_page_seq}L")
    )
    return lookup(pages, indexed_page_seqs, ["page_seq"], "left_anti").selectExpr(
        *pages.columns
    )


def lookup_indexed_pages(reader: TableReader, index_rows: DataFrame) -> DataFrame:
    """Return the pages referenced by the given feed index rows, including their landing locations."""
    pages = reader.landed("event_pages").located_at(index_rows)
    return semi_join(pages, index_rows, ["page_seq"]).selectExpr(*pages.columns)


def index_entries(transaction: Transaction, entries: DataFrame) -> None:
    """Append each entry's mailbox, position, event id, timestamp and location to the feed index.

    ``entries`` must be exploded pages with a ``was_read`` column.
    """
    transaction.append(
        "feed_index",
        entries.selectExpr(
            "*", f"{parse_timestamp('entry.event_datetime')} AS event_ts"
        ),
    )
