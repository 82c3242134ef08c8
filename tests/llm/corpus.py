"""Builders for small test corpora. All texts are synthetic."""

import random
import struct
import zlib

import pyarrow as pa
from tokenizers import Tokenizer

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row doc key pos line rank rest deleted symbol node bag component kept variant cohort point n_words
    others salt shard start length score token_ids a.b""".split()

_EDGE_CASE_FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\N{NO-BREAK SPACE}",
        "\N{EM SPACE}",
        "\x00",
    ],
    *[
        ".",
        ",",
        "!",
        "#",
        "'",
        "'s",
        "1",
        "42",
        "a",
        "B",
        "aaaa",
        "the",
        "<|endoftext|>",
    ],
    *["é", "e\N{COMBINING ACUTE ACCENT}", "Σ", "İ", "日本", "😀"],
]


def generate_edge_case_texts(count: int) -> list[str]:
    """Generate short random strings mixing whitespace, punctuation, accents and special tokens."""
    rng = random.Random(count)
    return [
        "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randrange(16)))
        for _ in range(count)
    ]


def generate_random_text(
    seed, n_words: int, alphabet: str = "aeinorstl", words_per_line: int = 25
) -> str:
    """Generate lines of random words in which repeated word trigrams are unlikely."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) edge cases: null, empty, blank and very long texts, duplicate rows and IDs, a null ID."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t"),
        (-4, generate_random_text("long", 200_000, words_per_line=1000)),
        *[(-5, generate_random_text("repeated", 60))] * 2,
        (-6, generate_random_text("one of two", 60)),
        (-6, generate_random_text("the other", 60)),
        (None, generate_random_text("no id", 60)),
    ]


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text[, lang, source]) rows, adding all ``CONFLICTING_COLUMNS``."""
    rows = [(*row, "en", "web")[:4] for row in rows]
    ids, texts, langs, sources = zip(*rows) if rows else [()] * 4
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs, pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(
        pa.table(
            columns
            | dict.fromkeys(
                CONFLICTING_COLUMNS, pa.array(["x"] * len(rows), pa.string())
            )
        )
    )


def encode_with_reference_tokenizer(tokenizer_path: str, texts) -> list[list[int]]:
    tokenizer, texts = Tokenizer.from_file(tokenizer_path), [
        text or "" for text in texts
    ]
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def ids_crc32(ids) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
