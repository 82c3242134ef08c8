"""Pure-Python reference implementations of the corpus operators, sharing no code with the library."""

import math
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations


def without_repeated_lines(texts: list[str], min_chars: int) -> list[str]:
    """Remove repeated runs of lines of at least ``min_chars`` characters by extending every earlier line match."""
    occurrences, results = defaultdict(list), []
    for lines in (text.split("\n") for text in texts):
        deleted = set()
        for start, line in enumerate(lines):
            for prev_lines, prev_start in occurrences[line]:
                stop = start
                while (
                    stop < len(lines)
                    and lines[stop : stop + 1]
                    == prev_lines[prev_start + stop - start :][:1]
                ):
                    stop += 1
                if (
                    sum(len(matched_line) + 1 for matched_line in lines[start:stop])
                    >= min_chars
                ):
                    deleted.update(range(start, stop))
            occurrences[line].append((lines, start))
        results.append(
            "\n".join(line for index, line in enumerate(lines) if index not in deleted)
        )
    return results


def count_shingles(text: str | None, size: int = 5) -> Counter:
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower()) or [text or ""]
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    )


def weighted_jaccard(a: Counter, b: Counter) -> float:
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection and intersection / (a.total() + b.total() - intersection)


def find_similarity_clusters(
    texts: list[str | None], threshold: float = 0.8
) -> list[frozenset[int]]:
    """Return each text's near-duplicate cluster as a set of indices, using all-pairs comparison."""
    shingles = [count_shingles(text) for text in texts]
    weights = [counts.total() for counts in shingles]
    clusters = [frozenset([index]) for index in range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        passes_size_filter = (
            min(weights[a], weights[b]) / max(weights[a], weights[b]) >= threshold
        )
        if (
            passes_size_filter
            and b not in clusters[a]
            and weighted_jaccard(shingles[a], shingles[b]) >= threshold
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return clusters


def compute_base_counts(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeat_words, len(words) < 50 or 2 * n_repeat_words > len(words)


def _lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def classify_url(url: str | None, site_rules, pattern_rules) -> tuple:
    """Check the URL against every rule and return (host, path, site rule, pattern, verdict)."""
    stripped_url = (url or "").partition("://")[2].partition("#")[0]
    host_and_path = stripped_url.partition("?")[0]
    host = _lower_ascii(host_and_path.partition("/")[0])
    path = host_and_path[len(host) :]
    normalized_url = _lower_ascii(stripped_url)
    site_matches = [
        (len(site + prefix), verdict, site + prefix)
        for site, prefix, verdict in site_rules
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    wildcards = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}
    pattern_matches = [
        (len(pattern), verdict, pattern)
        for pattern, verdict in pattern_rules
        if re.search(
            "".join(wildcards.get(c, re.escape(c)) for c in pattern),
            normalized_url,
            re.DOTALL,
        )
    ]
    site, pattern = (
        max(matches, default=(0, None, None))
        for matches in (site_matches, pattern_matches)
    )
    return host, path, site[2], pattern[2], site[1] or pattern[1] or "allow"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(*values) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def _build_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each node's proof: its (left, right) sibling hashes at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)]
    root, parent_proofs = _build_merkle_tree(
        [digest(*group) for group in groups], fan_out
    )
    return root, [
        [("".join(group[:index]), "".join(group[index + 1 :])), *parent_proof]
        for group, parent_proof in zip(groups, parent_proofs)
        for index in range(len(group))
    ]


def build_manifest(rows: list[tuple], fan_out: int = 8) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, proof) for each (doc_id, source, lang, n_chars, text) row."""
    by_language = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], compute_leaf_hash(*row))
    ):
        by_language[row[2]].append(row)
    languages = sorted(
        by_language, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    trees = [
        _build_merkle_tree(
            [compute_leaf_hash(*row) for row in by_language[lang]], fan_out
        )
        for lang in languages
    ]
    root, subroot_proofs = _build_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        (row[0], compute_leaf_hash(*row), subroot, root, proof + subroot_proof)
        for lang, (subroot, proofs), subroot_proof in zip(
            languages, trees, subroot_proofs
        )
        for row, proof in zip(by_language[lang], proofs)
    ]


def compute_root_from_proof(node_hash: str, proof: list) -> str:
    for left, right in proof:
        node_hash = digest(left, node_hash, right)
    return node_hash


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower_ascii(text or ""))


def extract_word_ngrams(text: str | None, size: int) -> list[bytes]:
    words = tokenize_words(text)
    return [
        " ".join(words[start : start + size]).encode()
        for start in range(len(words) - size + 1)
    ]


def sample_by_importance(
    rows: list[tuple], target: list, percent: int = 5, n_buckets: int = 10_000
) -> list[tuple]:
    """Return (doc_id, n_features, weight, score, rank, n_words) per (doc_id, text) row, materializing every n-gram."""

    def hash_ngrams(text):
        return [
            zlib.crc32(ngram) % n_buckets
            for size in (1, 2, 3)
            for ngram in extract_word_ngrams(text, size)
        ]

    features = [hash_ngrams(text) for _, text in rows]
    source_counts, target_counts = (
        Counter(bucket for buckets in corpus for bucket in buckets)
        for corpus in (features, map(hash_ngrams, target))
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored = []
    for (doc_id, text), doc_features in zip(rows, features):
        uniform = (
            int(digest("42:", "" if doc_id is None else str(doc_id))[:8], 16) + 0.5
        ) / 2**32
        weight = sum(log_ratios[bucket] for bucket in doc_features)
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append(
            [doc_id, len(doc_features), weight, score, None, len(tokenize_words(text))]
        )
    eligible = sorted(
        (row for row in scored if row[5] >= 20),
        key=lambda row: (-row[3], row[0] is None, row[0]),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return list(map(tuple, scored))


def remove_repeated_windows(texts: list[str | None], window: int) -> list[tuple]:
    """Remove all repeated byte windows. Return (n_bytes, removed (start, length) spans, remaining bytes) per text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                removal_mask[start : start + window] = b"x" * window
        spans = [
            (match.start(), len(match[0])) for match in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results
