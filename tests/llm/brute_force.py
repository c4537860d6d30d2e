"""Brute-force reference implementations of the corpus operators, used as test oracles."""

import base64
import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def passes_luhn(digits):
    digit_sums = (
        sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))
    )
    return sum(digit_sums) % 10 == 0


def _extract_digits(match):
    return re.sub("[^0-9]", "", match[0])


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
# The second regex alternatives only consume runs that cannot match, to keep long texts fast.
PII_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+|[A-Za-z0-9._%+-]+",
        lambda match: match[1],
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)|[0-9]+",
        lambda match: match[1]
        and all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(_extract_digits(match)) <= 19
        and passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def spans(text, patterns):
    matched_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(matched_spans, key=lambda span: span[1])


def summarize_spans(text, patterns):
    matched_spans = spans(text, patterns)
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in matched_spans)
    counts = {
        f"n_{kind}": sum(span[0] == kind for span in matched_spans) for kind in patterns
    }
    return counts | {"base_sha256": hashlib.sha256(serialized.encode()).hexdigest()}


def ngrams(items, length):
    return list(zip(*(items[k:] for k in range(length))))


def _duplicate_indices(items):
    first_index = {}
    return [k for k, item in enumerate(items) if first_index.setdefault(item, k) != k]


def repetition_stats(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    n_chars = sum(map(len, words))
    duplicate_lines = [
        split_words(lines[k])
        for k in _duplicate_indices(lines)
        if split_words(lines[k])
    ]
    trigram_counts = Counter(ngrams(words, 3))
    repeated_indices = {
        k + d
        for k, w in enumerate(ngrams(words, 3))
        if trigram_counts[w] > 1
        for d in range(3)
    }
    duplicate_chars = {
        "dup_line_share": sum(len(word) for line in duplicate_lines for word in line)
    }
    for n in range(5, 11):
        covered_indices = {
            k + d for k in _duplicate_indices(ngrams(words, n)) for d in range(n)
        }
        duplicate_chars[f"dup_{n}gram_share"] = sum(
            len(words[k]) for k in covered_indices
        )
    base_failed = len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words)
    limits = zip(duplicate_chars.values(), (20, 15, 14, 13, 12, 11, 10))
    return {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(repeated_indices),
        **{name: count / max(n_chars, 1) for name, count in duplicate_chars.items()},
        "base_failed": base_failed,
        "kept": not base_failed
        and all(100 * count <= max_pct * n_chars for count, max_pct in limits),
    }


def license_mention_stats(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    mentions = [
        (k, label)
        for phrase, label in phrases.items()
        for k, ngram in enumerate(ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    ]
    return {
        "n_words": len(words),
        "n_base": len(mentions),
        "first_word": min((k for k, _ in mentions), default=None),
        "last_word": max((k for k, _ in mentions), default=None),
        "base_labels": ",".join(sorted({label for _, label in mentions})),
    }


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = ngrams(words, min(4, len(words)))
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(fingerprints, radius=4):
    """Map each id to the smallest id in its component, linking ids within Hamming ``radius``."""
    component_ids = {}
    for root in sorted(fingerprints):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            for candidate, value in fingerprints.items():
                if (
                    candidate not in component_ids
                    and (value ^ fingerprints[node]).bit_count() <= radius
                ):
                    component_ids[candidate] = root
                    queue.append(candidate)
    return component_ids


def shingle_set(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(ngrams(words, min(5, len(words))))


def find_contaminated_pairs(documents, items, threshold=0.8):
    """Map each contaminated ``(doc_id, item_id)`` to its containment, given ``(id, text)`` inputs."""
    doc_shingles, item_shingles = (
        [(k, shingle_set(text)) for k, text in side] for side in (documents, items)
    )
    return {
        (doc_id, item_id): len(item & document) / len(item)
        for (doc_id, document), (item_id, item) in itertools.product(
            doc_shingles, item_shingles
        )
        if item and len(item & document) / len(item) >= threshold
    }


def jump_consistent_hash(key, n_buckets):
    bucket, next_bucket = -1, 0
    while next_bucket < n_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def shard(doc_id, n_shards):
    return jump_consistent_hash(
        xxhash.xxh64_intdigest(str(doc_id).encode(), 42), n_shards
    )


def payload_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
