"""Brute-force reference implementations of the corpus operators, over ``{doc_id: text}`` dicts."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import xxhash


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def lowercase_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalise_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def simhash(text, shingle_words=4):
    words = split_words(lowercase_ascii(text))
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    shingles = (" ".join(words[start : start + shingle_words]) for start in starts)
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(fingerprints, max_distance=4):
    """Map each ID to the smallest ID in its component, using all-pairs Hamming distance."""
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for (a, hash_a), (b, hash_b) in combinations(fingerprints.items(), 2):
        if ((hash_a ^ hash_b) % 2**64).bit_count() <= max_distance and components[
            a
        ] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {doc_id: min(component) for doc_id, component in components.items()}


def find_benchmark_hits(texts, items, window_words=10):
    """Return each document's word count, matched word positions and matched benchmark item IDs."""

    def tokenize(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = tokenize(text)
        for start in range(
            max(len(item_words) - window_words + 1, 1) if item_words else 0
        ):
            ngram_index[item_words[start : start + window_words]].add(item_id)
    lengths = set(map(len, ngram_index))
    result = {}
    for doc_id, text in texts.items():
        doc_words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(doc_words) - length + 1):
                if item_ids := ngram_index.get(doc_words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        result[doc_id] = (
            len(doc_words),
            tuple(sorted(matched_positions)),
            tuple(sorted(matched_ids - {None})),
        )
    return result


def remove_repeated_bytes(texts, min_length):
    """Return each document's byte count, removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def hash_windows(text):
        starts = range(len(text) - min_length + 1)
        return (
            hashlib.md5(text[start : start + min_length]).digest() for start in starts
        )

    counts = Counter(
        digest for text in encoded.values() for digest in hash_windows(text)
    )
    result = {}
    for doc_id, text in encoded.items():
        mask = bytearray(len(text))
        for start, digest in enumerate(hash_windows(text)):
            if counts[digest] > 1:
                mask[start : start + min_length] = b"x" * min_length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        result[doc_id] = (
            len(text),
            spans,
            bytes(b for b, masked in zip(text, mask) if not masked),
        )
    return result


def find_maximal_repeats(texts, min_length):
    """Return the sorted ``(doc_id, start, length)`` occurrences of each maximal repeat."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_index = defaultdict(list)
    for doc_id, text in encoded.items():
        for start in range(len(text) - min_length + 1):
            window_index[text[start : start + min_length]].append((doc_id, start))
    repeats = []
    stack = [(min_length, occurrences) for occurrences in window_index.values()]
    while stack:
        length, occurrences = stack.pop()
        preceding_bytes = {
            encoded[doc_id][start - 1] if start else None
            for doc_id, start in occurrences
        }
        if len(occurrences) > 1 and (
            len(preceding_bytes) > 1 or None in preceding_bytes
        ):
            by_next_byte = defaultdict(list)
            for doc, start in occurrences:
                by_next_byte[encoded[doc][start + length : start + length + 1]].append(
                    (doc, start)
                )
            if len(by_next_byte) > 1 or b"" in by_next_byte:
                repeats.append(
                    sorted((doc_id, start, length) for doc_id, start in occurrences)
                )
            stack += [
                (length + 1, group) for byte, group in by_next_byte.items() if byte
            ]
    return sorted(repeats)


def remove_repeated_words(texts, window_words):
    """Return each document's word count, removed word count and remaining text."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, removed = tuple(split_words(texts[doc_id])), set()
        for start in range(len(words) - window_words + 1):
            if (window := words[start : start + window_words]) in seen:
                removed.update(range(start, start + window_words))
            seen.add(window)
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        result[doc_id] = (len(words), len(removed), remaining_text)
    return result


def is_one_edit_apart(a, b):
    a, b = sorted([a, b], key=len)
    prefix_length = len(os.path.commonprefix([a, b]))
    return a != b and b[prefix_length + 1 :] == a[prefix_length + (len(a) == len(b)) :]


def spelling_variants(words, min_length=7, min_count=2, min_ratio=10):
    """Return spelling variants as ``(word, form, root, n, n_near, form_n)`` rows."""
    counts = Counter(word for word in words if word and len(word) >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}

    # Block on prefix and suffix, since a single edit leaves at least one of them unchanged.
    def get_blocking_keys(word, length):
        affix_length = min(length // 2, 5)
        return [
            (length, "head", word[:affix_length]),
            (length, "tail", word[len(word) - affix_length :]),
        ]

    blocks = defaultdict(set)
    neighbors = {}
    forms = {}
    for word in counts:
        for block_key in get_blocking_keys(word, len(word)):
            blocks[block_key].add(word)
    for word, n in counts.items():
        lengths = range(len(word) - 1, len(word) + 2)
        candidates = set().union(
            *(
                blocks[block_key]
                for length in lengths
                for block_key in get_blocking_keys(word, length)
            )
        )
        neighbors[word] = [
            other for other in candidates if is_one_edit_apart(word, other)
        ]
        best_match = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        forms[word] = (
            best_match if best_match and counts[best_match] >= min_ratio * n else None
        )

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(form),
        )
        for word, form in forms.items()
    ]


def group_conversations(rows):
    """Group ``(conv_id, turn, role, text)`` rows into ordered ``(role, text)`` lists by ID."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def build_trie_nodes(paths):
    """Return one row per distinct path prefix, in the format of the trie report."""
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        terminal_ids[tuple(path)].append(str(conv_id))
        for depth in range(len(path) + 1):
            ids_by_prefix[tuple(path[:depth])].append(conv_id)
    leaf_counts, words_saved, rows = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        word_count = len(split_words(node[-1][1])) if node else 0
        words_saved[node] = (len(conv_ids) - 1) * word_count + sum(
            words_saved[child] for child in child_nodes
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        stats = (
            len(conv_ids),
            len(child_nodes),
            leaf_counts[node],
            words_saved[node],
            sha256(",".join(terminal_ids[node])),
        )
        rows.append((conv_ids[0], len(node), parent_id, *stats))
        children[node[:-1]].add(node)
    return rows


def to_rows(result):
    return [(doc_id, *values) for doc_id, values in result.items()]
