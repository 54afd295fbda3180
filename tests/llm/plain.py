"""Brute-force reference implementations, independent of the library under test."""

import re
from collections import defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import groupby


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def reference_periodic_runs(words, min_length=24, min_repeats=3):
    """Return maximal runs as ``(start, length, smallest period)``, sorted by start and period."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            group_size = len(list(group))
            span = words[start : start + group_size + period]
            if is_match and len(span) >= max(min_length, min_repeats * period):
                if all(span[lag:] != span[:-lag] for lag in range(1, period)):
                    runs.append((start, len(span), period))
            start += group_size
    return sorted(runs, key=lambda run: run[::2])


def reference_loop_stats(text):
    """Return the expected loop report row for a text, excluding the document ID."""
    words = split_words(text)
    runs = reference_periodic_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    return (
        len(runs),
        *top_run_stats,
        sha256_hex(serialized_runs),
        sha256_hex(collapsed_text),
    )


def reference_trie_nodes(conversations):
    """Return the sorted trie nodes for ``{conv_id: [(role, text), ...]}``.

    Each node includes a hash of the IDs of the conversations that end at it.
    """
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(path) + 1):
            conv_ids_by_node[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    leaf_counts, words_saved, rows = {}, {}, []
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        conv_ids, child_nodes = conv_ids_by_node[node], children[node]
        n_words = len(split_words(node[-1][1])) if node else 0
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        words_saved[node] = (len(conv_ids) - 1) * n_words + sum(
            words_saved[child] for child in child_nodes
        )
        terminal_ids = ",".join(
            str(cid) for cid in conv_ids if len(conversations[cid]) == len(node)
        )
        parent_id = conv_ids_by_node[node[:-1]][0] if node else None
        counts = (len(conv_ids), len(child_nodes), leaf_counts[node], words_saved[node])
        rows.append(
            (conv_ids[0], len(node), parent_id, *counts, sha256_hex(terminal_ids))
        )
    return sorted(rows)
