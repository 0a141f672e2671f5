"""Fingerprint a text as a Merkle tree of sections, paragraphs and sentences.

A paragraph is a line plus its trailing newlines. Its sentences are the leaves, so an edit can be
located even in a single-line text. The leaves cover the whole text, and two roots are equal if and
only if the texts are. A section ends at a blank line or at a content-defined boundary chosen by
paragraph digest, so inserting a paragraph changes its own section without shifting the others.
Trees are compared top-down, following only the branches that differ, without reading the texts.

These are column functions: they preserve every row and need no shuffle. A null text produces the
tree of the empty text, and a null tree is treated as that tree.
"""

import math
import re
import struct
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import starmap

from pyspark.sql import Column

from spokehouse.llm.tasks import decode_texts, apply_columns_udf, apply_text_udf

MEAN_SECTION_PARAGRAPHS = 8

# Each level holds its nodes in text order, packed as ``_NODE``: digest, start and exclusive end.
TREE_TYPE = "struct<root: string, length: bigint, sections: binary, paragraphs: binary, sentences: binary>"
_LEVELS = ("sections", "paragraphs", "sentences")
_NODE = struct.Struct("<16sII")

_Node = tuple[bytes, int, int]

_PARAGRAPH = re.compile(r"[^\n]*\n(?P<blank>[\r\n]*\n)?|[^\n]+")
_SENTENCE = re.compile(r"[^.!?]+[.!?]*\s*|[.!?]+\s*")


def _digest(level_prefix: bytes, content: bytes) -> bytes:
    """Hash with a per-level prefix for domain separation, so text cannot be mistaken for a list of digests."""
    return sha256(level_prefix + content).digest()[:16]


def _build_parent_node(level_prefix: bytes, children: list[_Node]) -> _Node:
    return (
        _digest(level_prefix, b"".join([digest for digest, _, _ in children])),
        children[0][1],
        children[-1][2],
    )


def _build_tree(text: str) -> dict:
    sections, paragraphs, sentences, section_start = [], [], [], 0
    for paragraph in _PARAGRAPH.finditer(text):
        matches = _SENTENCE.finditer(text, *paragraph.span())
        leaves = [
            (_digest(b"l", sentence[0].encode()), *sentence.span())
            for sentence in matches
        ]
        sentences += leaves
        paragraphs.append(node := _build_parent_node(b"p", leaves))
        if (
            paragraph["blank"]
            or paragraph.end() == len(text)
            or node[0][0] % MEAN_SECTION_PARAGRAPHS == 0
        ):
            sections.append(_build_parent_node(b"s", paragraphs[section_start:]))
            section_start = len(paragraphs)
    root = _digest(b"r", b"".join(digest for digest, _, _ in sections))
    packed = (
        b"".join(starmap(_NODE.pack, nodes))
        for nodes in (sections, paragraphs, sentences)
    )
    return {"root": root.hex(), "length": len(text), **dict(zip(_LEVELS, packed))}


def _get_children(parents: list[_Node], packed_level: bytes) -> list[_Node]:
    nodes = list(_NODE.iter_unpack(packed_level)) if parents else []
    starts = [start for _, start, _ in nodes]
    return [
        node
        for _, start, end in parents
        for node in nodes[bisect_left(starts, start) : bisect_left(starts, end)]
    ]


def _iter_unmatched_nodes(
    nodes: list[_Node], other_nodes: list[_Node]
) -> Iterator[_Node]:
    available = Counter([digest for digest, _, _ in other_nodes])
    for node in nodes:
        if available.get(node[0]):
            available[node[0]] -= 1
        else:
            yield node


def _find_changed_spans(tree: dict, other: dict) -> list[tuple[int, int]]:
    nodes = other_nodes = [] if tree["root"] == other["root"] else [(b"", 0, math.inf)]
    for level in _LEVELS:
        nodes = _get_children(nodes, tree[level])
        other_nodes = _get_children(other_nodes, other[level])
        nodes, other_nodes = list(_iter_unmatched_nodes(nodes, other_nodes)), list(
            _iter_unmatched_nodes(other_nodes, nodes)
        )
    spans = []
    for _, start, end in nodes:
        spans.append(
            (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
        )
    return spans


def _compute_similarity(tree: dict, other: dict) -> float:
    shared_length = tree["length"] - sum(
        end - start for start, end in _find_changed_spans(tree, other)
    )
    total_length = tree["length"] + other["length"]
    return 2 * shared_length / total_length if total_length else 1.0


def _compare_trees(
    compare, result_type: str, tree: Column | str, other: Column | str
) -> Column:
    def compare_batch(*columns):
        return list(
            map(
                compare,
                *(
                    [value or _build_tree("") for value in column.to_pylist()]
                    for column in columns
                ),
            )
        )

    return apply_columns_udf(compare_batch, result_type, tree, other)


def merkle_tree(text: Column | str) -> Column:
    """Build the text's Merkle tree as ``TREE_TYPE``. Its ``root`` is the fingerprint, as 32 hexadecimal digits."""
    return apply_text_udf(
        lambda texts: [_build_tree(value) for value in decode_texts(texts)],
        TREE_TYPE,
        text,
    )


def changed_spans(tree: Column | str, other: Column | str) -> Column:
    """Return spans of consecutive sentences in ``tree`` but not ``other``, as end-exclusive code point offsets.

    Moved text does not count as a change. Duplicate nodes are matched earliest first.
    """
    return _compare_trees(
        _find_changed_spans, "array<struct<start: bigint, end: bigint>>", tree, other
    )


def tree_similarity(tree: Column | str, other: Column | str) -> Column:
    """Return the fraction of both texts covered by matching nodes, or 1 if both are empty."""
    return _compare_trees(_compute_similarity, "double", tree, other)
