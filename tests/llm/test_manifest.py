"""The hash tree against one that is built node by node, on small tables made up for the test."""

from __future__ import annotations

import hashlib
import zlib
from itertools import groupby

import pytest

from mercato.llm import manifest, queries


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc, lower: bool = False) -> str:
    doc_id, text, lang, source, n_chars = doc
    if lower and text is not None:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top and, for each leaf, its siblings to the left and right at every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            start = i // 8 * 8
            for leaf_index in members[i]:
                paths[leaf_index].append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 8])))
        members = [sum(members[i:i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(docs):
    key = lambda d: (d[2] is not None, (d[2] or "").encode())
    groups = [sorted(g, key=lambda d: (d[0] is not None, d[0] or 0, leaf(d))) for _, g in groupby(sorted(docs, key=key), key)]
    tops = [tree([leaf(d) for d in group]) for group in groups]
    root, above = tree([top for top, _ in tops]) if tops else ("", [])
    for group, (top, paths), higher in zip(groups, tops, above):
        for doc, path in zip(group, paths):
            path = path + higher
            altered = doc[0] is not None and zlib.crc32(str(doc[0]).encode()) % 3 == 0
            digest = leaf(doc, altered)
            for left, right in path:
                digest = sha(left, digest, right)
            yield doc[0], leaf(doc), top, root, sha(*[side for step in path for side in step]), digest, digest == root


def stored(spark, folder, docs):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(*d, "clash") for d in docs], schema + ", size string").write.parquet(f"{folder}/documents.parquet")
    return str(folder)


DOCS = [(i, f"Text {i} ÄÖ", "de" if i % 5 else "en", f"s{i % 3}", i) for i in range(700)]
ODD = [(900, None, None, None, None), (901, "", None, "", 0), (902, "A", "", "s", 1), (903, "lone", "zz", "s", 4),
       (5, "Other", "de", "s", 5), (7, *DOCS[7][1:]), (None, "No id", "de", "s", 5)]


@pytest.mark.parametrize("docs", [DOCS + ODD, DOCS[1:2], DOCS[:9], DOCS[:65], []])
def test_manifest_equals_a_tree_built_node_by_node(spark, tmp_path, docs, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_NODES", 64)
    got = [tuple(row) for row in queries.dataset_manifest(spark, stored(spark, tmp_path, docs)).collect()]
    assert sorted(got, key=str) == sorted(expected(docs), key=str)
