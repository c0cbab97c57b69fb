"""Vectors, conversations and web archives on small made-up tables."""

from __future__ import annotations

import itertools

import numpy as np

from mercato.llm import vector_links
from mercato.llm.chat_repair import INSERT, MERGE, NEXT, RELABEL, piece_costs, piece_ends, repaired_conversations
from mercato.llm.vector_links import CoverTree, distances, linked_vectors, unit
from mercato.llm.warc import read_archives, write_archives


def test_linked_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_VECTORS", 20)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    points = np.repeat(centres, 30, axis=0) + rng.normal(size=(180, 8)) * 0.25
    rows = [(i, [float(x) for x in p], 1) for i, p in enumerate(points)]
    rows += [(500, None, 1), (501, [], 1), (502, [0.0] * 8, 1), (503, [1.0, None] + [0.0] * 6, 1), (504, [float("nan")] * 8, 1),
             (505, [float("inf")] * 8, 1), (506, [1.0, 2.0], 1), (507, [2.0, 4.0], 1)]
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, leaf int")).collect()}
    unit_points = unit(list(points))
    linked = unit_points @ unit_points.T >= 0.9
    reach = np.linalg.matrix_power(linked.astype(float), 180) > 0
    assert [got[i].n_links for i in range(180)] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(180)] == reach.argmax(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(500, 506))
    assert (got[506].n_links, got[507].component_id, got[507].kept) == (1, 506, False)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert linked_vectors(empty).count() == 0


def test_cover_tree_drops_far_nodes_and_no_near_ones():
    rng = np.random.default_rng(2)
    points = unit(list(np.repeat(rng.normal(size=(12, 16)), 40, axis=0) + rng.normal(size=(480, 16)) * 0.02))
    tree = CoverTree(points)
    far = distances(points, tree.leaves)
    leaf = far.argmin(axis=1)
    radii = np.array([far.min(axis=1)[leaf == n].max(initial=-np.inf) for n in range(len(tree.leaves))])
    pairs = set(tree.near_leaves(radii, 0.3))
    near = np.argwhere(distances(points, points) <= 0.3)
    assert {tuple(sorted((int(leaf[a]), int(leaf[b])))) for a, b in near} <= pairs
    assert len(pairs) < len(tree.leaves) * (len(tree.leaves) + 1) // 4


def cheapest(codes):
    """The least cost over all ways to take in the turns, tried one by one."""
    best = {(): 0}
    for code in codes:
        after = {}
        for turns, cost in best.items():
            state = turns[-1] if turns else 0
            ways = [(turns, cost + MERGE + (RELABEL if code and code != state else 0))] if state else []
            for n in range(3):
                for extra in itertools.product((1, 2, 3), repeat=n + 1):
                    path = (state, *extra)
                    if all(b in NEXT[a] for a, b in zip(path, path[1:])):
                        ways.append(((extra[-1],), cost + INSERT * n + (RELABEL if code != extra[-1] else 0)))
            for turn, total in ways:
                after[turn[-1:]] = min(after.get(turn[-1:], 10**9), total)
        best = after
    return min(cost + {1: 2 * INSERT, 2: INSERT, 3: 0}[turns[-1]] for turns, cost in best.items())


def test_repair_costs_the_least_possible_however_it_is_cut():
    for codes in itertools.chain.from_iterable(itertools.product(range(4), repeat=n) for n in (1, 2, 3, 4)):
        want = cheapest(codes)
        assert piece_ends([piece_costs(list(codes))])[1] == want
        assert piece_ends([piece_costs(list(codes[:2])), piece_costs(list(codes[2:]))])[1] == want


def test_conversations_are_repaired_and_rendered(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "a"), (2, 1, "USER", "b"), (2, 2, "assistant", None),
            (2, 2, "assistant", None), (3, None, "tool", "x"), (None, 0, "user", "lost")]
    rows += [(4, i, ("user", "assistant")[i % 2], str(i)) for i in range(3000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.part): r for r in repaired_conversations(table).collect()}
    assert got[1, 0].text == "<|user|>\nhi<|end|>\n<|assistant|>\nyes<|end|>\n" and got[1, 0].cost == 0
    assert got[2, 0].text == "<|user|>\na\nb<|end|>\n<|assistant|>\n<|end|>\n" and got[2, 0].n_turns == 3
    assert got[3, 0].text.count("<|end|>") == 2 and sorted(k for k in got if k[0] == 4) == [(4, 0), (4, 1), (4, 2)]
    whole = "".join(got[4, part].text for part in range(3))
    assert whole == "".join(f"<|{('user', 'assistant')[i % 2]}|>\n{i}<|end|>\n" for i in range(3000))
    assert repaired_conversations(table.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    rows = [(i, f"http://site.test/{i}?q=a b%20\n", f"<p>page é {i % 7}</p>" * (i + 1 if i > 20 else 1)) for i in range(60)]
    rows += [(100, None, None), (101, "u", ""), (102, "u", "x" * 3_000_000), (103, "u", "\r\n\r\n")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, frame int").repartition(3)
    index = write_archives(pages, f"file://{tmp_path}/archives", "2026-01-01T00:00:00Z")
    got = {r.page_id: r for r in read_archives(index).collect()}
    largest = {}
    for page, _, html in rows:
        largest[html or ""] = max(page, largest.get(html or "", -1))
    for page, url, html in rows:
        keeper = largest[html or ""]
        record = got[page]
        assert (record.url, record.payload_bytes) == (url, len((html or "").encode()))
        assert (record.record_type, record.refers_to) == (("response", None) if keeper == page else ("revisit", keeper))
        assert bytes(got[keeper].payload).decode() == (html or "") and record.payload_digest == got[keeper].payload_digest
    assert [r.page_id for r in read_archives(index.where("page_id = 103")).collect()] == [103]
    assert read_archives(write_archives(pages.limit(0), f"file://{tmp_path}/none", "2026-01-01T00:00:00Z")).count() == 0
