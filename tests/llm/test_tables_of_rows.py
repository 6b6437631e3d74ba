"""Manifest, common lines and hard negatives against plain Python versions.

All rows here are made up for the tests.
"""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import common_lines, hard_negatives, manifest

DOCS = "doc_id long, source string, text string, tree string, kept string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encoded(*values) -> str:
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a list of leaves and the siblings of each on the way up."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, place, strict=True):
            start = i // 16 * 16
            proof.append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 16])))
        place = [i // 16 for i in place]
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def docs(spark):
    """A hot source of several levels, small and lone ones, repeated rows, nulls, blank and very long texts."""
    rows = [(i, "hot", f"text {i}\nMenu\n{i % 7}", "t", "k") for i in range(600)] + [(i, f"s{i % 20}", "menu \n\ta\n", None, "k") for i in range(1000, 1060)]
    rows += [(2000, None, None, "t", None), (2001, "lone", "", "t", "k"), (2002, "é", "MENU\rend\n\n", "t", "k"), (2002, "é", "MENU\rend\n\n", "t", "k"),
             (None, "é", "no id", "t", "k"), (2003, "hot", "\n".join(f"line {i % 3000}" for i in range(40_000)), "t", "k"), (2004, "é", "ÄMENU\nämenu", "t", "k")]
    return spark.createDataFrame(rows, DOCS).repartition(7)


def test_manifest_agrees_with_a_plain_tree(docs):
    got = manifest.build_manifest(docs, ["doc_id", "source", "text"], part="source", key="doc_id", keep=["tree"])
    got = [(r.doc_id, r.tree, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got.collect()]
    parts = {}
    for r in docs.collect():
        parts.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id or 0, digest(encoded(r.doc_id, r.source, r.text)), r.doc_id, r.tree))
    names = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, _, leaf, _, _ in sorted(parts[s], key=lambda x: x[:3])]) for s in names}
    root, upper = plain_tree([trees[s][0] for s in names])
    want = [(i, tree, leaf, trees[s][0], root, tuple(proof + above)) for s, above in zip(names, upper, strict=True)
            for (_, _, leaf, i, tree), proof in zip(sorted(parts[s], key=lambda x: x[:3]), trees[s][1], strict=True)]
    assert Counter(got) == Counter(want)


def test_only_altered_rows_fail_their_proof(docs):
    seen = docs.withColumn("seen", manifest.row_digest(F.col("doc_id"), F.when(F.col("doc_id") == 5, "other").otherwise(F.col("text"))))
    checked = manifest.build_manifest(seen, ["doc_id", "text"], part="source", key="doc_id", keep=["seen"])
    failed = checked.where(manifest.fold_proof(F.col("seen"), F.col("proof")) != F.col("root")).collect()
    assert [r.doc_id for r in failed] == [5]


def test_manifest_of_few_rows(docs):
    one = manifest.build_manifest(docs.where("doc_id = 2001"), ["text"], part="source", key="doc_id").first()
    assert one.leaf == one.subroot == one.root == digest("0:") and one.proof == []
    assert manifest.build_manifest(docs.limit(0), ["text"], part="source", key="doc_id").isEmpty()


@pytest.mark.parametrize("least", [1, 3])
def test_common_lines_go_in_every_document(docs, least):
    blank = " \t\n\x0b\f\r"
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    rows = docs.collect()
    held = Counter(key for r in rows for key in {line.strip(blank).translate(lower) for line in (r.text or "").split("\n")})
    want = Counter()
    for r in rows:
        lines = (r.text or "").split("\n")
        left = [x for x in lines if len(x.strip(blank)) < least or held[x.strip(blank).translate(lower)] < 10]
        want[r.doc_id, r.kept, "\n".join(left), len(lines), len(lines) - len(left)] += 1
    got = common_lines.drop_common_lines(docs, min_chars=least, keep=["doc_id", "kept"]).collect()
    assert Counter(map(tuple, got)) == want and sum(r.n_dropped for r in got) > 600
    assert common_lines.drop_common_lines(docs.limit(0)).isEmpty()


def test_hard_negatives_agree_with_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 7)
    rng = np.random.default_rng(5)
    points = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(rng.normal(size=(400, 6)))]
    points += [(400 + i, i % 2, points[0][2]) for i in range(90)] + [(500 + i, i % 3, [0.0] * 6) for i in range(8)]
    odd = [(600, None, [1.0] * 6), (610, 1, None), (620, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (630, 1, [math.nan] * 6), (640, 1, [math.inf] * 6), (None, 1, [1.0] * 6)]
    rows = spark.createDataFrame([(*p, 0) for p in points + odd], "vec_id long, label int, embedding array<double>, score int")
    got = hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 10 == 0)
    whole = np.floor(256 * np.array([v for _, _, v in points])).astype(int)
    want = set()
    for i, (anchor, label, _) in enumerate(points):
        if anchor % 10 == 0:
            order = sorted(range(len(points)), key=lambda j, i=i: (-int(whole[i] @ whole[j]), points[j][0]))
            for p in [j for j in order if points[j][1] == label and j != i][:5]:
                best = int(whole[i] @ whole[p])
                fits = [j for j in order if points[j][1] != label and 50 * best <= 100 * int(whole[i] @ whole[j]) <= 95 * best]
                want |= {(anchor, points[p][0], rank, points[j][0], best, int(whole[i] @ whole[j])) for rank, j in enumerate(fits[:3], 1)}
    found = list(map(tuple, got.collect()))
    assert len(found) == len(want) > 200 and set(found) == want
    assert hard_negatives.mine_hard_negatives(rows.limit(0), F.lit(True)).isEmpty()


def test_inner_products_stay_exact_for_large_vectors():
    vectors = [[2 ** 30 + 1, 3], [2 ** 40, 1], [-2 ** 40, 5]]
    want = [[min(max(a * c + b * d, 1 - 2 ** 63), 2 ** 63 - 1) for c, d in vectors] for a, b in vectors]
    assert hard_negatives.inner_products(np.array(vectors, float), np.array(vectors, float)).tolist() == want


def test_hard_negatives_meet_in_separate_partitions(spark, monkeypatch):
    """Tiles of anchors and rows find each other when every partition is read on its own."""
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 2)
    points = [(i, i % 2, [1.0 - i / 1000]) for i in range(100)]
    rows = spark.createDataFrame(points, "vec_id long, label int, embedding array<double>")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()
    finally:
        spark.conf.set(setting, before)
    assert {(r.anchor_id, r.positive_id) for r in got} == {(i, j) for i in range(0, 100, 10) for j in [k for k in range(0, 12, 2) if k != i][:5]}
