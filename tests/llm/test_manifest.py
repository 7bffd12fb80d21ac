"""The hash tree against plain hashing of small made-up tables."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.manifest import dataset_manifest

SCHEMA = "doc_id long, source string, text string, digest string, tree string, position string"
FIELDS = ["doc_id", "source", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][k:k + 16]) for k in range(0, len(out[-1]), 16)])
    return out


def climb(tree: list[list[str]], at: int, node: str) -> tuple[str, str]:
    """All siblings on the way up, and the digest at the top."""
    siblings = ""
    for level in tree[:-1]:
        run, slot = level[at // 16 * 16:at // 16 * 16 + 16], at % 16
        siblings += "".join(run[:slot] + run[slot + 1:])
        node, at = digest(*run[:slot], node, *run[slot + 1:]), at // 16
    return siblings, node


def plain_manifest(rows: list[tuple], changed) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda source: (source is not None, (source or "").encode()))
    members = {source: sorted(groups[source], key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))) for source in order}
    trees = {source: levels([leaf(row) for row in members[source]]) for source in order}
    whole = levels([trees[source][-1][0] for source in order])
    out = []
    for place, source in enumerate(order):
        for at, row in enumerate(members[source]):
            inner, node = climb(trees[source], at, leaf(changed(row)))
            outer, node = climb(whole, place, node)
            root = whole[-1][0]
            out.append((row[0], leaf(row), trees[source][-1][0], root, digest(inner, outer), node, node == root))
    return sorted(out, key=str)


def made_up_rows(sizes: list[int]) -> list[tuple]:
    draw = random.Random(5)
    names = [None, "", "a", "é", "b", "=", *(f"s{k}" for k in range(30))]
    rows = [(k + 1000 * place, names[place], draw.choice(["Text", "text", "", None, "É\nx" * 9]))
            for place, size in enumerate(sizes) for k in range(size)]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [[1], [17], [1, 2, 16, 17, 33], [257, 256, 3], [700] + [1] * 20])
def test_manifest_equals_plain_hashing(spark, sizes):
    rows = made_up_rows(sizes)
    if len(sizes) == 5:
        rows += [rows[3], rows[3], (None, "a", "x"), (None, "a", None)]
    table = spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA).repartition(6)
    lower = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = dataset_manifest(table, FIELDS, "source", "doc_id", {"text": lower}).collect()

    def changed(row: tuple) -> tuple:
        return row if row[0] is None or row[0] % 3 or row[2] is None else (*row[:2], row[2].lower())

    assert sorted(map(tuple, found), key=str) == plain_manifest(rows, changed)


def test_unchanged_rows_are_verified_and_an_empty_table_has_none(spark):
    table = spark.createDataFrame([(*row, "x", "x", "x") for row in made_up_rows([40, 5])], SCHEMA)
    assert dataset_manifest(table, FIELDS, "source", "doc_id").where("verified").count() == 45
    assert dataset_manifest(table.where("doc_id < 0"), FIELDS, "source", "doc_id").count() == 0
