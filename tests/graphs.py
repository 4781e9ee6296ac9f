"""Small test graphs and a dense NumPy reference implementation to check results against."""

import random
from datetime import datetime, timezone

import numpy as np

from linkloom.plans.frames import summary_table

# Zachary's karate club (1977), with each edge directed from the higher to the lower member ID.
KARATE_TEXT = """
    2:1 3:1,2 4:1,2,3 5:1 6:1 7:1,5,6 8:1,2,3,4 9:1,3 10:3 11:1,5,6 12:1 13:1,4 14:1,2,3,4 17:6,7
    18:1,2 20:1,2 22:1,2 26:24,25 28:3,24,25 29:3 30:24,27 31:2,9 32:1,25,26,29
    33:3,9,15,16,19,21,23,24,30,31,32 34:9,10,14,15,16,19,20,21,23,24,27,28,29,30,31,32,33"""
KARATE = [
    (int(src), int(dst))
    for src, targets in (entry.split(":") for entry in KARATE_TEXT.split())
    for dst in targets.split(",")
]
STAR = [(1, 2), (1, 3), (1, 4), (1, 5)]
CYCLE = [(1, 2), (2, 3), (3, 1)]

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def make_edge_case_graph(size=30, seed=1):
    """Generate edges with hot keys, duplicates, self-loops, a disconnected component, extreme IDs and nulls."""
    rng = random.Random(seed)
    pairs = [(rng.randrange(size), rng.randrange(size)) for _ in range(3 * size)]
    pairs += (
        [(n, 0) for n in range(size)]
        + [(1, n) for n in range(0, size + 4)]
        + [(2, 3)] * 4
    )
    pairs += [(5, 5), (LOWEST, 4), (4, HIGHEST), (2**32, 0), (900, 901), (901, 900)]
    return pairs + [(None, 7), (777, None), (None, None)]


def create_df(spark, rows, schema):
    return summary_table(spark, rows, schema)


def create_edges_df(spark, pairs):
    return create_df(spark, pairs, "src bigint, dst bigint")


def write_crawl_edges(spark, folder, edges):
    """Write ``src, dst`` rows, each with an optional ``seen_at``, as the edge table of a crawl folder."""
    create_df(spark, edges, "src bigint, dst bigint, seen_at timestamp").write.parquet(
        f"{folder}/graph_edges.parquet"
    )
    return str(folder)


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def drop_null_edges(pairs):
    return [(src, dst) for src, dst in pairs if src is not None and dst is not None]


def unit(vector):
    return vector / np.linalg.norm(vector)


class DenseGraph:
    """A graph's adjacency matrix, with the vertices in ascending ID order."""

    def __init__(self, pairs, isolated=()):
        pairs = drop_null_edges(pairs)
        self.ids = sorted({vertex for pair in pairs for vertex in pair} | set(isolated))
        self.index = {vertex: n for n, vertex in enumerate(self.ids)}
        self.matrix = np.zeros((len(self.ids), len(self.ids)))
        for src, dst in pairs:
            self.matrix[self.index[src], self.index[dst]] += 1
        self.out_degree, self.in_degree = self.matrix.sum(axis=1), self.matrix.sum(
            axis=0
        )

    def sigma(self, threshold=0):
        degree_mask = self.in_degree + self.out_degree >= threshold
        return np.linalg.norm(self.matrix * np.outer(degree_mask, degree_mask), 2)

    def columns(self, df, *names):
        """Return the named columns as arrays in vertex order. ``df`` must have exactly one row per vertex."""
        rows = sorted(df.collect(), key=lambda row: row.id)
        assert [row.id for row in rows] == self.ids
        return [np.array([row[name] for row in rows], dtype=float) for name in names]

    def assert_columns(self, df, **expected):
        for name, actual in zip(expected, self.columns(df, *expected)):
            np.testing.assert_allclose(actual, expected[name], rtol=1e-9, err_msg=name)
