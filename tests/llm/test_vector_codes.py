"""Vector codes against plain search through all entries."""

import hashlib

import numpy as np
import pytest

from cvelake.llm import vector_codes as V


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by measuring every distance."""
    x = np.floor(4096 * np.array(vectors, float)).astype(int).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def assign():
        distance = ((x[:, :, None] - books[None]) ** 2).sum(3)
        return distance.argmin(2), distance.min(2).sum(1)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for e in range(books.shape[1]):
                mine = x[codes[:, p] == e, p]
                if len(mine):
                    books[p, e] = mine.sum(0) // len(mine)
    codes, error = assign()
    return ["".join(f"{c:02x}" for c in row) for row in codes], error.tolist(), books


# Made-up vectors; the last ones repeat, tie or can't be used.
def made_up(n=400, size=16):
    random = np.random.default_rng(1)
    rows = [(i, v.tolist(), int(i % 3) if i % 7 else None) for i, v in enumerate(random.normal(0, 0.2, (n, size)))]
    rows += [(n + i, [0.125] * size, 1) for i in range(5)] + [(n + 5, [-0.0001] * size, None)]
    bad = [(n + 10, None, 1), (n + 11, [float("nan")] + [0.0] * (size - 1), 1), (n + 12, [None] + [0.0] * (size - 1), 2),
           (n + 13, [float("inf")] * size, 1), (n + 14, [], 1), (n + 15, [1.0, 2.0], 1)]
    return rows, bad


SCHEMA = "vec_id long, embedding array<float>, label int"


def as_floats(rows):
    return [np.array(r[1], np.float32) for r in rows]


def test_codes_equal_plain_search(spark, tmp_path):
    rows, bad = made_up()
    spark.createDataFrame(rows + bad, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r["vec_id"]: r for r in V.embedding_codes(spark, str(tmp_path)).collect()}
    codes, errors, books = plain_codes(as_floats(rows))
    assert {i: (r["code"], r["error"]) for i, r in got.items()} == {
        r[0]: (c, e) for r, c, e in zip(rows, codes, errors)}
    for label in (None, 0, 1, 2):
        total = sum(e for r, e in zip(rows, errors) if r[2] == label)
        assert {got[r[0]]["label_error"] for r in rows if r[2] == label} == {total}
    digest = hashlib.sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    assert {r["codebooks_sha256"] for r in got.values()} == {digest}


def test_grid_leaves_the_nearest_entry():
    random = np.random.default_rng(2)
    entries = random.integers(-2000, 2000, (16, 4))
    entries[5] = entries[3]  # equal entries: the lower number wins
    points = np.concatenate([random.integers(-4000, 4000, (5000, 4)), entries])
    cells = V.GridCells(entries)
    codes, least = cells.nearest(points)
    distance = ((points[:, None] - entries[None]) ** 2).sum(2)
    assert (codes == distance.argmin(1)).all() and (least == distance.min(1)).all()
    assert cells.candidates(points).mean() < 0.6  # the grid rules out many entries


def test_empty_few_and_clashing(spark):
    none, books = V.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0 and books.size == 0
    few = spark.createDataFrame([(1, [0.5] * 8, "x"), (1, [0.5] * 8, "x"), (2, [1.0] * 8, "y")],
                                "vec_id long, embedding array<double>, coded string")
    rows, books = V.compress_vectors(few)
    assert books.shape == (8, 3, 1)
    assert sorted((r["vec_id"], r["coded"], r["_coded"]["error"]) for r in rows.collect()) == [
        (1, "x", 0), (1, "x", 0), (2, "y", 0)]


def test_components_out_of_range_fail(spark):
    far = spark.createDataFrame([(1, [1e30] * 8, 1)], SCHEMA)
    with pytest.raises(Exception, match="within"):
        V.compress_vectors(far)
