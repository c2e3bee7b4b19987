"""Vector codes against a plain version of the same rounds."""

import hashlib
import math
import random

import numpy as np
import pytest

from clickflow.llm import vector_codes
from tests.llm.plain_tables import write_tables

RNG = random.Random(8)
SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up(size=12):
    return [float(np.float32(RNG.gauss(0, 0.3))) for _ in range(size)]


# Made up for these tests: unusable vectors, copies and missing labels.
ROWS = [(i * 3, made_up(), RNG.choice([0, 1, 2, None])) for i in range(700, 0, -1)]
ROWS += [(1, None, 1), (2, [None] + made_up(11), 1), (4, [math.nan] + made_up(11), 1), (5, made_up(11) + [-math.inf], 1),
         (7, ROWS[0][1], 0), (8, ROWS[0][1], 0)]


def plain_result(rows):
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    cut = [[tuple(v[p * width:(p + 1) * width]) for p in range(4)] for _, v, _ in kept]
    books = [[parts[p] for parts in cut[:256]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(4):
        for p in range(4):
            members = {}
            for parts in cut:
                members.setdefault(nearest(parts[p], books[p])[1], []).append(parts[p])
            for i, own in members.items():
                books[p][i] = tuple(sum(c) // len(own) for c in zip(*own))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded = []
    for (vec_id, _, label), parts in zip(kept, cut):
        found = [nearest(parts[p], books[p]) for p in range(4)]
        coded.append((vec_id, "".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found), label))
    totals = {}
    for _, _, error, label in coded:
        totals[label] = totals.get(label, 0) + error
    return [(vec_id, code, error, totals[label], digest) for vec_id, code, error, label in coded]


@pytest.mark.parametrize("peak", [3, 1000, 1 << 45])
@pytest.mark.parametrize("width", [1, 3, 8])
def test_nearest_entries_are_exact(peak, width):
    kind = object if peak > 1 << 24 else np.int64
    rows, book = (np.array([[RNG.randint(-peak, peak) for _ in range(width)] for _ in range(n)], dtype=kind) for n in (300, 40))
    found, distances = vector_codes.nearest_entries(rows, book)
    wanted = [min((sum((int(a) - int(b)) ** 2 for a, b in zip(r, e)), i) for i, e in enumerate(book)) for r in rows]
    assert list(zip(distances.tolist(), found.tolist())) == wanted


def test_coefficients_change_sign_ever_more_often():
    rows = vector_codes.walsh_hadamard(np.eye(16, dtype=np.int64)).T
    assert [int((np.diff(r) != 0).sum()) for r in rows] == list(range(16))
    assert (rows @ rows.T == 16 * np.eye(16)).all()


def test_job_equals_plain_version(spark, tmp_path):
    found = vector_codes.vector_code_report(spark, write_tables(spark, tmp_path, embeddings=(ROWS, SCHEMA)))
    assert found.columns[:5] == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(tuple(r)[:5] for r in found.collect()) == plain_result(ROWS)


def test_few_odd_and_no_vectors(spark, tmp_path):
    few = [(2, [1.0, 2.0, 3.0, 4.0, 5.0], None), (2, [1.0, 2.0, 3.0, 4.0, 5.0], None), (None, [0.0] * 5, 4), (3, [1.0], 4), (4, [], 4)]
    rows = vector_codes.vector_code_report(spark, write_tables(spark, tmp_path / "few", embeddings=(few, SCHEMA))).collect()
    assert len(rows) == 3 and all(r.error == 0 for r in rows)
    assert vector_codes.vector_code_report(spark, write_tables(spark, tmp_path / "none", embeddings=([], SCHEMA))).count() == 0
