"""Target weights of a mix against a plain loop that reshares what full sources can't take. All sizes are made up."""

from __future__ import annotations

import random

import pytest

from navforge.llm.mixing import mix_sources

WEIGHTS = (5, 2, 1)


def reshared(sizes, share=1.5, most=2):
    """Target of each source, by name order."""
    left, open_sources, out = share * sum(sizes), dict(enumerate(sizes)), {}
    while open_sources:
        unit = left / sum(WEIGHTS[i % 3] for i in open_sources)
        full = [i for i, size in open_sources.items() if most * size <= unit * WEIGHTS[i % 3]]
        if not full:
            return [out.get(i, unit * WEIGHTS[i % 3]) for i in range(len(sizes))]
        for i in full:
            out[i] = float(most * open_sources.pop(i))
            left -= out[i]
    return [out[i] for i in range(len(sizes))]


def test_targets_with_ties(spark):
    rng = random.Random(5)
    cases = [[50, 20, 10], [10, 10, 10], [5, 5, 100, 50], [7]] + [[rng.choice([1, 2, 5, 10, 20, 50]) for _ in range(rng.randint(2, 6))] for _ in range(6)]
    for sizes in cases:
        docs = [(100 * i + j, "w" if j else " ".join("w" * (n - n // 2)), f"s{i}") for i, n in enumerate(sizes) for j in range(1 + n // 2)]
        mixed = mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
        targets = {r.source: r.target for r in mixed}
        assert [targets[f"s{i}"] for i in range(len(sizes))] == pytest.approx(reshared(sizes)), sizes
        for i in range(len(sizes)):
            assert abs(sum(r.taken for r in mixed if r.source == f"s{i}") - targets[f"s{i}"]) <= 1
            assert all(0 <= r.taken <= 2 * r.size for r in mixed)
