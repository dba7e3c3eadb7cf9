"""Connected components of small graphs."""

from __future__ import annotations

import os
import random

import pandas as pd

from caseload.llm import components
from caseload.llm.components import connected_components, join_within_task


def _smallest_reachable(links):
    least = {node: node for link in links for node in link}
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def _some_links():
    draw = random.Random(8)
    chain = list(range(-150, 150))
    draw.shuffle(chain)
    return [*zip(chain, chain[1:]), *[(draw.randrange(1000, 1400), draw.randrange(1000, 1400)) for _ in range(150)]]


def test_components_of_a_long_chain_take_few_rounds(spark, scratch):
    links = [(a, b) for a, b in _some_links() if a != b]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), f"{scratch}/rounds").collect()
    assert sorted((r.node, r.component) for r in found) == sorted(_smallest_reachable(links).items())
    assert len(os.listdir(f"{scratch}/rounds")) <= 3


def test_links_joined_in_several_lots_keep_their_components(monkeypatch):
    monkeypatch.setattr(components, "TASK_NODES", 40)
    links = pd.DataFrame(_some_links(), columns=["a", "b"]).query("a != b")
    joined = pd.concat(join_within_task(links.iloc[i : i + 25] for i in range(0, len(links), 25)))
    assert len(joined) > 40 and (joined.a > joined.b).all()
    expected = _smallest_reachable(links.values.tolist())
    found = _smallest_reachable(joined.values.tolist())
    assert found == expected
