"""Splitting large neighbourhoods must not lose links. All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from clicktide.llm import shingle_join
from clicktide.llm.shingle_join import Partition, group_near_duplicates, rarest


def sets_at_the_edge(num: int, den: int, quoted: int) -> list[set[int]]:
    """Pairs (2 i, 2 i + 1) that are just similar enough; half of them quote from a common passage."""
    draw = random.Random(num)
    passage, found = [draw.getrandbits(64) for _ in range(quoted)], []
    for i in range(600):
        size = draw.choice([4, 5, 9, 17, 40, 130, 400])
        own = {draw.getrandbits(64) for _ in range(size)} | set(passage[:draw.randrange(quoted)] if i % 2 else [])
        other = set(own)
        while True:
            changed = set(other)
            if draw.random() < 0.5:
                changed.add(draw.getrandbits(64))
            else:
                changed.discard(draw.choice(sorted(changed)))
            if den * len(own & changed) < num * len(own | changed):
                break
            other = changed
        found += [own, other]
    return found


def test_linked_sets_share_one_of_their_rarest_signatures():
    for num, den in ((4, 5), (9, 10)):
        sets = sets_at_the_edge(num, den, 60)
        sizes = np.array([len(s) for s in sets])
        value = np.concatenate([np.array(sorted(s), np.uint64) for s in sets])
        for surplus in (0, 0.5, 2):
            node, signature, rule = Partition(num, den, surplus).signatures(np.repeat(np.arange(len(sets)), sizes), value, sizes)
            _, which, counts = np.unique(signature, return_inverse=True, return_counts=True)
            shared = counts[which] > 1
            node, signature, rule, count = node[shared], signature[shared], rule[shared], counts[which][shared]
            kept = rarest(signature, node, rule, count)
            held = [set() for _ in sets]
            for n, s in zip(node[kept].tolist(), signature[kept].tolist()):
                held[n].add(s)
            for i in range(0, len(sets), 2):
                # Smaller sets are linked only if they are equal, which makes them one text's set.
                if sets[i] != sets[i + 1]:
                    assert held[i] & held[i + 1], (num, den, surplus, i, sizes[i:i + 2])


def test_a_widely_quoted_passage_does_not_hold_neighbourhoods_together(spark, monkeypatch):
    draw = random.Random(3)
    text = lambda n: [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]
    quoted, texts = text(80), []
    for _ in range(40):
        words = text(50) + quoted + text(50)
        texts += [words, words[:-3] + text(3)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    sizes = []
    split = shingle_join._split_large

    def watched(docs, near, *rest):
        after = split(docs, near, *rest)
        sizes.extend(t.groupBy("component").count().agg(F.max("count")).first()[0] for t in (near, after))
        return after

    monkeypatch.setattr(shingle_join, "_split_large", watched)
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 2000)
    found = {r.doc_id: r.component_id for r in group_near_duplicates(docs).collect()}
    assert found == {i: i - i % 2 for i in range(80)}
    assert sizes[0] > 40 and sizes[1] == 2
