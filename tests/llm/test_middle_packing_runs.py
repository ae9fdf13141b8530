"""Filling the middle, packing along a curve, and periodic runs, against plain versions and round trips.

All texts here are made up for the tests.
"""

import os
import random
from hashlib import sha256

import numpy as np
import pytest

from clicktide.llm import packing
from clicktide.llm.fill_middle import CharacterIndex, Sentinels, fill_middle, restored
from clicktide.llm.periodic_runs import RunFinder, collapse_runs

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = ["", " ", "\n", "\n\nx\n", "no line feed", "é漢🙂\n漢\n\n🙂é", "a <P> b\nc", "<<S\n>", "last <\nS>\n", "word " * 3000, "line\n" * 500]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(8)
    texts = ODD + ["".join(draw.choices("ab é漢🙂\n", k=draw.randrange(60))) for _ in range(200)]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(None, "one\ntwo", None), (3, None, None), (3, "one\ntwo", None), (3, "one\ntwo", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, fim_form string").repartition(3).cache()


def test_characters_and_bytes_convert_both_ways():
    text = "a漢é🙂b" * 3 + "plain"
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    at = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert index.points(at).tolist() == list(range(len(text) + 1)) and index.bytes(np.arange(len(text) + 1)).tolist() == at.tolist()


@pytest.mark.parametrize("unit", ["line", "character"])
def test_texts_are_cut_where_the_draws_say(docs, unit):
    found = fill_middle(docs, unit=unit, rate=90, seed=5).withColumn("back", restored()).collect()
    assert len(found) == docs.count() and {r.fim_form for r in found} == {"plain", "psm", "spm"}
    texts = sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect())
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.back) for r in found) == texts
    for r in found:
        text = r.text or ""
        units = text.splitlines(keepends=True) if unit == "line" else list(text)
        h = [int(sha256(f"5:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or h[2] % 100 >= 90 or any(mark in text for mark in Sentinels()):
            expected = "plain", text, None, None
        elif h[3] % 100 < 50:
            expected = "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
        else:
            expected = "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)
        assert (r.fim_form, r.fim_text, r.prefix_chars, r.middle_chars, r.n_units) == (*expected, len(units))


def test_sentinels_that_could_arise_by_chance_are_refused(docs):
    for bad in (Sentinels("aba"), Sentinels("", "b", "c"), Sentinels("x", "x", "y")):
        with pytest.raises(ValueError):
            fill_middle(docs, sentinels=bad)


def test_the_curve_visits_neighbouring_cells():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        key = packing.hilbert_key(cells, bits)
        assert sorted(key) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(1) == 1).all()


def test_packed_sequences_hold_every_token_once(spark, docs):
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/byte_bpe_50k.json"
    library = Tokenizer.from_file(file)
    special = spark.createDataFrame([(900, "say <|endoftext|> now", None)], docs.schema)
    rows = docs.unionByName(special).collect()
    expected = sorted((-1 if r.doc_id is None else r.doc_id, [*library.encode(r.text or "", add_special_tokens=False).ids, 0]) for r in rows)
    pieces = packing.pack_documents(docs.unionByName(special), file, end_id=0, length=64).cache()
    texts, place = {}, {}
    for r in pieces.collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.offset + r.length <= 64
        place.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id not in (None, 3):
            texts.setdefault(r.doc_id, []).append((r.start, ids))
    assert [(i, sum((ids for _, ids in sorted(parts)), [])) for i, parts in sorted(texts.items())] == [e for e in expected if e[0] not in (-1, 3)]
    total = sum(len(ids) for _, ids in expected)
    sizes = []
    for number, parts in sorted(place.items()):
        assert [a for a, _ in sorted(parts)] == np.cumsum([0] + [n for _, n in sorted(parts)])[:-1].tolist()
        sizes.append(sum(n for _, n in parts))
    assert sizes[:total // 64] == [64] * (total // 64) and sum(sizes) == total and all(n & n - 1 == 0 for n in sizes)
    whole = packing.sequences(pieces).collect()
    assert {(r.sequence_id, r.n_tokens, len(r.ids) // 4) for r in whole} == {(i, n, n) for i, n in enumerate(sizes)}


def test_similar_documents_are_packed_together(spark):
    draw = random.Random(2)
    kinds = [[f"{name}{i}" for i in range(30)] for name in ("sun", "tax", "ship", "bread")]
    rows = [(i, " ".join(draw.choices(kinds[i % 4], k=120))) for i in range(400)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), f"{TOKENIZERS}/byte_bpe_50k.json", 0)
    order = [r.doc_id % 4 for r in pieces.where("start = 0").orderBy("sequence_id", "offset").collect()]
    assert np.mean(np.diff(order) == 0) > 0.9


def plain_runs(words, min_words, repeats):
    found, known = [], set()
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(min_words, repeats * q) and (i, j + q) not in known:
                known.add((i, j + q))
                found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping(draw, n):
    words = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(n)]
    for _ in range(draw.randrange(3) if n > 3 else 0):
        a = draw.randrange(n)
        p = 1 + draw.randrange((n - a) // draw.randrange(2, 9) + 1)
        for i in range(a, draw.randrange(a, n + 1)):
            words[i] = words[a + (i - a) % p]
    return words


def test_runs_equal_brute_force():
    draw, total = random.Random(1), 0
    for _ in range(800):
        words = looping(draw, draw.randrange(260))
        rule = draw.choice([(24, 3), (10, 4), (3, 3), (40, 3)])
        found = plain_runs(words, *rule)
        assert RunFinder(np.array(words, np.int64), *rule).find() == found
        total += len(found)
    assert total > 500


def test_texts_keep_one_period_of_each_run(spark):
    draw = random.Random(6)
    texts = [None, "", " \n", "é漢 " * 30, "one  two\n" * 9 + "end", "same " * 200_000]
    texts += [" ".join(f"w{w}" for w in looping(draw, 150)) for _ in range(100)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    for r in collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(2)).collect():
        words = (texts[r.doc_id] or "").split()
        runs = plain_runs(words, 24, 3) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for start, n, q in runs for i in range(start + q, start + n)}
        assert [tuple(x) for x in r.periodic_runs] == runs and r.n_words == len(words)
        assert r.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    file = f"{TOKENIZERS}/byte_bpe_50k.json"
    assert [t.count() for t in (fill_middle(none), collapse_runs(none), packing.pack_documents(none, file, 0))] == [0, 0, 0]
