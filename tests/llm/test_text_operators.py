"""Text and vector operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import os
import random
import tempfile
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicktide.llm import jobs, language, merge_dropout, toxicity
from clicktide.llm.components import components
from clicktide.llm.decontaminate import find_overlaps
from clicktide.llm.line_dedup import dedup_lines
from clicktide.llm.merge_dropout import DropoutEncoder, decode_pieces, encode_pieces
from clicktide.llm.nearest import top_k
from clicktide.llm.passage_dedup import remove_passages, repeated_passages
from clicktide.llm.shingle_join import group_near_duplicates
from clicktide.llm.token_counts import count_tokens
from clicktide.llm.token_records import WordEncoder, read_record, read_records, record_starts, write_records

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, score double"
WORDS = "sun moon rain wind snow tree leaf root river stone cloud field bird fish".split()


def passage(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ODD = ["", " ", "a  b\t\n c     x", "say <|endoftext|> now", "\n\nx  \n", "▁a ▁", "é é 漢字 🙂 '", "it's  's", "\x1c a\x85b", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    base = passage(1, 120)
    texts = [base, base, base.replace("sun", "SUN"), base + " extra", passage(2, 200), None, *ODD]
    texts += [passage(i, 40) + "\nThe very same footer line\n" + passage(i + 50, 30) for i in range(10, 16)]
    rows = [(i, t, 0.5) for i, t in enumerate(texts)] + [(None, base, None), (1, base, 0.5), (2, "another text", 0.5)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_records_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/word_bpe_49k.json"
    path = tempfile.mkdtemp(prefix="records-") + "/r"
    write_records(docs, path, file, end_id=2, records_per_file=7)
    rows = record_starts(read_records(spark, path)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(file)
    made = {}
    for r in docs.where("doc_id is not null").collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        made.setdefault(r.doc_id, []).append(np.array(ids, "<u4").tobytes())
    start = 0
    for r in rows:
        assert r.start == start and r.ids in made[r.doc_id] and r.ids_crc32 == zlib.crc32(r.ids)
        start += r.n_tokens
    assert len(rows) == sum(map(len, made.values())) and [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    with open(rows[5].file.removeprefix("file:"), "rb") as f:
        assert read_record(f, rows[5].offset, rows[5].n_bytes)[0] == rows[5].doc_id


@pytest.mark.parametrize("text", [
    "Sun, MOON. rain! it's I'LL a.b ab.. ab.! 3.5 ... x", "<|endoftext|> <|ENDOFTEXT|>. sun<|endoftext|>rain",
    "É. naïve, ß? İ. Ȧ; e\u0301. \u212a.", "long" * 50 + ".", "", None])
def test_words_are_encoded_as_in_whole_texts(text):
    encoder = WordEncoder(f"{TOKENIZERS}/word_bpe_49k.json")
    assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(file)
    for r in count_tokens(docs, file).collect():
        text = r.text or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))


def test_pieces_vary_and_decode_to_the_text(docs):
    from sentencepiece import SentencePieceProcessor

    file = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=file)
    for r in encode_pieces(docs, file, dropout=0).collect():
        if "▁" not in (r.text or ""):  # the library would decode this sign as a blank
            assert r.piece_ids == library.encode(r.text or "")
    found = decode_pieces(encode_pieces(docs, file, 0.2, seed=1), file).collect()
    assert all(r.decoded == (r.text or "") for r in found)
    other = {(r.doc_id, r.text): r.piece_ids for r in encode_pieces(docs, file, 0.2, seed=2).collect()}
    assert any(other[r.doc_id, r.text] != r.piece_ids for r in found)


def pieces(dropout: float, *texts: str) -> list[list[int]]:
    return DropoutEncoder(f"{TOKENIZERS}/piece_bpe_32k.model", dropout, 0).encode(pa.array(texts)).to_pylist()


def test_each_occurrence_of_a_word_is_merged_anew():
    for word in ("sun", "international"):
        whole, = pieces(0.0, word)
        merges = len(" " + word) - len(whole)
        forms = Counter(tuple(ids[:len(whole)]) for ids in pieces(0.1, *(f"{word} {i}" for i in range(20_000))))
        assert len(forms) > 2
        assert 0.9 ** merges - 0.02 < forms[tuple(whole)] / 20_000 < 0.95  # other merges can make up for a skipped one
    text = " ".join(["international"] * 50)
    assert pieces(0.1, text, text)[1] == pieces(0.1, "before", text)[1]  # whatever else is encoded with it


def test_agendas_worked_off_together_equal_single_heaps(monkeypatch):
    draw = random.Random(4)
    texts = ["".join(draw.choices("aeinorst é漢\n", k=draw.randrange(200))) for _ in range(300)] + ODD
    together = {rate: pieces(rate, *texts) for rate in (0.0, 0.1, 0.5, 1.0)}
    monkeypatch.setattr(merge_dropout, "TOGETHER", 0)
    for rate, found in together.items():
        assert pieces(rate, *texts) == found


def test_lines_stay_in_the_smallest_document(docs, empty):
    found = {(r.doc_id, r.text): r for r in dedup_lines(docs).collect()}
    with_footer = [i for (i, t) in found if t and "footer" in t]
    assert with_footer == [16]
    assert sum(r.n_dropped for r in found.values() if (r.doc_id or 0) > 16) == 5
    assert dedup_lines(empty).count() == 0


def test_a_hot_line_is_dealt_to_several_join_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        text = F.concat_ws("\n", F.lit("the very same line"), F.format_string("own line number %d", F.col("id") % 15_000))
        found = dedup_lines(spark.range(0, 20_000, 1, 16).select(F.col("id").alias("doc_id"), text.alias("text")))
        assert sum(r.n_dropped for r in found.collect()) == 19_999 + 5_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_repeated_passages_are_cut_by_their_offsets(spark):
    shared = passage(7, 60) + "."
    rows = [(1, shared, 0.0), (2, "Só begins. " + shared + " It ends here.", 0.0), (3, passage(8, 80), 0.0), (4, None, 0.0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = repeated_passages(docs)
    assert [(r.doc_id, r.first_doc_id, rows[1][1][r.start:r.stop]) for r in found.collect()] == [(2, 1, shared[:-1])]
    kept = {r.doc_id: r.text for r in remove_passages(docs, found).collect()}
    assert kept == {1: shared, 2: "Só begins. . It ends here.", 3: rows[2][1], 4: None}


def sentences(words):
    """(first, stop) of the sentences of words, whose last words end in a full stop."""
    ends = [i + 1 for i, w in enumerate(words) if w.endswith(".") or i == len(words) - 1]
    return list(zip([0, *ends], ends))


def test_repeated_passages_equal_brute_force(spark):
    draw = random.Random(3)
    own = lambda n: [f"w{draw.randrange(10**6)}" + "." * (draw.random() < 0.15) for _ in range(n)]
    held = [own(60) for _ in range(12)]
    texts = []
    for _ in range(60):
        text = own(draw.randrange(30))
        for _ in range(draw.randrange(4)):
            part = draw.choice(held)
            a = draw.randrange(len(part) - 5)
            text += part[a:draw.randrange(a + 5, len(part) + 1)] + own(draw.randrange(30))
        texts.append(text)
    texts[40] += texts[40][:25]
    rows = [(i, " ".join(t), 0.0) for i, t in enumerate(texts)]
    found = {}
    for r in repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect():
        at, part = len(rows[r.doc_id][1][:r.start].split()), rows[r.doc_id][1][r.start:r.stop].split()
        assert len(part) == r.n_words >= 20 and r.first_doc_id <= r.doc_id
        found.setdefault(r.doc_id, set()).update(range(at, at + len(part)))
    # Every sentence against its earliest occurrence, grown on both sides while the words are equal.
    bare, earliest, expected = [[w.strip(".") for w in t] for t in texts], {}, {}
    for i, t in enumerate(texts):
        grown = set()
        for a, b in sentences(t):
            if b - a < 4:
                continue
            first = earliest.setdefault(tuple(bare[i][a:b]), (i, a))
            if first != (i, a):
                j, c = first
                d = c + b - a
                while a and c and bare[i][a - 1] == bare[j][c - 1]:
                    a, c = a - 1, c - 1
                while b < len(t) and d < len(texts[j]) and bare[i][b] == bare[j][d]:
                    b, d = b + 1, d + 1
                grown.update(range(a, b))
        runs = [x for x in sorted(grown) if x - 1 not in grown]
        for x in runs:
            y = x
            while y in grown:
                y += 1
            if y - x >= 20:
                expected.setdefault(i, set()).update(range(x, y))
    assert found == expected and len(found) > 15


def test_benchmark_passages(spark, docs, empty):
    source = passage(2, 200).split()
    items = spark.createDataFrame([(1, " ".join(source[50:70]).upper()), (2, "another TEXT"), (3, None), (None, "x"), (4, "absent words")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.text): r for r in find_overlaps(docs, items, index_bytes=60).collect()}
    assert found[4, passage(2, 200)].n_hit == 20 and found[4, passage(2, 200)].item_ids == [1]
    assert found[2, "another text"].n_hit == 2
    assert sum(r.n_hit > 0 for r in found.values()) == 2
    assert find_overlaps(empty, items).count() == 0


def test_benchmark_hits_equal_brute_force(spark):
    draw = random.Random(9)
    own = lambda n: draw.choices(WORDS[:4], k=n)
    items = [own(draw.choice([3, 12, 13, 14, 40])) for _ in range(30)] + [["same"] * 20, ["same"] * 5, []]
    texts = [own(draw.randrange(40)) + draw.choice(items) + own(draw.randrange(40)) for _ in range(60)] + [["same"] * 40, ["same"] * 4, []]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(t), 0.0) for i, t in enumerate(texts)], SCHEMA)
    for index_bytes in (1 << 20, 400):
        for r in find_overlaps(docs, table, index_bytes=index_bytes).collect():
            t, hit, found = texts[r.doc_id], set(), set()
            for i, item in enumerate(items):
                n = min(13, len(item))
                held = {tuple(item[j:j + n]) for j in range(len(item) - n + 1)} if n else set()
                for j in range(len(t) - n + 1):
                    if tuple(t[j:j + n]) in held:
                        hit.update(range(j, j + n))
                        found.add(i)
            assert (r.n_words, r.n_hit, r.item_ids) == (len(t), len(hit), sorted(found))
            assert {i for s in r.hit_spans for i in range(s.start, s.stop)} == hit


def test_one_repeated_word_against_an_item_of_the_same(spark):
    items = spark.createDataFrame([(1, "same " * 2000)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "same " * 200_000, 0.0)], SCHEMA)
    begin = time.monotonic()
    assert find_overlaps(docs, items).first().n_hit == 200_000 and time.monotonic() - begin < 20


def test_near_duplicates_equal_brute_force(spark, empty):
    draw = random.Random(5)
    texts = []
    for family in range(6):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([3, 12, 60, 150]))]
        for _ in range(8):
            copy = list(words)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"w{draw.randrange(5000)}"
            texts.append(" ".join(copy))
    rows = [(i, t, 0.0) for i, t in enumerate([*texts, None, "", "a b", "A b"])]
    sets = {i: {tuple(w[j:j + 3]) for j in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for i, t, _ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = group_near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 0.9).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 50), (60, 70)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(21), 0), 50: 50, 60: 60, 70: 60}


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-9, 9, (900, 8)).astype(float)
    vectors[300:600] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [1.0, float("nan")]), (2040, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k(table, table.where("vec_id % 100 = 0"), k=5).collect()}
    for q in range(0, 900, 100):
        score = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, score[i]) for i in order]


def test_vectors_that_are_not_finite_are_no_neighbours(spark):
    root = tempfile.mkdtemp(prefix="vectors-")
    odd = [[float("inf"), 1.0], [float("nan"), 1.0], [None, 1.0], [1.0, float("-inf")]]
    rows = [(i, [1.0, i / 64]) for i in range(30)] + [(i + 37, v) for i, v in enumerate(odd)]  # 40 also asks
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{root}/embeddings.parquet")
    found = jobs.nearest_vectors(spark, root).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(q, i) for q in (0, 20) for i in (range(1, 21) if q == 0 else [*range(29, 20, -1), *range(19, 8, -1)])]


def test_languages_and_toxicity_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    held = language.detect_language(docs.where(part == 0), language.fit(docs.where(part > 0)))
    assert held.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, labels.where(part > 0))).join(labels.where(part == 0), "doc_id")
    flagged = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg((F.col("toxicity") >= 0.5).cast("int")).alias("share")).collect()}
    assert flagged[1] > 0.6 and flagged[0] < 0.05


def test_phrases_equal_brute_force():
    draw = random.Random(3)
    for _ in range(50):
        sample, text = ("".join(draw.choices("abc ", k=n)) for n in (60, 40))
        phrases, at = 0, 0
        while at < len(text):
            n = 1
            while at + n < len(text) and text[at:at + n + 1] in sample:
                n += 1
            phrases, at = phrases + 1, at + n
        automaton = language.SuffixAutomaton(sample.encode())
        assert automaton.phrases(np.frombuffer(text.encode(), np.uint8), np.array([0]), np.array([len(text)])).tolist() == [phrases]


def test_language_samples_of_many_texts_and_copies(spark):
    many = spark.range(1_200_000).select(F.format_string("sun moon %d", "id").alias("text"), F.lit("en").alias("lang"))
    model = language.fit(many, sample_rows=1)
    assert len(model.automata[0].step) > 2
    names = [f"{a}{b}" for a in WORDS[:5] for b in WORDS[5:]]
    copies = spark.createDataFrame([(t, "en") for t in [*names, *["copied text"] * 5000]], "text string, lang string")
    automaton = language.fit(copies, sample_rows=100).automata[0]
    for name in names:
        data = np.frombuffer(name.encode(), np.uint8)
        assert automaton.phrases(data, np.array([0]), np.array([len(data)])).tolist() == [1]


def test_models_without_examples(spark, empty):
    texts = spark.createDataFrame([(1, "some text", 0.0), (2, None, 0.0), (3, "123", 0.0)], SCHEMA)
    model = toxicity.fit(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.toxicity < 0.5 for r in toxicity.score_toxicity(texts, model).collect())
    found = language.detect_language(texts, language.fit(empty.withColumn("lang", F.lit("en"))))
    assert {r.lang_pred for r in found.collect()} == {"und"}
