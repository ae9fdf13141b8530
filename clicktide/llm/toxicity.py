"""Toxicity of texts from two Kneser-Ney models, one of toxic and one of ordinary text.

The models predict the next byte of a word from the bytes before it, so they
know insults by their spelling, inflected and compounded ones too. Contexts
that a class has seldom or never seen back off to shorter ones, and at last to
sequences of three bytes and of two, counted in all texts of the corpus, which
both classes share. A word's evidence is its log-likelihood under the toxic model
minus that under the ordinary one; a text is judged by its evidence per word, as
far as it is clear.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.llm.columns import share_package, slices, with_text_columns
from clicktide.llm.words import ALPHANUMERIC, Words, split_words

#: Longest byte sequence that is counted; it fits, with its length, in 64 bits.
ORDER = 7
DISCOUNT = 0.75
#: Log-likelihood ratio from which a word speaks against a text.
CLEAR = 3.0
#: Words without evidence that every text is given, so that one odd word does not condemn a short text.
DAMPING = 20
#: Weight of ordinary texts in the verdict, against 1 for toxic ones.
CAUTION = 3.5
#: Most labelled documents of each class that the class models are fitted on.
FIT_ROWS = 3000
_BEGIN, _END = 1, 2


class Spelling(NamedTuple):
    """Words spelled out with begin and end marks."""

    letters: np.ndarray   # uint64, all words one after the other
    place: np.ndarray     # position of each letter in its word
    word: np.ndarray      # number of each letter's word

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Letters that end a sequence of k inside a word, and the keys of those sequences."""
        at = np.flatnonzero(self.place >= k - 1)
        key = np.full(len(at), k << 56, np.uint64)
        for j in range(k):
            key |= self.letters[at - j] << np.uint64(8 * j)
        return at, key


def _context(key: np.ndarray) -> np.ndarray:
    """The key of a sequence without its last byte."""
    return key - (np.uint64(1) << np.uint64(56)) & np.uint64(0xFF << 56) | (key & np.uint64((1 << 56) - 1)) >> np.uint64(8)


def _tail(key: np.ndarray) -> np.ndarray:
    """The key of a sequence without its first byte."""
    size = (key >> np.uint64(56)) - np.uint64(1)
    return size << np.uint64(56) | key & ((np.uint64(1) << size * np.uint64(8)) - np.uint64(1))


def spell(words: Words, some: np.ndarray) -> Spelling:
    size = (words.stop - words.start)[some] + 2
    begin = np.cumsum(size) - size
    word = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(word)) - begin[word]
    source = np.clip(words.start[some][word] + place - 1, 0, max(len(words.data) - 1, 0))
    letters = words.data[source].astype(np.uint64)
    letters[place == 0] = _BEGIN
    letters[place == size[word] - 1] = _END
    return Spelling(letters, place, word)


def _find(table: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, key), len(table) - 1)
    return at, table[at] == key


class ToxicityModel:
    """Class-conditional models over shared pair counts, and the weights of the verdict."""

    def __init__(self, key: np.ndarray, counts: np.ndarray, triples: np.ndarray, times: np.ndarray, pairs: np.ndarray):
        """counts: occurrences of each sequence of 3 to ORDER bytes in (ordinary,
        toxic) text; times: those of triples of bytes in the corpus; pairs: 256 x
        256 counts of neighbouring bytes there."""
        order = np.argsort(triples)
        self.triples, times = triples[order], times[order].astype(float)
        self.before, owner = np.unique(_context(self.triples), return_inverse=True)
        total = np.bincount(owner, times, len(self.before))
        self.rest = np.bincount(owner, minlength=len(self.before)) * DISCOUNT / total
        self.often = np.maximum(times - DISCOUNT, 0) / total[owner]
        order = np.argsort(key)
        key, counts = key[order], counts[order].astype(float)
        size = key >> np.uint64(56)
        # Below the highest order, what counts is how many different bytes come before.
        for k in range(ORDER, 3, -1):
            longer = size == k
            at, _ = _find(key, _tail(key[longer]))
            more = np.stack([np.bincount(at, counts[longer, c] > 0, len(key)) for c in (0, 1)], 1)
            first = key >> (np.uint64(8) * (size - np.uint64(1))) & np.uint64(255)
            inner = (size == k - 1) & (first != _BEGIN)
            counts[inner] = more[inner]
        self.key, self.discounted = key, np.maximum(counts - DISCOUNT, 0)
        self.context, owner = np.unique(_context(key), return_inverse=True)
        total = np.stack([np.bincount(owner, counts[:, c], len(self.context)) for c in (0, 1)], 1)
        rest = np.stack([np.bincount(owner, np.minimum(counts[:, c], DISCOUNT), len(self.context)) for c in (0, 1)], 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            self.weight = np.where(total > 0, 1 / total, 0)
            self.backoff = np.where(total > 0, rest / total, 1)
        self.shared = (pairs + 0.01) / (pairs + 0.01).sum(1, keepdims=True)
        self.scale = np.array([0.0, 1.0])  # intercept, clear evidence per word
        self.forget()

    def forget(self) -> None:
        """Start without remembered words: their hashes and likelihood ratios."""
        self.words, self.ratio = np.zeros(0, np.uint64), np.zeros(0)

    def evidence(self, words: Spelling) -> np.ndarray:
        """Log-likelihood under the toxic model minus that under the ordinary one, of every word."""
        letters = words.letters.astype(np.int64)
        p = self.shared[letters[np.arange(len(letters)) - 1], letters]
        at, key = words.grams(3)
        if len(self.triples) and len(at):
            context, seen = _find(self.before, _context(key))
            at, key, context = at[seen], key[seen], context[seen]
            triple, known = _find(self.triples, key)
            p[at] = p[at] * self.rest[context] + self.often[triple] * known
        p = np.repeat(p[:, None], 2, 1)
        for k in range(3, ORDER + 1):
            at, key = words.grams(k)
            if not len(self.key) or not len(at):
                break
            context, seen = _find(self.context, _context(key))
            at, key, context = at[seen], key[seen], context[seen]
            gram, known = _find(self.key, key)
            p[at] = p[at] * self.backoff[context] + self.discounted[gram] * known[:, None] * self.weight[context]
        ratio = np.log(p[:, 1]) - np.log(p[:, 0])
        ratio[words.place == 0] = 0
        return np.bincount(words.word, ratio)

    def remembered(self, words: Words) -> np.ndarray:
        """Evidence of every word of the texts, computed once for each different one."""
        value, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
        new = ~_find(self.words, value)[1] if len(self.words) else np.ones(len(value), bool)
        if new.any():
            if len(self.words) > 1_000_000:
                self.forget()
                new[:] = True
            ratio = self.evidence(spell(words, first[new]))
            place = np.searchsorted(self.words, value[new])
            self.words = np.insert(self.words, place, value[new])
            self.ratio = np.insert(self.ratio, place, ratio)
        return self.ratio[np.searchsorted(self.words, value)[inverse]]

    def features(self, words: Words) -> np.ndarray:
        """Each text's mean evidence per word, as far as a word's exceeds CLEAR.

        Ordinary words differ a little between the classes; cutting that off
        keeps a few insults visible in a long text. The mean enters by its root.
        """
        n = len(words.offsets) - 1
        if not len(words.hash):
            return np.zeros(n)
        excess = np.bincount(words.row, np.maximum(self.remembered(words) - CLEAR, 0), n)
        return np.sqrt(excess / (words.counts() + DAMPING))

    def score(self, features: np.ndarray) -> np.ndarray:
        z = self.scale[0] + features * self.scale[1]
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))

    def calibrate(self, features: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the verdict's weights by logistic regression; ordinary texts weigh CAUTION times toxic ones."""
        if not len(toxic) or toxic.all() or not toxic.any():  # one class alone: its verdict for all
            self.scale = np.array([10.0 if len(toxic) and toxic.all() else -10.0, 0])
            return
        mean, spread = features.mean(), features.std() + 1e-9
        x = np.column_stack([np.ones(len(features)), (features - mean) / spread])
        share = np.where(toxic, 1 / toxic.sum(), CAUTION / (~toxic).sum()) / (1 + CAUTION)
        w = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
            slope = x.T @ (share * (p - toxic)) + 1e-4 * w
            w -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), slope)
        self.scale = np.array([w[0] - w[1] * mean / spread, w[1] / spread])


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
        fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit the models on documents that labels marks as toxic (1) or ordinary (0).

    Of each class, the fit_rows labelled documents of smallest hash are drawn, or
    all if there are fewer; two thirds give the class counts, the rest the
    verdict's weights. Sequences of two and three bytes are counted in all texts
    of docs. NULL labels are skipped, and of several
    labels of one document the highest holds.
    """
    known = (labels.where(F.col(toxic).isin(0, 1) & F.col(doc_id).isNotNull())
             .groupBy(F.col(doc_id).alias("id")).agg(F.max(toxic).cast("int").alias("toxic")))
    # Hashes are spread evenly, so about twice as many documents as are drawn lie below these bounds.
    draw, near = F.xxhash64("id"), F.lit(False)
    for row in known.groupBy("toxic").count().collect():
        highest = min((2 * fit_rows + 100) * 2**64 // row["count"] - 2**63, 2**63 - 1)
        near |= (F.col("toxic") == row["toxic"]) & (draw <= highest)
    known = known.where(near).withColumn("rank", F.row_number().over(Window.partitionBy("toxic").orderBy(draw, "id")))
    sample = F.broadcast(known.where(F.col("rank") <= fit_rows).select("id", "toxic", (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3)) == 0).alias("check")))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(sample, "id", "left")
    share_package(docs)
    key, all_, ordinary, bad = (
        rows.select("text", F.when(~F.col("check"), F.col("toxic")).alias("toxic")).mapInArrow(_count, "key long, n long, ordinary long, toxic long")
        .groupBy("key").agg(F.sum("n"), F.sum("ordinary"), F.sum("toxic")).toArrow().to_pydict().values())
    key, counts = np.array(key, np.int64).astype(np.uint64), np.array([ordinary, bad], np.int64).T.reshape(-1, 2)
    times, pair, pairs = np.array(all_, np.int64), key < 1 << 16, np.zeros(1 << 16)
    pairs[key[pair].astype(np.int64)] = times[pair]
    labelled, triple = counts.sum(1) > 0, ~pair & (times > 0)
    model = ToxicityModel(key[labelled], counts[labelled], key[triple], times[triple], pairs.reshape(256, 256))

    shared = docs.sparkSession.sparkContext.broadcast(model)
    held = with_text_columns(rows.where("check").select("toxic", "text"), "text", _FEATURES, lambda: _featurer(shared.value))
    seen = held.select("toxic", "excess").toArrow().to_pydict()
    model.calibrate(np.array(seen["excess"], float), np.array(seen["toxic"]) == 1)
    model.forget()
    return model


_FEATURES = [T.StructField("excess", T.DoubleType())]


def _featurer(model: ToxicityModel):
    return lambda texts: [pa.array(model.features(split_words(texts, ALPHANUMERIC)))]


def _count(batches):
    """Two and three bytes in a row in all texts and up to ORDER in labelled ones, summed per slice."""
    pairs = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for part in slices(batch, 0):
            words = split_words(part.column(0), ALPHANUMERIC)
            data = words.data.astype(np.int64)
            joined = np.ones(len(data), bool)
            joined[words.start] = False
            inside = np.zeros(len(data) + 1, np.int64)
            inside[words.start] += 1
            inside[words.stop] -= 1
            joined &= np.cumsum(inside[:-1]) > 0
            at = np.flatnonzero(joined)
            pairs += np.bincount(data[at - 1] * 256 + data[at], minlength=1 << 16)
            pairs += np.bincount(_BEGIN * 256 + data[words.start], minlength=1 << 16)
            pairs += np.bincount(data[words.stop - 1] * 256 + _END, minlength=1 << 16)
            _, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
            spelled, times = spell(words, first), np.bincount(inverse, minlength=len(first))
            at, key = spelled.grams(3)
            key, inverse = np.unique(key, return_inverse=True)
            none = np.zeros(len(key), np.int64)
            yield _table(key.astype(np.int64), np.bincount(inverse, times[spelled.word[at]], len(key)).astype(np.int64), none, none)
            label = part.column(1).fill_null(-1).to_numpy(zero_copy_only=False)[words.row]
            some = np.flatnonzero(label >= 0)
            if len(some):
                _, first, inverse = np.unique(words.hash[some], return_index=True, return_inverse=True)
                times = np.stack([np.bincount(inverse, label[some] == c, len(first)) for c in (0, 1)])
                spelled = spell(words, some[first])
                for k in range(3, ORDER + 1):
                    at, key = spelled.grams(k)
                    key, inverse = np.unique(key, return_inverse=True)
                    counts = [np.bincount(inverse, times[c][spelled.word[at]], len(key)).astype(np.int64) for c in (0, 1)]
                    yield _table(key.astype(np.int64), np.zeros(len(key), np.int64), *counts)
    key = np.flatnonzero(pairs)
    yield _table(key, pairs[key], np.zeros(len(key), np.int64), np.zeros(len(key), np.int64))


def _table(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "n", "ordinary", "toxic"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """docs with toxicity, from 0 to 1, of whole texts; 0.5 and more speaks for toxic.

    NULL, empty and wordless texts carry no evidence. A column of docs named
    toxicity is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = shared.value
        return lambda texts: [pa.array(known.score(known.features(split_words(texts, ALPHANUMERIC))))]

    return with_text_columns(docs, text, [T.StructField("toxicity", T.DoubleType())], start)
