"""Language of texts by cross-parsing them against labelled text.

Each language's sample becomes a suffix automaton. A text's letters, with one
blank between words, are cut into the longest phrases that occur in the sample,
as a measure of its cross entropy with that language: the language that needs the
fewest phrases per letter wins. Phrases run across words. All texts of a slice
are parsed side by side in stretches of STRETCH letters, so a phrase ends at the
edge of a stretch, in every language alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.llm.columns import as_bytes, with_text_columns
from clicktide.llm.words import ALPHANUMERIC, FOLD

#: Different labelled texts in each automaton.
SAMPLE_ROWS = 25
STRETCH = 512
_LETTERS = ALPHANUMERIC.copy()
_LETTERS[48:58] = False


def spaced_letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts' letters with A-Z lower-cased, and one blank for all that stands between words; their new offsets."""
    data = FOLD[data]
    letter = _LETTERS[data]
    kept = letter.copy()
    kept[1:] |= letter[:-1]     # the first byte after a word becomes its blank
    edges = np.append(0, np.cumsum(kept))[offsets]
    return np.where(letter, data, 32).astype(np.uint8)[kept], edges


class SuffixAutomaton:
    """All substrings of a text; step[state, letter] is 0 where no substring goes on."""

    def __init__(self, text: bytes):
        used = np.unique(np.frombuffer(text, np.uint8))
        self.code = np.zeros(256, np.int64)     # 0: a letter the text lacks
        self.code[used] = np.arange(1, len(used) + 1)
        steps, link, length, last = [{}, {}], [0, 0], [0, 0], 1   # state 1 is the root
        for letter in self.code[np.frombuffer(text, np.uint8)].tolist():
            new = len(steps)
            steps.append({})
            length.append(length[last] + 1)
            link.append(1)
            state = last
            while state and letter not in steps[state]:
                steps[state][letter] = new
                state = link[state]
            if state:
                old = steps[state][letter]
                if length[old] != length[state] + 1:
                    copy = len(steps)
                    steps.append(dict(steps[old]))
                    length.append(length[state] + 1)
                    link.append(link[old])
                    link[old] = copy
                    while state and steps[state].get(letter) == old:
                        steps[state][letter] = copy
                        state = link[state]
                    old = copy
                link[new] = old
            last = new
        self.step = np.zeros((len(steps), len(used) + 1), np.uint16 if len(steps) < 1 << 16 else np.uint32)
        for state, row in enumerate(steps):
            if row:
                self.step[state, list(row)] = list(row.values())

    def phrases(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Longest-match phrases that each stretch data[start:stop] is cut into.

        A letter that the sample lacks is a phrase of its own.
        """
        order = np.argsort(start - stop, kind="stable")
        start, size = start[order], (stop - start)[order]
        count, state = np.zeros(len(start), np.int64), np.ones(len(start), np.int64)
        code = self.code[data]
        for i in range(int(size[0]) if len(size) else 0):
            live = int(np.searchsorted(-size, -i))  # stretches longer than i
            letter = code[start[:live] + i]
            new = self.step[state[:live], letter].astype(np.int64)
            ended = np.flatnonzero(new == 0)
            if len(ended):
                count[ended] += state[ended] != 1
                new[ended] = self.step[1, letter[ended]]
                unknown = ended[new[ended] == 0]
                count[unknown] += 1
                new[unknown] = 1
            state[:live] = new
        count += state != 1
        out = np.empty_like(count)
        out[order] = count
        return out


class LanguageModel:
    """One automaton for each language."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        self.automata = [SuffixAutomaton(samples[name]) for name in self.languages]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the winning language, and its lead as a score, for each text."""
        data, offsets = spaced_letters(*as_bytes(texts))
        sizes = np.diff(offsets)
        pieces = -(-sizes // STRETCH)
        row = np.repeat(np.arange(len(texts)), pieces)
        start = offsets[:-1][row] + (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
        stop = np.minimum(start + STRETCH, offsets[1:][row])
        total = np.array([np.bincount(row, a.phrases(data, start, stop), len(texts)) for a in self.automata])
        best = np.argmin(total, 0)
        ranked = np.sort(total, 0)
        if len(ranked) < 2:
            return best, np.ones(len(texts))
        return best, ranked[1] / np.maximum(ranked[0] + ranked[1], 1)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn the non-NULL languages of labelled texts.

    Each language's sample_rows different texts of smallest hash are drawn and
    learned from as a whole: this bounds the model, whatever the input's size.
    Copies of a text count once.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("draw"))
    drawn = rows.select("lang", "draw").distinct().withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
    some = F.broadcast(drawn.where(F.col("rank") <= sample_rows).select("lang", "draw"))
    texts = rows.join(some, ["lang", "draw"]).groupBy("lang", "draw").agg(F.first("text").alias("text"))
    samples: dict[str, bytes] = {}
    for row in sorted(texts.collect(), key=lambda r: r["draw"]):
        letters, _ = spaced_letters(np.frombuffer(row["text"].encode(), np.uint8), np.array([0, len(row["text"].encode())]))
        samples[row["lang"]] = samples.get(row["lang"], b" ") + letters.tobytes()
    return LanguageModel(samples)


def detect_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """docs with lang_pred and lang_score (0 to 1) of whole texts.

    The score is the runner-up's share of the phrases that the two best
    languages need, so 0.5 is a draw. Texts that are NULL or hold no letter, and
    all texts of a model without languages, get "und" with score 0. Columns of
    docs with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = shared.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            if not known.languages:
                return [pa.nulls(len(texts), pa.string()), pa.nulls(len(texts), pa.float64())]
            best, score = known.predict(texts)
            return [pa.array(np.array(known.languages, object)[best], pa.string()), pa.array(score)]
        return compute

    found = with_text_columns(docs, text, [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())], start)
    judged = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.col("lang_pred").isNotNull()
    return found.withColumns({"lang_pred": F.when(judged, F.col("lang_pred")).otherwise("und"),
                              "lang_score": F.when(judged, F.col("lang_score")).otherwise(0.0)})
