"""Language identification with interpolated Kneser-Ney character models.

Texts are reduced to lower-case letters with one blank between words. For each language the training
texts give a model of the next letter after up to three earlier ones: absolute discounting at every
order, continuation counts at the lower ones. The models are stored as sorted arrays of context
hashes with the interpolated log-probabilities of all languages side by side, so a letter costs one
lookup. A text gets the language of the lowest cross-entropy per letter.

The rejection threshold is calibrated on training texts that the models haven't seen: it lies above
the cross-entropy of all but a given share of them. Null texts and texts without letters are `und`
and rejected. Ties go to the first language in alphabetical order. A model without languages, learned from
a table without labels, calls every text `und` and rejects only those without letters.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.text_arrays import BASE, mix, slices

ORDER = 4
DISCOUNT = 0.75
TRAINING_BYTES = 2_000_000  # text that a language's model is fitted on; more rows don't sharpen it
PASSAGES = 16  # drawn from a text that is too long to learn from as a whole
ALPHABET = 50_000  # size of the uniform distribution below the single letters
BLOCK = 1 << 16  # letters scored at once; bounds the memory that a long text takes
MARGIN = 1.25  # a rejected text is this many times less predictable than the calibration texts


def letters_table() -> np.ndarray:
    """For each code point 1 if it is a letter."""
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(sys.maxunicode + 1)])


def letters(text: str | None, table: np.ndarray) -> np.ndarray:
    """Lower-case letters of a text as numbers, words set apart by one 0; a 0 at both ends."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(table[codes], codes, np.uint32(0))
    codes = codes[(codes > 0) | np.r_[False, codes[:-1] > 0]]
    if len(codes) and codes[-1]:
        codes = np.r_[codes, np.uint32(0)]
    return np.r_[np.uint32(0), codes] if len(codes) else codes


def grams(codes: np.ndarray, n: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the n letters from each of the given places on, or from every place."""
    size = max(0, len(codes) - n + 1) if starts is None else len(starts)
    value = np.full(size, n, np.uint64)
    for k in range(n):
        value *= np.uint64(BASE)
        value += codes[k:k + size] if starts is None else codes[starts + k]
    return mix(value)


@dataclass
class Model:
    """Log-probabilities per language, by gram hash, for each order from 1 to ORDER."""

    languages: list[str]
    keys: list[np.ndarray]
    scores: list[np.ndarray]
    backoff_keys: list[np.ndarray]
    backoff: list[np.ndarray]
    limit: float = float("inf")

    def entropies(self, codes: np.ndarray) -> np.ndarray:
        """Mean negative log-probability of each letter, one value per language."""
        total = np.zeros(len(self.languages))
        for block in range(1, len(codes), BLOCK):
            part = codes[max(0, block - ORDER + 1):block + BLOCK]
            first = block - max(0, block - ORDER + 1)
            left = np.arange(first, len(part))
            for n in range(ORDER, 0, -1):
                kept = left < n - 1
                reach = np.flatnonzero(~kept)
                if n == ORDER:  # every place to the end
                    value = grams(part[max(0, first - n + 1):], n)
                else:
                    value = grams(part, n, left[reach] - n + 1)
                place = np.minimum(np.searchsorted(self.keys[n - 1], value), len(self.keys[n - 1]) - 1)
                known = self.keys[n - 1][place] == value
                total += np.ones(known.sum()) @ self.scores[n - 1].take(place[known], 0)
                if n < ORDER:
                    total += carried[reach[known]].sum(0)
                kept[reach[~known]] = True
                left = left[kept]
                carried = np.zeros((len(left), len(self.languages))) if n == ORDER else carried[kept]
                if n == 1:
                    carried += self.backoff[0][0]
                elif len(left):
                    back = np.flatnonzero(left >= n - 1)
                    context = grams(part, n - 1, left[back] - n + 1)
                    place = np.minimum(np.searchsorted(self.backoff_keys[n - 1], context), len(self.backoff_keys[n - 1]) - 1)
                    found = (self.backoff_keys[n - 1][place] == context)[:, None]
                    carried[back] += np.where(found, self.backoff[n - 1][place], 0.0)
            total += (carried - np.log(ALPHABET)).sum(0)
        return -total / max(1, len(codes) - 1)


def fit(texts: dict[str, list[str]]) -> Model:
    """Interpolated Kneser-Ney models of several languages over one shared set of grams."""
    table, languages = letters_table(), sorted(texts)
    model = Model(languages, [], [], [], [])
    counts: list[dict] = []
    for n in range(1, ORDER + 1):
        per = {}
        for lang in languages:
            seen = [np.zeros((0, 3), np.uint64)]
            for codes in (letters(t, table) for t in texts[lang]):
                if len(codes) >= max(n, 2):
                    gram = grams(codes, n)
                    context = grams(codes, n - 1)[:len(gram)] if n > 1 else np.zeros(len(gram), np.uint64)
                    lower = grams(codes, n - 1)[1:] if n > 1 else np.zeros(len(gram), np.uint64)
                    seen.append(np.stack([gram, context, lower], 1))
            rows = np.concatenate(seen)
            keys, at, count = np.unique(rows[:, 0], return_index=True, return_counts=True)
            per[lang] = (keys, rows[at, 1], rows[at, 2], count.astype(float))
        counts.append(per)
    for n in range(1, ORDER + 1):
        union = np.unique(np.concatenate([counts[n - 1][lang][0] for lang in languages]))
        contexts = np.unique(np.concatenate([counts[n - 1][lang][1] for lang in languages]))
        source = np.zeros((len(union), 2), np.uint64)
        for lang in languages:
            keys, context, lower, _ = counts[n - 1][lang]
            source[np.searchsorted(union, keys)] = np.stack([context, lower], 1)
        scores, backoff = np.zeros((len(union), len(languages))), np.zeros((len(contexts), len(languages)))
        for j, lang in enumerate(languages):
            keys, context, _, count = counts[n - 1][lang]
            if n < ORDER:  # lower orders count in how many contexts a gram continues
                longer = counts[n][lang][2]
                value, times = np.unique(longer, return_counts=True)
                count = np.zeros(len(keys))
                inside = np.isin(value, keys)
                count[np.searchsorted(keys, value[inside])] = times[inside]
            where = np.searchsorted(contexts, context)
            total = np.bincount(where, count, len(contexts))
            kinds = np.bincount(where, count > 0, len(contexts))
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            own = np.zeros(len(union))
            own[np.searchsorted(union, keys)] = np.maximum(count - DISCOUNT, 0) / np.maximum(total[where], 1)
            if n == 1:
                below = np.full(len(union), 1 / ALPHABET)
            else:
                place = np.minimum(np.searchsorted(model.keys[-1], source[:, 1]), len(model.keys[-1]) - 1)
                below = np.exp(model.scores[-1][place, j])
            scores[:, j] = np.log(own + weight[np.searchsorted(contexts, source[:, 0])] * below)
            backoff[:, j] = np.log(weight)
        model.keys.append(union)
        model.scores.append(scores)
        model.backoff_keys.append(contexts)
        model.backoff.append(backoff)
    for tables in (model.scores, model.backoff):  # half the memory in each task; sums are taken in full precision
        tables[:] = [t.astype(np.float32) for t in tables]
    return model


def passages(text: Column, size: Column, limit: int) -> Column:
    """About `limit` of a text's `size` bytes, in passages of equal length from its start to its end; short texts whole."""
    length = F.length(text)
    part = F.greatest(F.lit(1), F.floor(length * (limit / PASSAGES) / size)).cast("int")
    starts = F.transform(F.sequence(F.lit(0), F.lit(PASSAGES - 1)), lambda i: F.floor((length - part) * i / (PASSAGES - 1)).cast("int") + 1)
    return F.when(size <= limit, text).otherwise(F.array_join(F.transform(starts, lambda at: F.substring(text, at, part)), " "))


def training_sample(labelled: DataFrame, key: str, text: str, language: str, size: int) -> dict[str, list[str]]:
    """About `size` bytes of texts per language, drawn by hashed key; of a text above an eighth of that, passages."""
    body, limit = F.col(text), size // 8
    drawn_by = F.xxhash64(F.col(key), F.when(F.col(key).isNull(), body), F.lit("sample"))  # rows without a key by their text
    rows = labelled.where(F.col(language).isNotNull() & body.rlike(r"\p{L}")).select(
        F.col(language).alias("lang"), passages(body, F.octet_length(body), limit).alias("text"),
        F.least(F.octet_length(body), F.lit(limit)).alias("size"), (F.pmod(drawn_by, F.lit(1 << 30)) / (1 << 30)).alias("draw"))
    found = rows.groupBy("lang").agg(F.sum("size").alias("total"), F.min("draw").alias("least")).collect()
    drawn = F.lit(False)
    for r in found:  # at least one text of each language
        drawn = drawn | (F.col("lang") == r["lang"]) & ((F.col("draw") < size / r["total"]) | (F.col("draw") == r["least"]))
    texts: dict[str, list[str]] = {r["lang"]: [] for r in found}
    for row in rows.where(drawn).orderBy("draw").select("lang", "text").toLocalIterator():
        texts[row["lang"]].append(row["text"])
    return texts


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
          size: int = TRAINING_BYTES, rejected: float = 0.001) -> Model:
    """Fit models on a bounded sample of labelled rows; every fifth text calibrates the rejection. No labels, no languages."""
    texts = training_sample(labelled, key, text, language, size)
    if not texts:
        return Model([], [], [], [], [])
    model = fit({lang: [t for i, t in enumerate(found) if i % 5 or len(found) < 5] for lang, found in texts.items()})
    table = letters_table()
    unseen = [letters(t, table) for found in texts.values() for t in found[::5]]
    entropies = [model.entropies(codes).min() for codes in unseen if len(codes)]
    if entropies:
        model.limit = float(np.quantile(entropies, 1 - rejected)) * MARGIN
    return model


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1: how clearly it wins) and `rejected`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, m = letters_table(), shared.value
        names, scores, refused = [], [], []
        for piece, last in slices(batches):
            for t in piece.to_pylist():
                codes = letters(t, table)
                if not len(codes) or not m.languages:
                    names.append("und"), scores.append(0.0), refused.append(not len(codes))
                    continue
                e = m.entropies(codes)
                best = int(e.argmin())
                names.append(m.languages[best])
                scores.append(float(1 / np.exp((e[best] - e) * min(len(codes), 50)).sum()))
                refused.append(bool(e[best] > m.limit))
            if last:
                yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(refused, pa.bool_())],
                                                 ["lang_pred", "score", "rejected"])
                names, scores, refused = [], [], []

    kind = "struct<lang_pred:string,score:double,rejected:boolean>"
    out = docs.withColumn("_language", F.arrow_udf(predicted, kind)(text))
    return out.withColumns({c: F.col(f"_language.{c}") for c in ("lang_pred", "score", "rejected")}).drop("_language")


def fold(key: str = "doc_id") -> Column:
    """A stable fold from 0 to 3 by the key's checksum."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4
