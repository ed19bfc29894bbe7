"""Find toxic passages, and from them how likely each text is toxic.

Every word has a score: the log-odds of meeting it in toxic rather than clean
texts, estimated with a Dirichlet prior that rests on the words with the same
beginning.  A fixed cost for each word makes the scores of ordinary text negative on
average.  One scan over a text finds all its maximal passages, that is, the
stretches whose scores add up to more than any shorter or longer one around.

The best passage of a clean text follows an extreme-value distribution whose
location grows with the text's length.  It is fitted on clean texts and tells how
unlikely a passage is by chance.  A text's passages together decide on the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.words import BLOCK, byte_word_hashes, row_slices, utf8
from postflow.session import table_path

SIZE = 1 << 23  # hashed words, and hashed beginnings of words
BEGINNING = 5  # bytes
PRIOR = 2.0  # texts that the prior of a word is worth
COST = 1.5  # for each word of a passage
LEAST = 0.5  # weaker passages are not looked at
STEP = 16  # scores are kept in parts of 1/16
FOLDS = 3  # the calibration scores each labelled text by words of the other folds

_CODE = np.arange(256)
_SIGN = (_CODE > 32) & (_CODE < 127) & ~np.isin(_CODE, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_WORDS = np.where(_SIGN, 32, _CODE).astype(np.uint8)  # signs part words
_WORD = re.compile(rb"[^\x09-\x0d !-/:-@\[-`{-~]+")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of the batches with the hashes of their words and of these words' beginnings, and each text's first word."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for low, high in row_slices(offsets, 4 * BLOCK):
            words, first, heads = byte_word_hashes(_WORDS[data[offsets[low] : offsets[high]]], offsets[low : high + 1] - offsets[low], BEGINNING)
            yield batch.slice(low, high - low), (words % SIZE).astype(np.int64), (heads % SIZE).astype(np.int64), first


class Scores(NamedTuple):
    """Scores of single words, and of all others by their beginning, in parts of 1/``STEP``."""

    words: np.ndarray
    word_scores: np.ndarray
    heads: np.ndarray
    head_scores: np.ndarray

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """One place for each hash; -128 stands for a word without a score of its own."""
        words, heads = np.full(SIZE, -128, np.int8), np.zeros(SIZE, np.int8)
        words[self.words], heads[self.heads] = self.word_scores, self.head_scores
        return words, heads


class Calibration(NamedTuple):
    """The extreme-value distribution of clean texts' best passages, and what the passages' evidence says about a text."""

    scale: float
    log_rate: float  # for each word of a text
    bias: float
    slope: float

    def excess(self, scores: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How far passages exceed what chance gives in a text of so many words."""
        return self.scale * scores - self.log_rate - np.log(np.maximum(words, 1))


def word_scores(labelled: DataFrame) -> list[Scores]:
    """Scores from ``text``, ``toxic`` and ``fold``: for each fold, those of the texts outside it, and last those of all texts.

    A word counts once for each text.  The prior of a word comes from how many different words with its beginning
    occur in toxic and in clean texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, heads, first in _slices(batches):
            kind = rows.column("fold").to_numpy() * 2 + rows.column("toxic").to_numpy()
            row = np.repeat(np.arange(len(kind)), np.diff(first))
            _, once = np.unique(row << 32 | words, return_index=True)
            each, n = np.unique(np.stack([words[once], heads[once], kind[row[once]]]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, each), pa.array(n)], ["word", "head", "kind", "n"])

    models = range(FOLDS + 1)
    sides = labelled.groupBy("fold", "toxic").count().collect()  # at most two rows for each fold
    texts = [[sum(r["count"] for r in sides if r.fold != k and r.toxic == side) for side in (0, 1)] for k in models]
    counts = labelled.select("text", F.col("toxic").cast("long").alias("toxic"), F.col("fold").cast("long").alias("fold"))
    counts = counts.mapInArrow(count, "word long, head long, kind long, n long").groupBy("word", "head")

    def of(k: int, side: int) -> Column:
        return F.sum(F.when((F.floor(F.col("kind") / 2) != k) & (F.col("kind") % 2 == side), F.col("n")).otherwise(0))

    counts = counts.agg(*(of(k, side).alias(f"{name}_{k}") for k in models for side, name in enumerate(("clean", "toxic"))))
    heads = counts.groupBy("head").agg(*(F.sum((F.col(f"{name}_{k}") > 0).cast("int")).alias(f"{name}_{k}") for k in models for name in ("clean", "toxic")))

    def odds(toxic: Column, clean: Column, k: int, share: Column | float) -> Column:
        """Log-odds when texts of both kinds are as frequent; ``share`` is the expected share of toxic ones."""
        weight = texts[k][1] / max(1, texts[k][0])
        return F.log((toxic + PRIOR * share) / (clean * weight + PRIOR * (1 - share)))

    heads = heads.select("head", *(odds(F.col(f"toxic_{k}"), F.col(f"clean_{k}"), k, 0.5).alias(f"head_{k}") for k in models))
    shares = [1 / (1 + F.exp(-F.col(f"head_{k}"))) for k in models]
    own = counts.join(heads, "head")
    own = own.select("word", *(f"head_{k}" for k in models), *(odds(F.col(f"toxic_{k}"), F.col(f"clean_{k}"), k, shares[k]).alias(f"word_{k}") for k in models))

    def kept(column: str) -> Column:
        return F.greatest(F.lit(-127), F.least(F.lit(127), F.round(F.col(column) * STEP))).cast("byte").alias(column)

    # Only what differs from the score that a word has anyway is sent.
    own = own.where(F.greatest(*(F.abs(F.col(f"word_{k}") - F.col(f"head_{k}")) for k in models)) >= 0.25).select("word", *(kept(f"word_{k}") for k in models)).toArrow()
    heads = heads.where(F.greatest(*(F.abs(f"head_{k}") for k in models)) >= 0.25).select("head", *(kept(f"head_{k}") for k in models)).toArrow()
    words, beginnings = own["word"].to_numpy(), heads["head"].to_numpy()
    return [Scores(words, own[f"word_{k}"].to_numpy(), beginnings, heads[f"head_{k}"].to_numpy()) for k in models]


def maximal_passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """``(begin, end, score)`` of all maximal-scoring passages in order, in one scan.

    Each has a higher score than any passage inside it, and no passage with that property holds it.
    """
    total = np.r_[0, np.cumsum(scores)]
    up = np.r_[False, scores > 0, False]
    begins, ends = np.flatnonzero(up[1:] & ~up[:-1]), np.flatnonzero(up[:-1] & ~up[1:])
    found: list[tuple[float, float, int, int, int]] = []  # sums before and after, begin, end, the last one before with a lower sum before it
    for low, high, begin, end in zip(total[begins].tolist(), total[ends].tolist(), begins.tolist(), ends.tolist(), strict=True):
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= high:
                found.append((low, high, begin, end, j))
                break
            low, begin = found[j][0], found[j][2]
            del found[j:]
    return [(begin, end, high - low) for low, high, begin, end, _ in found]


def word_values(tables: tuple[np.ndarray, np.ndarray], words: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """The scores of words less their cost."""
    own = tables[0][words]
    return np.where(own == -128, tables[1][heads], own) / STEP - COST


def extreme_values(best: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Scale and logarithmic rate of the Gumbel distribution of ``best``, the best passages in texts of so many words, by maximum likelihood.

    Of passages below ``LEAST`` it only uses that they are.
    """
    seen, best = best >= LEAST, np.maximum(best, LEAST)
    if not seen.any() or np.ptp(best) == 0:
        return 1.0, -math.log(max(1, words.sum()))

    low, high = 1e-3, 100.0
    for _ in range(60):
        scale = math.sqrt(low * high)
        weights = words * np.exp(-scale * (best - LEAST))
        if 1 / scale - best[seen].mean() + (weights @ best) / weights.sum() > 0:
            low = scale
        else:
            high = scale
    return scale, math.log(seen.sum() / weights.sum()) + scale * LEAST


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Bias and slope of the logistic regression of ``y`` on ``x``, with a slight pull of both to zero."""
    design, at = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)

    def loss(at: np.ndarray) -> float:
        odds = design @ at
        return float((np.logaddexp(0, odds) - y * odds).sum() + 0.05 * at @ at)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (y - p) - 0.1 * at)
        while np.abs(step).max() > 1e-9 and loss(at + step) > loss(at):
            step /= 2
        if np.abs(step).max() <= 1e-9:
            break
        at += step
    return float(at[0]), float(at[1])


def evidence(calibration: Calibration, scores: np.ndarray, text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the passages of each text say together; passage ``i`` has ``scores[i]`` and is in text number ``text[i]``.

    Strong passages add how far they exceed chance, weak ones next to nothing.
    """
    return np.log1p(np.bincount(text, np.logaddexp(0, calibration.excess(scores, words[text])), len(words)))


def calibrated(labelled: DataFrame, scores: list[Scores]) -> Calibration:
    """The calibration from ``text``, ``toxic`` and ``fold``; each text is scored by words of the other folds."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [x.tables() for x in scores[:FOLDS]]
        for rows, words, heads, first in _slices(batches):
            found = []
            for fold, a, b in zip(rows.column("fold").to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                found.append([s for _, _, s in maximal_passages(word_values(tables[fold], words[a:b], heads[a:b])) if s >= LEAST])
            yield pa.RecordBatch.from_arrays([rows.column("toxic"), pa.array(np.diff(first)), pa.array(found, pa.list_(pa.float64()))], ["toxic", "words", "scores"])

    rows = labelled.select("text", "toxic", "fold").mapInArrow(measure, "toxic int, words long, scores array<double>").where("words > 0").toArrow()
    toxic, words = rows["toxic"].to_numpy(), rows["words"].to_numpy()
    if not toxic.any():
        return Calibration(1.0, 0.0, -math.inf, 0.0)
    found = rows["scores"].combine_chunks()
    values, text = found.flatten().to_numpy(), np.repeat(np.arange(len(words)), found.value_lengths().to_numpy())
    best = np.zeros(len(words))
    np.maximum.at(best, text, values)
    fitted = Calibration(*extreme_values(best[toxic == 0], words[toxic == 0]), 0.0, 1.0)
    bias, slope = logistic(evidence(fitted, values, text, words), toxic)
    if slope < 0:  # too few texts to tell
        bias, slope = logistic(np.zeros(len(toxic)), toxic)
    return fitted._replace(bias=bias, slope=slope)


def scored_texts(docs: DataFrame, labels: DataFrame, max_labelled: int = 100_000, chance: float = 0.01) -> DataFrame:
    """``(doc_id, score, passages)`` for every row of ``docs``: how likely its text is toxic, and its toxic passages.

    ``labels`` (``doc_id``, ``toxic``) shows what is toxic; at most ``max_labelled`` of its documents are used, picked by a
    hash.  Null labels are not, and of several labels of a document the highest counts.  A passage is listed, with its
    text and score, if a clean text of the same length has one as high with a probability below ``chance``.  Texts
    without words, null ones among them, score like texts without passages.  Without any toxic label all scores are 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id")).limit(max_labelled).withColumn("fold", F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(FOLDS)).cast("int"))
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic", "fold")
    scores = word_scores(labelled)
    calibration, final = calibrated(labelled, scores), scores[-1]
    least = -math.log(-math.log1p(-chance))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = final.tables()
        for rows, words, heads, first in _slices(batches):
            value, length = word_values(tables, words, heads), np.diff(first)
            found = [(i, *x) for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)) for x in maximal_passages(value[a:b]) if x[2] >= LEAST]
            text, scores = np.array([x[0] for x in found], np.int64), np.array([x[3] for x in found])
            odds = calibration.bias + calibration.slope * evidence(calibration, scores, text, length)
            listed: list[list[dict]] = [[] for _ in length]
            strong = np.flatnonzero(calibration.excess(scores, length[text]) > least) if math.isfinite(calibration.bias) else []
            data, places, last = b"", [], None
            for i, begin, end, s in (found[k] for k in strong):
                if i != last:
                    data, last = rows.column("text")[i].as_py().encode(), i
                    places = [m.span() for m in _WORD.finditer(data)]
                listed[i].append({"text": data[places[begin][0] : places[end - 1][1]].decode(), "score": s})
            passages = pa.array(listed, pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())])))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.exp(-np.logaddexp(0, -odds))), passages], ["doc_id", "score", "passages"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, passages array<struct<text:string,score:double>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic.  Every fifth document is held out: its label is not used."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = scored_texts(docs, labels.where(~held_out))
    return rows.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
