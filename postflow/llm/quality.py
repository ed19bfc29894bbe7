"""Tell documents worth training on from junk and insults.

Simple rules vote on each document: for junk on its form, for insults on its
words.  Expectation-maximisation estimates from all documents' votes how
reliable each rule is, and from that how likely each document is bad.  These
likelihoods are the labels for a linear scorer on hashed words, their first
letters and the figures that the rules look at.  It is fitted on all documents,
so that insults count that few of them have.  The scorer decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.batches import spaced, without_spaces
from postflow.llm.words import byte_word_hashes, row_slices, utf8
from postflow.session import table_path

# Common English insults.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown")

BUCKETS = 1 << 20
SLICE = 1 << 18  # bytes of text looked at together; the temporary arrays grow with it
PREFIX = 5
# For each figure of a document's form: from where a rule calls it good (below) and junk (above).
FORM = {"symbols": (0.08, 0.15), "capitals": (0.12, 0.3), "repeats": (0.03, 0.1), "bare_symbols": (0.04, 0.1), "double_symbols": (0.02, 0.15)}
FIGURES = len(FORM)
PENALTY = 0.01

_CODE = np.arange(256)
_LETTER = ((_CODE | 32) >= 97) & ((_CODE | 32) <= 122) | (_CODE >= 128)
_CAPITAL = (_CODE >= 65) & (_CODE <= 90)
_BLANK = np.isin(_CODE, [9, 10, 11, 12, 13, 32])
_SYMBOL = (_CODE > 32) & (_CODE < 127) & ~_LETTER & ~((_CODE >= 48) & (_CODE <= 57))
_WORDS = np.where(_SYMBOL, 32, _CODE).astype(np.uint8)


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags)][offsets])


def form_figures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, its figures in the order of ``FORM``, all between 0 and 1."""
    symbol, blank = _SYMBOL[data], _BLANK[data]
    letters = np.maximum(1, _sums(_LETTER[data], offsets))
    whole, first, _ = byte_word_hashes(data, offsets)
    words = np.maximum(1, np.diff(first))
    same = np.r_[False, whole[1:] == whole[:-1]][: len(whole)]
    same[first[:-1][first[:-1] < len(whole)]] = False
    before, after = np.r_[True, blank[:-1]][: len(data)], np.r_[blank[1:], True][: len(data)]
    double = np.r_[False, symbol[1:] & (data[1:] == data[:-1])][: len(data)]
    counts = (symbol, _CAPITAL[data], None, symbol & before & after, double)
    by = (letters, letters, words, words, words)
    figures = [_sums(same, first) / n if x is None else _sums(x, offsets) / n for x, n in zip(counts, by, strict=True)]
    return np.minimum(1, np.stack(figures, axis=1))


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and, in the second half of the range, of their first letters, two for each word; and each text's first word."""
    words, first, heads = byte_word_hashes(_WORDS[data], offsets, PREFIX)
    return np.stack([words % BUCKETS, heads % BUCKETS + BUCKETS], axis=1).astype(np.int32), first


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in without_spaces(batches):
        data, offsets = utf8(batch.column("text"))
        for low, high in row_slices(offsets, SLICE):
            yield batch.slice(low, high - low), data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]


def telling_words(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words, and of first letters, that texts labelled ``toxic`` = 1 have and others hardly ever.

    A bucket needs so many toxic texts that among all buckets hardly one would have them by chance.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in _slices(batches):
            toxic = rows.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            buckets, first = hashed_words(data, offsets)
            row = np.repeat(np.arange(len(toxic)), np.diff(first))
            each = np.unique(np.concatenate([row << 32 | buckets[:, 0], row << 32 | buckets[:, 1]]))
            bucket, at = np.unique(each & 0xFFFFFFFF, return_inverse=True)
            bad = np.bincount(at, toxic[each >> 32], len(bucket)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(bad), pa.array(np.bincount(at, minlength=len(bucket)))], ["bucket", "bad", "n"])

    counts = spaced(labelled.select("text", "toxic")).mapInArrow(count, "bucket long, bad long, n long")
    counts = counts.groupBy("bucket").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    share = labelled.agg(F.avg("toxic")).first()[0]
    if not share:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = (math.log(counts.count()) + 1) / math.log(1 / min(share, 0.5))
    pure = counts.where((F.col("bad") >= least) & (F.col("bad") >= 0.9 * F.col("n")))
    found = np.array([r.bucket for r in pure.orderBy("bucket").collect()], np.int64)
    return found[found < BUCKETS], found[found >= BUCKETS]


def form_votes(figures: np.ndarray) -> np.ndarray:
    """One vote for each rule on form: 1 for junk, 0 for good, -1 for none."""
    low, high = np.array(list(FORM.values())).T
    return np.where(figures > high, 1, np.where(figures < low, 0, -1))


def word_votes(buckets: np.ndarray, first: np.ndarray, lists: list[np.ndarray]) -> np.ndarray:
    """One vote for each list of buckets: 1 if a text has any of them, or else 0."""
    known = np.zeros((2 * BUCKETS, len(lists)), bool)
    for k, one in enumerate(lists):
        known[one, k] = True
    hits = known[buckets[:, 0]] | known[buckets[:, 1]]
    return np.stack([np.minimum(1, _sums(hits[:, k], first)) for k in range(len(lists))], axis=1)


def rule_posteriors(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """How likely each combination of votes comes from a bad document, by expectation-maximisation.

    ``counts`` says how many documents have each combination.  Documents are good or of one of as many bad kinds as there
    are rules; within a kind, rules err independently.  The size of each kind and the rate at which each rule accuses
    its documents are estimated together.  At the start each rule has a kind of its own, and no rule is taken to accuse more
    than one good document in 500.
    """
    n = votes.shape[1]
    rate = np.concatenate([np.full((1, n), 0.001), np.where(np.eye(n) == 1, 0.8, 0.1)])
    share = np.r_[0.9, np.full(n, 0.1 / n)]
    cast, accused = votes >= 0, votes == 1
    for _ in range(steps):
        like = np.stack([p * np.where(cast, np.where(accused, r, 1 - r), 1.0).prod(axis=1) for p, r in zip(share, rate, strict=True)], axis=1)
        part = like / like.sum(axis=1, keepdims=True)
        weight = part * counts[:, None]
        share = np.maximum(weight.sum(axis=0) / counts.sum(), 1e-6)
        rate = np.clip((weight.T @ accused + 0.01) / (weight.T @ cast + 0.1), 1e-4, 1 - 1e-3)
        rate[0] = np.minimum(rate[0], 0.002)
    return 1 - part[:, 0]


def _codes(votes: np.ndarray) -> np.ndarray:
    """One number for each text's combination of votes."""
    return (votes + 1) @ 3 ** np.arange(votes.shape[1])


class Scorer(NamedTuple):
    """Weights of a text's hashed words, in the order of the buckets weighed, and of its form."""

    words: np.ndarray
    form: np.ndarray
    bias: float

    def scores(self, places: np.ndarray, first: np.ndarray, figures: np.ndarray) -> np.ndarray:
        return _sums(self.words[places], first) + _form(figures) @ self.form + self.bias


def _form(figures: np.ndarray) -> np.ndarray:
    return np.concatenate([figures, form_votes(figures) == 1], axis=1)


def _marked(buckets: np.ndarray) -> np.ndarray:
    """For every bucket there is, whether it is among these."""
    marks = np.zeros(2 * BUCKETS, bool)
    marks[buckets] = True
    return marks


def _distinct(buckets: np.ndarray, first: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's buckets once, in one row for all texts; only those marked in ``wanted``, if given."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    each = np.concatenate([row << 32 | buckets[:, 0], row << 32 | buckets[:, 1]])
    each = np.unique(each if wanted is None else each[wanted[buckets.T.ravel()]])
    return (each & 0xFFFFFFFF).astype(np.int32), np.searchsorted(each, np.arange(len(first)) << 32)


def _telling_buckets(counts: DataFrame, likely: np.ndarray, codes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Buckets most of whose texts are bad in the same way, and far more of them than chance would have it.

    ``counts`` has the number of texts for each bucket and combination of votes, ``likely`` how likely each combination is bad.
    """
    rates = counts.sparkSession.createDataFrame([(c, *likely[c].tolist()) for c in codes.tolist()], "code long, junk double, toxic double")
    sums = counts.where(F.col("bucket") < 2 * BUCKETS).join(F.broadcast(rates), "code").groupBy("bucket")
    sums = sums.agg(F.sum("n").alias("n"), *(F.sum(F.col("n") * F.col(k)).alias(k) for k in ("junk", "toxic")))
    telling = F.lit(False)
    for kind, mean in zip(("junk", "toxic"), (n @ likely[codes] / n.sum()).tolist(), strict=True):
        chance = mean * F.col("n") + 5 * F.sqrt(max(mean * (1 - mean), 1e-6) * F.col("n"))
        telling |= F.col(kind) > F.greatest(chance, F.col("n") / 2)
    return sums.where((F.col("n") >= 5) & telling).select("bucket").toArrow()["bucket"].to_numpy()


def _fitted(rows: DataFrame, buckets: np.ndarray) -> list[Scorer]:
    """Scorers for junk and insults by logistic regression on ``rows`` (``form``, ``words``, ``junk``, ``toxic``), whose words are in ``buckets``.

    Each feature is scaled by its spread, so the penalty on a word's weight does not grow with the word's rarity.
    """
    rows = CountVectorizerModel.from_vocabulary([str(b) for b in buckets.tolist()], "words", "had").transform(rows.withColumn("form", array_to_vector("form")))
    rows = VectorAssembler(inputCols=["form", "had"], outputCol="features").transform(rows).select("features", "junk", "toxic")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    rows.count()
    scorers = []
    for kind in ("junk", "toxic"):
        # A text that is bad with probability p is p of a bad text and 1 - p of a good one.
        sides = F.array(F.struct(F.lit(1.0).alias("label"), F.col(kind).alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col(kind)).alias("weight")))
        cases = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).select("features", F.inline(sides))
        model = LogisticRegression(weightCol="weight", regParam=PENALTY, maxIter=100, tol=1e-4).fit(cases)
        weights = model.coefficients.toArray()
        scorers.append(Scorer(weights[2 * FIGURES :].astype(np.float32), weights[: 2 * FIGURES], model.intercept))
    rows.unpersist()
    return scorers


def scored_documents(docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000) -> DataFrame:
    """``docs`` with the new columns ``junk`` and ``toxic`` (probabilities), and ``accepted``, as ``(row, junk, toxic, accepted)``.

    ``labels`` (``doc_id``, ``toxic``) shows which words insult; at most ``max_labelled`` of its rows are used.  The rules'
    reliability, the words that the scorers weigh and their weights come from all documents.  A document is
    accepted if both probabilities are below one half; one without text is accepted.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    words, heads = telling_words(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
    insults, _ = hashed_words(*utf8(pa.array([" ".join(INSULTS)])))
    lists = [insults[:, 0].astype(np.int64), words, heads]
    rules = FIGURES + len(lists)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in _slices(batches):
            buckets, first = hashed_words(data, offsets)
            code = _codes(np.concatenate([form_votes(form_figures(data, offsets)), word_votes(buckets, first, lists)], axis=1))
            once, start = _distinct(buckets, first)
            # The bucket after the last one counts all texts.
            each, n = np.unique(np.r_[np.repeat(code, np.diff(start)) << 32 | once, code << 32 | 2 * BUCKETS], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(each >> 32), pa.array(each & 0xFFFFFFFF), pa.array(n)], ["code", "bucket", "n"])

    counts = spaced(docs.select("text")).mapInArrow(count, "code long, bucket long, n long").groupBy("code", "bucket").agg(F.sum("n").alias("n"))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    # There are at most 3**5 * 2**3 combinations of votes.
    found = counts.where(F.col("bucket") == 2 * BUCKETS).orderBy("code").collect()
    scorers, weighed = [], np.zeros(0, np.int64)
    if found:
        codes, n = np.array([r.code for r in found]), np.array([r.n for r in found], float)
        votes = codes[:, None] // 3 ** np.arange(rules) % 3 - 1
        likely = np.zeros((3**rules, 2))
        for k, part in enumerate((slice(0, FIGURES), slice(FIGURES, None))):
            likely[codes, k] = rule_posteriors(votes[:, part], n)
        weighed = np.unique(np.concatenate([_telling_buckets(counts, likely, codes, n), *lists]))

        def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = _marked(weighed)
            for _, data, offsets in _slices(batches):
                figures, (buckets, first) = form_figures(data, offsets), hashed_words(data, offsets)
                target = likely[_codes(np.concatenate([form_votes(figures), word_votes(buckets, first, lists)], axis=1))]
                once, start = _distinct(buckets, first, wanted)
                form = pa.FixedSizeListArray.from_arrays(_form(figures).ravel(), 2 * FIGURES).cast(pa.list_(pa.float64()))
                had = pa.ListArray.from_arrays(start.astype(np.int32), pc.cast(pa.array(once), pa.string()))
                yield pa.RecordBatch.from_arrays([form, had, *map(pa.array, target.T.copy())], ["form", "words", "junk", "toxic"])

        rows = spaced(docs.select("text")).mapInArrow(features, "form array<double>, words array<string>, junk double, toxic double")
        scorers = _fitted(rows, weighed)
    counts.unpersist()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _marked(weighed)
        for rows, data, offsets in _slices(batches):
            figures, (once, start) = form_figures(data, offsets), _distinct(*hashed_words(data, offsets), wanted)
            odds = [np.clip(x.scores(np.searchsorted(weighed, once), start, figures), -30, 30) for x in scorers]
            made = [np.where(np.diff(offsets) > 0, 1 / (1 + np.exp(-x)), 0.0) for x in odds]
            row = pa.StructArray.from_arrays(rows.columns, names=rows.schema.names)
            columns = [row, *map(pa.array, made), pa.array((made[0] < 0.5) & (made[1] < 0.5))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "junk", "toxic", "accepted"])

    # The rows become structs in Python, so that each text is sent there once.
    return spaced(docs).mapInArrow(score, f"row {docs.schema.simpleString()}, junk double, toxic double, accepted boolean")


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are neither junk nor toxic."""
    return scored_documents(docs, labels).where("accepted").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how likely it is junk or toxic, and whether it is accepted for training."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    return scored_documents(docs.select("doc_id", "text"), labels).select("row.doc_id", "junk", "toxic", "accepted")
