"""Remove byte strings that occur more than once in a corpus.

A string of ``length`` bytes that starts at two or more places marks all its
bytes for removal, at every place.  The search is exact:

1. Each window of ``length`` bytes belongs to the bucket named by the smallest
   hash among its short substrings, so equal windows share a bucket.
   Neighbouring windows of one bucket travel as one piece of text.
2. Buckets whose substring occurs once in the corpus hold no repeat.  The rest of the
   search reads only the texts that have pieces in other buckets.
3. In each bucket a Burrows-Wheeler transform of the distinct pieces is built,
   and its intervals are extended backwards, breadth first.  This yields the
   lengths of common prefixes in increasing order and stops at ``length``:
   what is left undecided then is at least that long.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.words import BLOCK, row_slices, utf8, window_hashes
from postflow.session import run_dir, table_path

LENGTH = 200
ANCHOR = 50  # bytes in the substrings that name a bucket
LONGEST_RUN = 1024  # windows in one piece
CHUNK = 1 << 20  # bytes in one transform, unless a single bucket has more
CROWDED = 20_000  # distinct pieces from which a bucket is compared by single windows


def _pieces(data: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Pieces of one text: first window, number of windows, bucket, and how often the bucket's substring occurs."""
    starts, counts, names, times = [], [], [], []
    width = length - anchor + 1
    step = BLOCK - length
    for at in range(0, len(data) - length + 1, step):
        hashes = window_hashes(data[at : at + step + length - 1], anchor)
        low = _smallest(hashes, width)
        # A substring names a bucket where it is the smallest of some window, that is, of the window with the largest minimum.
        edge = np.full(width - 1, np.iinfo(np.uint64).max, np.uint64)
        naming, often = np.unique(hashes[hashes == ~_smallest(np.concatenate([edge, ~low, edge]), width)], return_counts=True)
        first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
        size = np.diff(np.r_[first, len(low)])
        parts = -(-size // LONGEST_RUN)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts.append(at + np.repeat(first, parts) + nth * LONGEST_RUN)
        counts.append(np.minimum(LONGEST_RUN, np.repeat(size, parts) - nth * LONGEST_RUN))
        names.append(np.repeat(low[first], parts))
        times.append(np.repeat(often[np.searchsorted(naming, low[first])], parts))
    return np.concatenate(starts), np.concatenate(counts), np.concatenate(names).view(np.int64), np.concatenate(times)


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(x) - width + 1
    rows = -(-len(x) // width)
    full = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    full[: len(x)] = x
    table = full.reshape(rows, width)
    before = np.minimum.accumulate(table, axis=1).ravel()
    after = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def _find_pieces(length: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            key_1, key_2 = (batch.column(k).to_numpy() for k in ("key_1", "key_2"))
            for low, high in row_slices(offsets, 8 * BLOCK):
                rows, found = [], []
                for i in range(low, high):
                    if offsets[i + 1] - offsets[i] >= length:
                        found.append(_pieces(data[offsets[i] : offsets[i + 1]], length, anchor))
                        rows.append(np.full(len(found[-1][0]), i))
                if rows:
                    row = np.concatenate(rows)
                    start, count, name, times = (np.concatenate(x) for x in zip(*found, strict=True))
                    yield pa.RecordBatch.from_pydict(
                        {"bucket": name, "key_1": key_1[row], "key_2": key_2[row], "start": start, "windows": count.astype(np.int32), "times": times}
                    )

    return run


def sorted_suffixes(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``text``, whose pieces stop at the positions ``ends``.

    The byte at an end is a mark that is smaller than any text and larger than the marks before it.
    Ranks by the first 7 symbols are doubled until every suffix has its own rank.
    """
    n = len(text)
    left = np.repeat(ends, np.diff(np.r_[-1, ends])) - np.arange(n)  # symbols before the piece's mark
    key = np.zeros(n, np.int64)
    for k in range(7):
        symbol = np.zeros(n, np.int64)
        symbol[: max(0, n - k)] = text[k:].astype(np.int64) + 1
        symbol[left <= k] = 0
        key = key * 512 + symbol
    order = np.argsort(key, kind="stable")
    known = key[order]
    new = np.r_[True, known[1:] != known[:-1]] | (left[order] < 7)
    rank = np.empty(n, np.int64)
    group = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[order] = group
    step = 7
    while True:
        size_one = new & np.r_[new[1:], True]
        places = np.flatnonzero(~size_one)  # only groups of equal rank are sorted again
        if not len(places):
            return order
        who = order[places]
        key = rank[who] * n + rank[who + step]
        by = np.argsort(key, kind="stable")
        who, key = who[by], key[by]
        order[places] = who
        new[places] = np.r_[True, key[1:] != key[:-1]]
        group = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[who] = group[places]
        step *= 2


def shared_prefixes(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes, and whether each has ``length`` symbols or more in common with the one before it.

    An interval of suffixes that start with w becomes, one symbol further back, the intervals of cw.
    Where an interval of length l ends, those one longer end too.  So the places whose common prefix
    has l symbols give those with l + 1, and each place is decided once.
    """
    order = sorted_suffixes(text, ends)
    n = len(order)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    mark = np.zeros(n, bool)
    mark[ends] = True
    back = place[order - 1]  # last-to-first mapping: where the suffix one symbol longer stands
    symbol = np.where(mark[order], -1 - order, text[order])
    ahead = place[(order + 1) % n]
    undecided = np.r_[False, symbol[1:] == symbol[:-1]]
    before = np.r_[0, ahead[:-1]]
    single = undecided & (ahead - before == 1)
    wide = np.flatnonzero(undecided & ~single)
    edge = np.flatnonzero(~undecided)
    for _ in range(length - 1):
        one = back[edge]
        one = one[single[one]]
        crossed = np.searchsorted(edge, ahead[wide], "right") > np.searchsorted(edge, before[wide], "right")
        edge = np.sort(np.concatenate([one, wide[crossed]]))
        wide = wide[~crossed]
        undecided[edge] = False
        if not len(edge):
            break
    return order, undecided


def repeated_windows(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, the starts of its windows that also start elsewhere in the pieces."""
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    order, joined = shared_prefixes(text, ends, length)
    twice = np.zeros(len(text), bool)
    twice[order[joined]] = True
    twice[order[:-1][joined[1:]]] = True
    first = np.r_[0, ends[:-1] + 1]
    return [np.flatnonzero(twice[a:b]) for a, b in zip(first.tolist(), ends.tolist(), strict=True)]


def _cut_pieces(length: int):
    """The bytes of each wanted piece of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            wanted = batch.column("wanted")
            rows = np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy())
            inner = wanted.flatten()
            start, windows, bucket = (inner.field(k).to_numpy() for k in ("start", "windows", "bucket"))
            keys = {k: batch.column(k).to_numpy() for k in ("key_1", "key_2", "copies")}
            for at in range(0, len(rows), 20_000):
                part = slice(at, at + 20_000)
                first = offsets[rows[part]] + start[part]
                cut = [data[a:b].tobytes() for a, b in zip(first.tolist(), (first + windows[part] + length - 1).tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {k: v[rows[part]] for k, v in keys.items()} | {"bucket": bucket[part], "start": start[part], "piece": pa.array(cut, pa.binary())}
                )

    return run


def _search_buckets(length: int):
    """Ranges of repeated bytes in the pieces of whole buckets, which arrive one after the other."""

    def search(rows: list[tuple]) -> pa.RecordBatch:
        out = {k: [] for k in ("piece_1", "piece_2", "start", "end")}
        distinct = Counter(r[0] for r in rows)
        many = [r for r in rows if r[2] == 1 or distinct[r[0]] > 1]  # else all windows are known to repeat
        found = dict(zip((r[3:] for r in many), repeated_windows([r[1] for r in many], length), strict=True)) if many else {}
        for _, piece, count, piece_1, piece_2 in rows:
            if count > 1:
                runs = [(0, len(piece))]
            else:
                at = found.get((piece_1, piece_2), np.empty(0, int))
                cuts = np.flatnonzero(np.diff(at) > length)
                runs = list(zip(at[np.r_[0, cuts + 1]].tolist(), (at[np.r_[cuts, -1]] + length).tolist(), strict=True)) if len(at) else []
            for a, b in runs:
                for k, v in zip(out, (piece_1, piece_2, a, b), strict=True):
                    out[k].append(v)
        return pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in out.values()], list(out))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            columns = (batch.column(k).to_pylist() for k in ("bucket", "piece", "count", "piece_1", "piece_2"))
            for row in zip(*columns, strict=True):
                if size >= CHUNK and row[0] != rows[-1][0]:
                    yield search(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[1])
        if rows:
            yield search(rows)

    return run


def _keep_rest(whole_characters: bool):
    """The bytes of each text outside its spans, if wanted without characters that lost some of their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            out = {k: [] for k in ("n_removed", "n_spans", "kept")}
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                at, kept, removed, count = 0, [], 0, 0
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                for a, b in sorted((s["start"], s["end"]) for s in spans):
                    if a > at or not count:
                        kept.append(text[at:a])
                        count += 1
                        at = a
                    removed += max(0, b - at)
                    at = max(at, b)
                kept.append(text[at:])
                if whole_characters:
                    kept = [x.decode("utf-8", "ignore").encode() for x in kept]
                out["kept"].append(b"".join(kept))
                out["n_removed"].append(removed)
                out["n_spans"].append(count)
            types = (pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key_1"), batch.column("key_2"), *(pa.array(v, t) for v, t in zip(out.values(), types, strict=True))], ["key_1", "key_2", *out]
            )

    return run


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with their text and the 128-bit key that all copies of a text share."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return docs.select(F.struct("*").alias("row")).select(
        "row", text.alias("text"), F.xxhash64(text).alias("key_1"), F.xxhash64(F.lit(1), text).alias("key_2")
    )


def shortened_texts(
    keyed: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, crowded: int = CROWDED, whole_characters: bool = False
) -> DataFrame:
    """``(key_1, key_2, n_removed, n_spans, kept)`` for each distinct text that loses bytes."""
    spark, folder, key = keyed.sparkSession, run_dir(keyed.sparkSession, "repeated-spans"), ["key_1", "key_2"]

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    long = keyed.select(*key, "text").where(F.octet_length("text") >= length)
    windows = long.mapInArrow(_find_pieces(length, anchor), "bucket long, key_1 long, key_2 long, start long, windows int, times long")
    shared = windows.groupBy("bucket").agg(F.sum("times").alias("times")).where("times > 1").select("bucket")
    wanted = windows.join(shared, "bucket").groupBy(*key).agg(F.collect_set(F.struct("start", "windows", "bucket")).alias("wanted"))
    texts = long.groupBy(*key).agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    texts = saved(texts.join(wanted, key), "texts")

    cut = texts.mapInArrow(_cut_pieces(length), "key_1 long, key_2 long, copies long, bucket long, start long, piece binary")
    names = [F.xxhash64("piece").alias("piece_1"), F.xxhash64(F.lit(1), "piece").alias("piece_2")]
    pieces = saved(cut.groupBy("bucket", "piece").agg(F.sum("copies").alias("count")).select("*", *names), "pieces")
    many = pieces.groupBy("bucket").count().where(F.col("count") > crowded).select("bucket")
    usual = pieces.join(many, "bucket", "left_anti").repartition("bucket").sortWithinPartitions("bucket")
    found = usual.mapInArrow(_search_buckets(length), "piece_1 long, piece_2 long, start long, end long")
    single = pieces.join(many, "bucket", "left_semi").select(
        "piece_1", "piece_2", "count", "piece", F.explode(F.sequence(F.lit(0), F.length("piece") - length)).alias("at")
    )
    window = F.expr(f"substring(piece, at + 1, {length})")
    single = single.select("piece_1", "piece_2", "count", "at", F.xxhash64(window).alias("w_1"), F.xxhash64(F.lit(1), window).alias("w_2"))
    twice = single.groupBy("w_1", "w_2").agg(F.sum("count").alias("total")).where("total > 1").select("w_1", "w_2")
    single = single.join(twice, ["w_1", "w_2"]).select("piece_1", "piece_2", F.col("at").cast("long").alias("start"), (F.col("at") + length).cast("long").alias("end"))

    places = cut.select(*key, F.col("start").alias("from"), *names)
    spans = places.join(found.unionByName(single), ["piece_1", "piece_2"]).groupBy(*key).agg(
        F.collect_list(F.struct((F.col("from") + F.col("start")).alias("start"), (F.col("from") + F.col("end")).alias("end"))).alias("spans")
    )
    return texts.select(*key, "text").join(spans, key).mapInArrow(_keep_rest(whole_characters), "key_1 long, key_2 long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with every byte string of ``length`` bytes that occurs more than once taken out of ``text``.

    All occurrences go, the first one too.  Characters that lose some of their bytes go as a whole.
    Rows, order of columns and all other columns stay; a null text stays null, and a text may become empty.
    """
    keyed = _keyed(docs)
    rest = shortened_texts(keyed, length, whole_characters=True).select("key_1", "key_2", "kept")
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.decode("kept", "UTF-8"))
    rows = keyed.join(rest, ["key_1", "key_2"], "left").select("row", text.alias("text"))
    return rows.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings of 200 bytes takes from each document.

    One row per document: ``n_bytes``, bytes and runs removed, and the SHA-256 of the bytes that stay.
    A null text counts as empty.
    """
    keyed = _keyed(spark.read.parquet(table_path(data_dir, "documents")))
    rest = shortened_texts(keyed).select("key_1", "key_2", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    rows = keyed.select("key_1", "key_2", "row.doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256"))
    zero = F.lit(0).cast("long")
    return rows.join(rest, ["key_1", "key_2"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"), F.coalesce("n_spans", zero).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )
