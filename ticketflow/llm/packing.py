"""Packing of documents into training sequences of a fixed number of tokens.

Only the histogram of lengths is needed to plan: it has at most one row per length,
whatever the size of the corpus. Patterns of two and three lengths that fill a sequence
exactly are fitted to the histogram by non-negative least squares; each is used as often
as the fit says, rounded down. What is left over is packed best-fit, longest first, whole
groups of equal sequences at a time. Documents then take the places of their length by
rank, and the ranks are counted in many small groups, so that a very common length does
not land in one task.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.bpe import codec, library_codec
from ticketflow.sources.tables import new_run_folder

FIT_STEPS = 400
# Equal sequences: how many, and (length, copies) of what each one holds.
Group = tuple[int, list[tuple[int, int]]]


def token_ids(text: str, tokenizer: str) -> np.ndarray:
    """The ids of a text. The compiled encoder gives up on some very long runs of white
    space; the plain one then finds the same ids."""
    try:
        return library_codec(tokenizer).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.frombuffer(codec(tokenizer).encode(text), "<u4")


def token_pieces(text: Column, tokenizer: str, capacity: int) -> Column:
    """Array of structs ``piece, start, length, ids_crc32``: a text's ids and an end id 0.

    Only what exceeds ``capacity`` is cut; the first piece then takes the odd rest. A null
    text counts as empty and gives one piece with the end id alone.
    """

    @F.pandas_udf("array<struct<piece int, start long, length long, ids_crc32 long>>")
    def cut(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            ids = np.append(token_ids(text, tokenizer), 0).astype("<u4")
            total = len(ids)
            starts = [0, *range(total % capacity or capacity, total, capacity)]
            ends = [*starts[1:], total]
            rows.append([(k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(starts, ends))])
        return pd.Series(rows)

    # Otherwise Spark encodes each text a second time, to leave out rows without pieces early.
    return cut.asNondeterministic()(F.coalesce(text, F.lit("")))


def exact_patterns(lengths: np.ndarray, capacity: int, step: int = 32) -> np.ndarray:
    """Pairs and triples of the given lengths that sum to ``capacity`` (0: no third).

    In a triple, one length is the closest present one to a multiple of ``step``, which
    bounds the number of patterns by the square of the capacity over ``step``.
    """
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    pairs = [(a, capacity - a, 0) for a in lengths[lengths * 2 >= capacity] if present[capacity - a]]
    anchors = np.unique(lengths[np.minimum(np.searchsorted(lengths, np.arange(step, capacity, step)), len(lengths) - 1)])
    triples = set()
    for anchor in anchors.tolist():
        rest = capacity - anchor - lengths
        fits = (rest > 0) & (rest <= lengths)
        for a, b in zip(lengths[fits].tolist(), rest[fits].tolist()):
            if present[b]:
                triples.add(tuple(sorted((anchor, a, b), reverse=True)))
    return np.array(sorted({*map(tuple, np.array(pairs, int).tolist()), *triples}), int).reshape(-1, 3)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram.

    Accelerated projected gradient on the squared error; entry 0 of the histogram is
    ignored.
    """
    if not len(patterns):
        return np.zeros(0)
    size, goal = len(histogram), histogram.astype(float)
    goal[0] = 0
    uses = np.bincount(patterns.ravel(), minlength=size)
    uses[0] = 0
    # Rows sum to 3 at most and a column's lengths to ``uses``: a bound of the curvature.
    rate = 1.0 / (3.0 * max(uses.max(), 1))
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(FIT_STEPS):
        error = np.bincount(patterns.ravel(), np.repeat(ahead, 3), size) - goal
        error[0] = 0
        moved = np.maximum(ahead - rate * error[patterns].sum(axis=1), 0)
        paced = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, x, pace = moved + (pace - 1) / paced * (moved - x), moved, paced
    return x


def pack_best_fit(histogram: np.ndarray, capacity: int) -> Iterator[Group]:
    """Best-fit decreasing over counts per length; equal sequences stay one group."""
    open_groups: dict[int, list[Group]] = {}
    spaces: list[int] = []

    def put(space: int, group: Group) -> None:
        if space not in open_groups:
            open_groups[space] = []
            insort(spaces, space)
        open_groups[space].append(group)

    for length in range(capacity, 0, -1):
        left = int(histogram[length])
        while left:
            at = bisect_left(spaces, length)
            space = spaces[at] if at < len(spaces) else capacity
            fits = space // length
            many, held = open_groups[space].pop() if at < len(spaces) else (max(1, left // fits), [])
            if at < len(spaces) and not open_groups[space]:
                del open_groups[space], spaces[at]
            used, copies = (min(many, left // fits), fits) if left >= fits else (1, left)
            if many > used:
                put(space, (many - used, held))
            put(space - copies * length, (used, [*held, (length, copies)]))
            left -= used * copies
    for groups in open_groups.values():
        yield from groups


def plan_sequences(histogram: np.ndarray, capacity: int) -> list[Group]:
    """Groups of equal sequences that together hold every document of the histogram.

    The fitted patterns are used in full, by half or not at all, whichever needs the
    fewest sequences once the rest is packed: they can take the lengths that would have
    filled the gaps beside long documents.
    """
    plans = _plans(histogram, capacity)
    return min(plans, key=lambda groups: sum(many for many, _ in groups))


def _plans(histogram: np.ndarray, capacity: int) -> Iterator[list[Group]]:
    lengths = np.flatnonzero(histogram[:capacity])
    lengths = lengths[lengths > 0]
    patterns = exact_patterns(lengths, capacity) if len(lengths) else np.zeros((0, 3), int)
    fitted = fit_repeats(patterns, histogram)
    for share in (1.0, 0.5, 0.0):
        left, groups = histogram.astype(np.int64), []
        repeats = np.floor(share * fitted).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            if not repeats[k]:
                break
            held = [(int(n), int(c)) for n, c in zip(*np.unique(patterns[k][patterns[k] > 0], return_counts=True))]
            many = min(int(repeats[k]), *(int(left[n]) // c for n, c in held))
            if many:
                groups.append((many, held))
                for n, c in held:
                    left[n] -= many * c
        yield [*groups, *pack_best_fit(left, capacity)]


def place_table(groups: Iterable[Group]) -> pd.DataFrame:
    """Per length and group: the first rank it takes, and where those documents go."""
    rows, sequence = [], 0
    for many, held in groups:
        offset = 0
        for length, copies in held:
            rows.append((length, copies, many * copies, sequence, offset))
            offset += length * copies
        sequence += many
    table = pd.DataFrame(rows, columns=["length", "copies", "places", "sequence", "offset"], dtype="int64")
    table = table.sort_values(["length", "sequence"], kind="stable", ignore_index=True)
    table["first_rank"] = table.groupby("length")["places"].cumsum() - table["places"]
    return table


def with_rank(rows: DataFrame, key: str, order: list[str], parts: int) -> DataFrame:
    """Add ``rank``, from 0, among the rows of each ``key``.

    Rows are numbered within ``parts`` hashed parts of each key, and each part starts
    where the ones before it end. ``order`` names the columns that tell rows apart.
    """
    parted = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    own = F.row_number().over(Window.partitionBy(key, "part").orderBy(*order)) - 1
    sizes = parted.groupBy(key, "part").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy(key).orderBy("part")) - F.col("size")
    starts = sizes.select(key, "part", before.alias("before"))
    ranked = parted.withColumn("own", own).join(starts, [key, "part"])
    return ranked.withColumn("rank", F.col("before") + F.col("own")).drop("own", "before", "part")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack every row of ``documents`` into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. An empty table gives no rows; rows with equal or null ids are packed each on
    its own. Texts may be of any length: each is cut into pieces that fit.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "packing")
    cut = documents.select("doc_id", token_pieces(F.col("text"), tokenizer, capacity).alias("cut"))
    cut.select("doc_id", F.inline("cut")).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    histogram = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row per length at most
        histogram[row["length"]] = row["count"]
    places = place_table(plan_sequences(histogram, capacity))
    first = {n: g for n, g in places.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def placed(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"sequence_id": 0, "offset": 0}, index=lengths.index, dtype="int64")
        for length, rank in ranks.groupby(lengths):
            own = first[length]
            at = np.searchsorted(own["first_rank"].to_numpy(), rank.to_numpy(), side="right") - 1
            row = own.iloc[at]
            nth = rank.to_numpy() - row["first_rank"].to_numpy()
            copies = row["copies"].to_numpy()
            out.loc[rank.index, "sequence_id"] = row["sequence"].to_numpy() + nth // copies
            out.loc[rank.index, "offset"] = row["offset"].to_numpy() + nth % copies * length
        return out

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = with_rank(pieces, "length", ["doc_id", "piece", "ids_crc32"], parts)
    return ranked.withColumn("place", placed("length", "rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"
    )
