"""Near-duplicate documents by b-bit MinHash.

Each document's set of word shingles gets minima under many hash functions.
Bands of full minima propose candidates; of each minimum only the low bits are
kept, packed, and comparing two packed signatures with bit counts estimates
the similarity once the matches expected by chance are taken off. Pairs whose
estimate is near the threshold or above are confirmed on the full sets.

Identical sets collapse first. In a large bucket, members are confirmed
against a central one; only then, and only between documents still apart, are
other pairs of it considered. No link is given up: a pair is skipped if both
documents are already connected or the estimate rules the link out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log1p, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.llm.arrays import NON_BLANK, TextSlice, gram_hashes, mix, rolling_sums, span_hashes, text_slices, words_of
from docmirror.llm.components import connected_components
from docmirror.llm.documents import keyed, read, written
from docmirror.llm.membership import Members, members_of, picked
from docmirror.llm.repeats import Entries, partition_count, repeated_places

SHINGLE_WORDS = 5
#: Minima of a signature, and the low bits kept of each.
MINIMA = 512
LOW_BITS = 4
#: Minima of a band, and how often a pair at the threshold may share no band at all.
BAND_MINIMA, MISSED = 4, 2.5e-8
#: Estimates this many standard errors below the threshold rule a link out.
STANDARD_ERRORS = 5.2
#: Buckets up to this size have all their pairs considered at once.
SMALL_BUCKET = 32
#: Larger buckets are split into blocks of about this many members, and blocks meet in pairs.
BLOCK = 2048
#: Bytes of shingle sets that a task holds to compare others with.
HELD_BYTES = 1 << 24

_RANDOM = np.random.default_rng(85)
_FACTORS = _RANDOM.integers(0, 1 << 63, MINIMA, dtype=np.uint64) * 2 + 1
_SHIFTS = _RANDOM.integers(0, 1 << 63, MINIMA, dtype=np.uint64)
_LOWEST_OF_EACH = np.uint64(sum(1 << at for at in range(0, 64, LOW_BITS)))


def shingle_sets(part: TextSlice) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every row, in order; a short row is one shingle."""
    words = words_of(part, NON_BLANK, lower=True)
    grams = gram_hashes(words.hashes, SHINGLE_WORDS)
    sums = rolling_sums(words.hashes)
    for first, last in zip(words.offsets[:-1], words.offsets[1:], strict=True):
        if last - first >= SHINGLE_WORDS:
            yield np.unique(grams[first : last - SHINGLE_WORDS + 1])
        elif last > first:
            yield span_hashes(sums, np.array([first]), np.array([last]))
        else:
            yield np.zeros(0, dtype=np.uint64)


def minima_of(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 128):
        values = shingles[at : at + 128, None] * _FACTORS
        values += _SHIFTS
        np.minimum(least, values.min(axis=0), out=least)
    return least


def packed_bits(minima: np.ndarray) -> np.ndarray:
    """The low bits of every minimum, side by side in 64-bit words."""
    per_word = 64 // LOW_BITS
    low = (mix(minima) & np.uint64((1 << LOW_BITS) - 1)).reshape(-1, per_word)
    return np.bitwise_or.reduce(low << (np.arange(per_word, dtype=np.uint64) * np.uint64(LOW_BITS)), axis=1)


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to many, corrected for chance matches."""
    differ = many ^ one
    spread = differ.copy()
    for shift in range(1, LOW_BITS):
        spread |= differ >> np.uint64(shift)
    equal = 1 - np.bitwise_count(spread & _LOWEST_OF_EACH).sum(axis=1) / MINIMA
    chance = 2.0**-LOW_BITS
    return (equal - chance) / (1 - chance)


def band_count(threshold: float) -> int:
    """Bands that a pair at the threshold needs to share one almost surely: 24 at 0.85, 34 at 0.8."""
    return min(ceil(log(MISSED) / log1p(-(threshold**BAND_MINIMA))), MINIMA // BAND_MINIMA) if threshold < 1 else 1


def margin(threshold: float) -> float:
    """How far an estimate may fall below the threshold by chance."""
    chance = 2.0**-LOW_BITS
    equal = chance + (1 - chance) * threshold
    return STANDARD_ERRORS * sqrt(equal * (1 - equal) / MINIMA) / (1 - chance)


def _sign(count: int):
    """Set size, fingerprint, signature and ``count`` bands of each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                sizes, marks, signatures, bands = [], [], [], []
                for shingles in shingle_sets(part):
                    sizes.append(len(shingles))
                    marks.append(np.append(mix(shingles ^ np.uint64(1)).sum(dtype=np.uint64), shingles.sum(dtype=np.uint64)).tobytes())
                    minima = minima_of(shingles)
                    signatures.append(packed_bits(minima).tobytes())
                    rows = minima[: count * BAND_MINIMA].reshape(count, BAND_MINIMA)
                    bands.append(mix((rows * _FACTORS[:BAND_MINIMA]).sum(axis=1, dtype=np.uint64) + np.arange(count, dtype=np.uint64)).tobytes())
                own = batch.slice(part.first_row, part.rows)
                yield pa.record_batch(
                    [own.column("key"), own.column("id"), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()), pa.array(signatures, pa.binary()), pa.array(bands, pa.binary())],
                    names=["key", "id", "size", "mark", "signature", "bands"],
                )

    return sign


def _band_entries(batch: pa.RecordBatch) -> Iterator[Entries]:
    hashes = np.frombuffer(b"".join(batch.column("bands").to_pylist()), dtype=np.uint64)
    keys = batch.column("id").to_numpy()
    count = len(hashes) // max(len(keys), 1)
    yield hashes, np.repeat(keys, count), np.tile(np.arange(count), len(keys))


def _explode_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [np.frombuffer(cell, dtype=np.int32) for cell in batch.column("places").to_pylist()]
        buckets = [np.frombuffer(cell, dtype=np.int64)[p] for cell, p in zip(batch.column("bands").to_pylist(), places, strict=True)]
        rows = pa.array(np.repeat(np.arange(len(places)), [len(p) for p in places]))
        if len(rows):
            short = np.frombuffer(b"".join(batch.column("bands").to_pylist()), dtype=np.uint64).astype(np.uint32)
            marks = pa.array([row.tobytes() for row in short.reshape(len(places), -1)], pa.binary())
            yield pa.record_batch(
                [pa.array(np.concatenate(buckets)), *(batch.column(name).take(rows) for name in ("id", "size", "signature")), marks.take(rows)],
                names=["bucket", "id", "size", "signature", "bands"],
            )


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of one bucket and block pair at a time, from batches sorted by them."""
    rest: list[pa.RecordBatch] = []

    def cut(table: pa.Table, last: bool) -> Iterator[pa.Table]:
        marks = [table.column(name).to_numpy() for name in ("bucket", "left", "right")]
        heads = np.flatnonzero(np.append(True, np.logical_or.reduce([m[1:] != m[:-1] for m in marks])))
        ends = np.append(heads[1:], table.num_rows)
        for head, end in zip(heads if last else heads[:-1], ends, strict=False):
            if end - head > 1:
                yield table.slice(head, end - head)
        rest[:] = [] if last else table.slice(heads[-1]).to_batches()

    for batch in batches:
        if batch.num_rows:
            rest.append(batch)
            if sum(b.num_rows for b in rest) >= 2 * rest[0].num_rows or len(rest) == 1:
                yield from cut(pa.Table.from_batches(rest).combine_chunks(), last=False)
    if rest:
        yield from cut(pa.Table.from_batches(rest).combine_chunks(), last=True)


def _pairs(threshold: float, central: bool):
    """Candidate pairs of each group.

    With ``central``, all pairs of small groups and, in others, each member
    with the most typical one. Without, the pairs of larger groups whose
    members are in different components.
    """

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            ids, sizes = group.column("id").to_numpy(), group.column("size").to_numpy()
            labels, blocks = group.column("component").to_numpy(), group.column("block").to_numpy()
            bits = np.frombuffer(b"".join(group.column("signature").to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
            bands = np.frombuffer(b"".join(group.column("bands").to_pylist()), dtype=np.uint32).reshape(len(ids), -1)
            own = np.uint32(group.column("bucket")[0].as_py() & 0xFFFFFFFF)
            apart = group.column("left")[0].as_py() != group.column("right")[0].as_py()
            small = len(ids) <= SMALL_BUCKET and not apart
            if small and not central:
                continue
            ones, others, typical = [], [], None
            if central and not small:
                step = max(len(ids) // 64, 1)
                typical = [int(np.argmax(sum(estimated_similarity(bits[i], bits) for i in range(0, len(ids), step))))]
                turns = typical
            else:
                turns = range(len(ids))
            for i in turns:
                rest = np.arange(len(ids)) if central and not small else np.arange(i + 1, len(ids))
                rest = rest[(ids[rest] != ids[i]) & (np.minimum(sizes[rest], sizes[i]) >= threshold * np.maximum(sizes[rest], sizes[i]))]
                if not central:
                    rest = rest[labels[rest] != labels[i]]
                if apart:
                    rest = rest[blocks[rest] != blocks[i]]
                if len(rest) and turns is not typical:
                    # the other buckets that hold the pair leave it to the first
                    first = (bands[rest] == bands[i]).argmax(axis=1)
                    rest = rest[bands[i][first] == own]
                if len(rest):
                    rest = rest[estimated_similarity(bits[i], bits[rest]) >= threshold - margin(threshold)]
                ones.append(np.full(len(rest), ids[i]))
                others.append(ids[rest])
            a, b = np.concatenate(ones), np.concatenate(others)
            if len(a):
                yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return propose


def _full(cell: pa.Buffer) -> np.ndarray:
    return np.frombuffer(cell, dtype=np.uint64)


def _brief(cell: pa.Buffer) -> np.ndarray:
    """Short hashes told apart by their turn, so that repeated ones count as often as both sets hold them."""
    short = np.frombuffer(cell, dtype=np.uint16)
    turns = np.arange(len(short)) - np.searchsorted(short, short)
    return (short.astype(np.uint64) << np.uint64(32)) | turns.astype(np.uint64)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, brief: bool = False) -> DataFrame:
    """The pairs whose sets are similar enough, on full hashes or, if ``brief``, on short ones.

    Short hashes never make two sets look less alike than they are, so they
    only rule pairs out. A task holds a bounded part of the sets and reads
    past it those they are to be compared with; such a set goes once to each
    part with partners of it, however many these are.
    """
    column, hashes = ("brief", _brief) if brief else ("shingles", _full)
    size = sets.agg(F.coalesce(F.sum(F.length(column)), F.lit(0))).first()[0]
    parts = max(-(-size // HELD_BYTES), partition_count(pairs) // 8, 1)
    part = F.pmod(F.xxhash64("b"), F.lit(parts)).cast("int").alias("part")
    asked = pairs.distinct().groupBy(F.col("a").alias("id"), part).agg(F.collect_list("b").alias("others"))
    asked = asked.join(sets.select("id", F.col(column).alias("cell")), "id").withColumn("asks", F.lit(True))
    held = sets.select(F.col("id").alias("b"), F.col(column).alias("cell")).select(part, F.col("b").alias("id"), "cell", F.lit(False).alias("asks"))
    met = held.unionByName(asked, allowMissingColumns=True).repartitionById(int(parts), "part").sortWithinPartitions("asks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, pa.Scalar] = {}
        for batch in batches:
            linked: list[tuple[int, int]] = []
            for a, cell, asks, partners in zip(*(batch.column(name) for name in ("id", "cell", "asks", "others")), strict=True):
                if not asks.as_py():
                    known[a.as_py()] = cell
                    continue
                one = hashes(cell.as_buffer())
                for b in partners.as_py():
                    both = np.sort(np.append(one, hashes(known[b].as_buffer())), kind="stable")
                    common = int((both[1:] == both[:-1]).sum())
                    if 100 * common >= percent * (len(both) - common):
                        linked.append((a.as_py(), b))
            if linked:
                yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*linked, strict=True)], names=["a", "b"])

    return met.mapInArrow(compare, "a long, b long")


def _sets_of(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets that ``pairs`` name, and few others."""
    return picked(sets, "id", members_of(pairs.select(F.explode(F.array("a", "b")))))


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` of their union.

    Words are runs of characters other than blanks, with A-Z in lower case. A
    document's set holds its distinct shingles of five words, or all its words
    as one shingle if there are fewer. Returns, for each row, its id,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is the row's own); other columns take no part.

    Ids are integers. Null and empty texts have empty sets and link with
    nothing. Rows that share an id count as one document, linked where any of
    them is. A row without id stays apart: its ``component_id`` is null and it
    is kept. An empty table gives an empty one.
    """
    source = keyed(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    columns = "key long, id long, size long, mark binary, signature binary, bands binary"
    signed = source.select("key", "id", "text").mapInArrow(_sign(band_count(percent / 100)), columns).checkpoint()
    distinct = (
        signed.where("size > 0 and id is not null")
        .groupBy("mark", "size")
        .agg(F.min("id").alias("id"), F.min_by("key", "id").alias("key"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
    )
    shared = repeated_places(distinct.select("id", "bands"), _band_entries).select(F.col("key").alias("id"), "places")
    members = (
        distinct.join(shared, "id")
        .select("id", "size", "signature", "bands", "places")
        .mapInArrow(_explode_bands, "bucket long, id long, size long, signature binary, bands binary")
        .checkpoint()
    )
    wanted = members_of(distinct.join(members.select("id").distinct(), "id").select("key"))
    sets = source.select("key", "id", "text").mapInArrow(_sets(wanted), "id long, shingles binary, brief binary").checkpoint()

    # a bucket too large for one task is met by pairs of its blocks
    crowded = written(members.groupBy("bucket").count().where(F.col("count") > BLOCK))
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK).cast("int")

    def placed(rows: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), blocks).cast("int")
        return rows.join(crowded, "bucket", "left").withColumns({"block": block, "left": block, "right": block, "blocks": blocks})

    def candidates(rows: DataFrame, central: bool) -> DataFrame:
        rows = rows.select("bucket", "id", "size", "signature", "bands", "component", "block", "left", "right")
        grouped = rows.repartition("bucket", "left", "right").sortWithinPartitions("bucket", "left", "right")
        return grouped.mapInArrow(_pairs(percent / 100, central), "a long, b long")

    links = _confirmed(candidates(placed(members).withColumn("component", F.col("id")), central=True), sets, percent)
    first = connected_components(links)

    def labelled(rows: DataFrame) -> DataFrame:
        return rows.join(first.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))

    # a bucket within one component has nothing left to link
    spread = labelled(members.select("bucket", "id")).groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    undecided = picked(members, "bucket", members_of(spread.where("low < high").select("bucket")))
    meeting = placed(labelled(undecided)).withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meeting = meeting.withColumns({"left": F.least("block", "meets"), "right": F.greatest("block", "meets")})
    # most of these are just too different, which short hashes tell for a quarter of the bytes
    likely = _confirmed(candidates(meeting, central=False), sets, percent, brief=True).checkpoint()
    more = _confirmed(likely, _sets_of(likely, sets), percent)

    alike = distinct.select("mark", "size", F.col("id").alias("b"))
    twins = signed.where("id is not null").join(alike, ["mark", "size"]).select(F.col("id").alias("a"), "b")
    reached = connected_components(first.toDF("a", "b").union(more).union(twins))
    return (
        signed.join(reached, F.col("id") == F.col("node"), "left")
        .withColumn("component_id", F.coalesce("component", "id"))
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id", F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))
    )


def _sets(wanted: Members):
    """Sets of the documents in ``wanted``, once for rows that repeat within a task."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            keys = batch.column("key").to_numpy()
            rows = [row for row in np.flatnonzero(wanted.holds(keys)) if keys[row] not in done and not done.add(keys[row])]
            batch = batch.take(pa.array(rows, pa.int64()))
            for part in text_slices(batch.column("text"), limit=1 << 18):
                sets = list(shingle_sets(part))
                columns = [[s.tobytes() for s in sets], [np.sort(mix(s).astype(np.uint16)).tobytes() for s in sets]]
                ids = batch.column("id").slice(part.first_row, part.rows)
                yield pa.record_batch([ids, *(pa.array(column, pa.binary()) for column in columns)], names=["id", "shingles", "brief"])

    return shingle


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of each document, by five-word shingles overlapping 85 percent or more."""
    return near_duplicates(read(spark, folder, "documents").select("doc_id", "text"))
