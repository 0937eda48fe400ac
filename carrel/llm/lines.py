"""Line dedup: lines that occur again, exactly or with a few edits.

Lines within ``edits`` byte edits of each other are found with a segment-partition
join.  A line is split into ``edits`` + 1 segments of nearly equal length; of two close
lines, at least one segment of the shorter stands in the longer, at most ``edits``
places away.  So every line looks up its own segments and the few substrings at which a
segment of an equally long or slightly shorter line could stand.  Lines that meet
there are compared by a bit-parallel edit distance on the diagonals within reach: first
each with one line of its place, then what is still apart.  For one edit, the latter are
matched by what is left of a line around a gap, so templates with changing numbers
cost no pairs.  With more edits allowed, lines must also agree in a part of a bitmap: it
holds the parity of each pair of neighbouring bytes, of which an edit changes four at most,
so of 4 * edits + 1 parts, one is the same in close lines.  Thus a common segment is split
by what else stands in its lines, and only pairs whose bitmaps are close are compared.

Most long lines are close to no other.  They are sorted out first: close lines share one of
a few passages, picked by their content, or the words of their first or last half.

From ``grow_from`` bytes on, the edits allowed grow with the length of the shorter
line: by one there, and by one more each time the length doubles.  Then lines of
``near_words`` words or more are close, too, if one word was replaced, added or left
out, however long it is.  Those are matched around gaps in their words, without pairs.

Close lines and chains of them form a class.  The first line of a class, by document
id and place, stays; the others are removed.  With ``spread`` above 0, documents that have
more than that share of their lines in common count as copies, and a line that stays in
one of them stays once in each.  So copied documents remain alike, while lines that are
spread over other documents are removed from them, too, whatever stands around.

Lines under ``near_bytes`` bytes match only when equal.  Lines without a word are never
removed.  Null and empty texts have no lines to remove.  Repeated rows are later copies
of the first.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm.bytesets import IN_WORD, SpanHasher, mix, text_chunks, word_spans
from carrel.llm.components import connected_components
from carrel.llm.marks import mark_frequent
from carrel.llm.staging import settled, stage
from carrel.sources.tables import load_table


#: Length of the bitmaps that tell lines with a common segment apart.
PARITY_BITS = 512
#: Bytes of a passage by which long lines are sorted out before they make segments.
PASSAGE = 20
#: Lines that meet in one segment and are compared without splitting them by their bitmaps.
FEW = 16


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every line, empty ones included."""
    breaks = np.flatnonzero(data == 10)
    text = np.searchsorted(offsets, breaks, side="right") - 1
    starts = np.concatenate([offsets[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(offsets) - 1), text])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    # a line ends where the next one of its text begins, less the break, or with the text
    ends = np.append(starts[1:] - 1, len(data))
    last = np.append(owner[1:] != owner[:-1], True)
    return starts, np.where(last, offsets[owner + 1], ends), owner


def segment_keys(hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray, edits: int):
    """Yield (numbers of lines, keys): the segments of each line, and the substrings where a
    line up to ``edits`` bytes shorter could have one."""
    numbers, length = np.arange(len(starts)), ends - starts
    for shorter in range(edits + 1):
        whole = length - shorter
        size = whole // (edits + 1)
        longer = whole - size * (edits + 1)  # so many segments, the last ones, have a byte more
        for nth in range(edits + 1):
            extra = np.maximum(nth - (edits + 1 - longer), 0)
            begin, width = nth * size + extra, size + (nth >= edits + 1 - longer)
            right = edits - nth  # edits that may lie after this segment
            for move in range(-edits, edits + 1):
                if abs(move) <= nth and abs(move - shorter) <= right or (shorter == 0 and move == 0):
                    at = begin + move
                    fits = (at >= 0) & (at + width <= length) & (size > 0)
                    own = numbers[fits]
                    keys = hasher.spans(starts[own] + at[fits], starts[own] + at[fits] + width[fits])
                    yield own, mix(keys + whole[fits].astype(np.uint64) * np.uint64(64) + np.uint64(nth))


def gap_keys(hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray, step: int):
    """Yield (numbers of lines, keys): each line around a gap at every ``step`` places.

    Lines one edit apart share a key.  With a step of 1 the gap holds only the edited
    byte, or nothing in the shorter line, so lines that share a key are one edit apart."""
    length = ends - starts
    for shorter in (0, 1):
        whole = length - shorter
        gaps = np.maximum(whole // step + 1, 0)
        own = np.repeat(np.arange(len(starts)), gaps)
        at = (np.arange(len(own)) - np.repeat(np.cumsum(gaps) - gaps, gaps)) * step
        after = np.minimum(at + (step if step > 1 else 0), whole[own]) + shorter
        before = hasher.spans(starts[own], starts[own] + at)
        yield own, mix(mix(before + at.astype(np.uint64)) + mix(hasher.spans(starts[own] + after, ends[own]) + whole[own].astype(np.uint64)))


def allowed_edits(length: np.ndarray, edits: int, grow_from: int | None) -> np.ndarray:
    """How many edits a line of each length may be away from a longer one."""
    if grow_from is None:
        return np.full(len(length), edits)
    return edits + np.searchsorted(grow_from << np.arange(32), length, side="right")


def growing_segment_keys(hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray, edits: int, grow_from: int | None):
    """The ``segment_keys`` of lines whose allowed edits depend on their length."""
    length = ends - starts
    most = allowed_edits(length, edits, grow_from)
    for allowed in range(edits, int(most.max(initial=edits)) + 1):
        # a longer line also looks for those that are short enough to be allowed less
        own = np.flatnonzero((most >= allowed) & (allowed_edits(length - allowed, edits, grow_from) <= allowed))
        for numbers, keys in segment_keys(hasher, starts[own], ends[own], allowed):
            yield own[numbers], keys


def passage_keys(hasher: SpanHasher, offsets: np.ndarray, edits: int, near_bytes: int, grow_from: int | None):
    """Yield (numbers of lines, keys): a few passages of each line, of which close lines share one.
    Lines too short for that come with the key 0.  The lines follow each other by length.

    Edits leave a stretch of the shorter line whole, at least its length divided by their
    number plus one.  Of all passages that begin in a window, each line picks the one with the
    smallest hash; where the window lies in that stretch, close lines pick the same.  A key
    also tells roughly where the passage stands and how long the line is."""
    length = np.diff(offsets)
    shortest = length - allowed_edits(length, edits, grow_from)
    steps = np.concatenate([low * 2.0 ** (np.arange(64) / 2) for low in (max(near_bytes, 1), grow_from) if low])
    steps = np.unique(steps[(steps >= near_bytes) & (steps <= 2 * length.max(initial=0) + near_bytes)].astype(np.int64))
    for nth, (step, reach) in enumerate(zip(steps[:-1], allowed_edits(steps, edits, grow_from))):
        low, high = np.searchsorted(length, step), np.searchsorted(shortest, steps[nth + 1])
        window = int(step // (reach + 1)) - PASSAGE + 1
        if low >= high:
            continue
        if window < 8:
            yield np.arange(low, high), np.zeros(high - low, np.uint64)
            continue
        least, size = hasher.passages(PASSAGE, offsets[low], offsets[high]), 1
        while 2 * size <= window:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        least = np.minimum(least[:len(least) - window + size], least[window - size:])
        starts = offsets[low:high] - offsets[low]
        fresh = np.ones(len(least), bool)
        np.not_equal(least[1:], least[:-1], out=fresh[1:])
        fresh[starts] = True
        at = np.flatnonzero(fresh)
        line = np.repeat(np.arange(high - low), np.diff(np.searchsorted(at, np.append(starts, len(least)))))
        whole = at + window + PASSAGE - 1 <= starts[line] + length[low:high][line]
        line, picked = line[whole], least[at[whole]]
        place, size, grain = (picked & np.uint64(0xFFFFFFFF)).astype(np.int64) - starts[line], length[low:high][line], 16 * int(reach)
        for later in (0, reach):
            for longer in (0, reach):
                where, long = (place + later) // grain, (size + longer) // grain
                new = np.flatnonzero(((where != place // grain) | (later == 0)) & ((long != size // grain) | (longer == 0)))
                keys = mix((picked[new] >> np.uint64(32)) + (where[new].astype(np.uint64) << np.uint64(32)))
                yield low + line[new], mix(keys + long[new].astype(np.uint64) * np.uint64(64) + np.uint64(nth)) | np.uint64(1)


def half_keys(words: SpanHasher, first: np.ndarray, last: np.ndarray, near_words: int):
    """Yield (numbers of lines, keys): the words of the first and of the last half of each line.
    Lines with one word replaced, added or left out share one."""
    count = last - first
    for fewer in (0, 1):
        own = np.flatnonzero((count - fewer >= near_words) & ((fewer == 0) | (count % 2 == 0)))
        half = (count[own] - fewer) // 2
        for side, start in enumerate((first[own], last[own] - half)):
            yield own, mix(words.spans(start, start + half) + half.astype(np.uint64) * np.uint64(2) + np.uint64(side)) | np.uint64(1)


def pair_parity(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each line ``PARITY_BITS`` flags: whether pairs of neighbouring bytes with that hash
    stand in it an odd number of times.  An edit flips four flags at most."""
    line = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = np.flatnonzero(line[1:] == line[:-1])
    pairs = data[inside].astype(np.uint64) << np.uint64(8) | data[inside + 1].astype(np.uint64)
    bit = (mix(pairs) % np.uint64(PARITY_BITS)).astype(np.int64)
    counts = np.bincount(line[inside] * PARITY_BITS + bit, minlength=(len(offsets) - 1) * PARITY_BITS)
    return (counts & 1).astype(bool).reshape(-1, PARITY_BITS)


def parity_parts(flags: np.ndarray, edits: int) -> np.ndarray:
    """A hash of each of the 4 * ``edits`` + 1 parts of each line's flags."""
    parts = min(4 * edits + 1, PARITY_BITS)
    weights = mix(np.arange(1, PARITY_BITS + 1, dtype=np.uint64))
    sums = np.add.reduceat(np.where(flags, weights, np.uint64(0)), np.arange(parts) * PARITY_BITS // parts, axis=1)
    return mix(sums + np.arange(parts, dtype=np.uint64) + np.uint64(edits << 16))


def line_words(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               near_words: int, hasher: SpanHasher | None = None) -> tuple[SpanHasher, np.ndarray, np.ndarray, np.ndarray]:
    """A hasher of word sequences; the numbers of the lines with ``near_words`` words or
    more, and where their words start and end in it."""
    first, last, _ = word_spans(data, offsets)
    low, high = np.searchsorted(first, starts), np.searchsorted(first, ends)
    own = np.flatnonzero(high - low >= near_words)
    return SpanHasher.of_values((hasher or SpanHasher(data)).spans(first, last)), own, low[own], high[own]


def within_edits(left: list[bytes], right: list[bytes], edits: int) -> np.ndarray:
    """Whether each pair is at most ``edits`` insertions, deletions and substitutions apart.

    Bit d of ``reach[e]`` says: with e edits, the first j bytes of the right string turn
    into the first j + d - edits of the left one.  All pairs advance together."""
    n = len(left)
    sizes = np.array([[len(a), len(b)] for a, b in zip(left, right)]).reshape(n, 2)
    steps = int(sizes[:, 1].max(initial=0))
    one = np.zeros((n, steps + 2 * edits + 1), np.int16)
    two = np.zeros((n, steps), np.int16)
    for i, (a, b) in enumerate(zip(left, right)):
        a = a[:steps + edits + 1]
        one[i, edits:edits + len(a)] = np.frombuffer(a, np.uint8).astype(np.int16) + 1
        two[i, :len(b)] = np.frombuffer(b, np.uint8).astype(np.int16) + 1
    band = (1 << (2 * edits + 1)) - 1
    reach = [np.full(n, ((1 << (e + 1)) - 1) << edits, np.int64) for e in range(edits + 1)]
    goal = np.int64(1) << np.clip(sizes[:, 0] - sizes[:, 1] + edits, 0, 62)
    close = np.zeros(n, bool)
    for j in range(steps + 1):
        done = sizes[:, 1] == j
        close |= done & (reach[edits] & goal & band > 0)
        if j == steps:
            break
        equal = np.zeros(n, np.int64)
        for d in range(2 * edits + 1):
            equal |= (one[:, j + d] == two[:, j]).astype(np.int64) << d
        new = [reach[0] & equal]
        for e in range(1, edits + 1):
            new.append((reach[e] & equal | reach[e - 1] | reach[e - 1] >> 1 | new[e - 1] << 1) & band)
        reach = new
    return close & (np.abs(sizes[:, 0] - sizes[:, 1]) <= edits)


@settled("candidates")
def lines_with_likeness(texts: DataFrame, edits: int, near_bytes: int, grow_from: int | None, near_words: int) -> DataFrame:
    """The different lines (``line``, their hash, and ``body``) without most of those that no other is close to."""

    def lines_of(batches):
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0), limit=1 << 20):
                starts, ends, _ = line_spans(data, offsets)
                long = ends - starts >= near_bytes
                lines, first = np.unique(SpanHasher(data).spans(starts[long], ends[long]), return_index=True)
                body = [data[a:b].tobytes() for a, b in zip(starts[long][first], ends[long][first])]
                yield pa.RecordBatch.from_arrays([pa.array(lines.view(np.int64)), pa.array(body, pa.binary())], ["line", "body"])

    def by_length(batch):
        return batch.take(pa.array(np.argsort(pc.binary_length(batch.column(1)).to_numpy(), kind="stable")))

    def keys_of(bodies):
        for low, _, data, offsets in text_chunks(bodies, limit=1 << 18):
            hasher = SpanHasher(data)
            for own, keys in passage_keys(hasher, offsets, edits, near_bytes, grow_from):
                yield low + own, keys
            if grow_from is not None:
                words, worded, first, last = line_words(data, offsets, offsets[:-1], offsets[1:], near_words, hasher)
                for own, keys in half_keys(words, first, last, near_words):
                    yield low + worded[own], keys

    distinct = stage(texts.mapInArrow(lines_of, "line bigint, body binary").groupBy("line").agg(F.first("body").alias("body")), "distinct-lines")
    marks = texts.sparkSession.sparkContext.broadcast(mark_frequent(distinct, lambda batch: (keys[keys != 0] for _, keys in keys_of(by_length(batch).column(1))), 2, bits=28))

    def alike(batches):
        for batch in map(by_length, batches):
            found = np.zeros(batch.num_rows, bool)
            for own, keys in keys_of(batch.column(1)):
                found[own[(keys == 0) | marks.value.has(keys)]] = True
            yield batch.filter(pa.array(found))

    return distinct.mapInArrow(alike, "line bigint, body binary")


@settled("line-classes")
def close_lines(texts: DataFrame, edits: int, near_bytes: int, grow_from: int | None = None, near_words: int = 8) -> DataFrame:
    """Classes of different lines that are close: ``node`` (a line's hash), ``component``."""

    def keys_of(batch):
        """Keys of a batch of lines, and the row of each.  Odd keys are lines around a gap of several words."""
        for low, _, data, offsets in text_chunks(batch.column(1), limit=1 << 20):
            starts, ends, hasher = offsets[:-1], offsets[1:], SpanHasher(data)
            found = [(own, keys & ~np.uint64(1)) for own, keys in growing_segment_keys(hasher, starts, ends, edits, grow_from)]
            if grow_from is not None:
                words, worded, first, last = line_words(data, offsets, starts, ends, near_words, hasher)
                found += [(worded[own], keys | np.uint64(1)) for own, keys in gap_keys(words, first, last, near_words // 2)]
            if found:
                yield low + np.concatenate([own for own, _ in found]), np.concatenate([keys for _, keys in found])

    # Most keys belong to one line alone; so only their first bits are sent, and whole keys only
    # where two lines may share them.
    distinct = lines_with_likeness(texts, edits, near_bytes, grow_from, near_words)
    marks = texts.sparkSession.sparkContext.broadcast(mark_frequent(distinct, lambda batch: (keys for _, keys in keys_of(batch)), 2))

    def shared_keys(batches):
        for batch in batches:
            for own, keys in keys_of(batch):
                shared = marks.value.has(keys)
                yield pa.RecordBatch.from_arrays([pa.array(keys[shared].view(np.int64)), batch.column(0).take(pa.array(own[shared]))], ["key", "line"])

    keys = stage(distinct.mapInArrow(shared_keys, "key bigint, line bigint"), "segments")
    meeting = keys.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low < high")
    every = stage(keys.join(meeting.select("key", "low"), "key").distinct(), "meeting")
    met, worded = every.where("key & 1 = 0"), every.where("key & 1 = 1").select("line").distinct()
    size = F.length("body")
    most = F.lit(edits)
    for doubled in range(32 if grow_from is not None else 0):
        most = most + F.when(size >= F.lit(grow_from << doubled), 1).otherwise(0)
    bodies = stage(distinct.join(every.select("line").distinct(), "line").select("line", "body", most.alias("edits"), size.alias("size")), "bodies")

    def compare(batches):
        for batch in batches:
            flags = [[np.packbits(pair_parity(data, offsets), axis=1) for _, _, data, offsets in text_chunks(batch.column(side), limit=1 << 18)]
                     for side in (2, 3)]
            if not flags[0]:
                continue
            flipped = np.bitwise_count(np.concatenate(flags[0]) ^ np.concatenate(flags[1])).sum(axis=1)
            batch = batch.filter(pa.array(flipped <= 4 * batch.column(4).to_numpy()))
            pairs = sorted(zip(*(batch.column(i).to_pylist() for i in range(5))), key=lambda p: (p[4], len(p[3])))
            low = 0
            while low < len(pairs):
                allowed = pairs[low][4]
                same = bisect_right(pairs, allowed, low, min(low + 2000, len(pairs)), key=lambda p: p[4])
                high = low + max(1, min(same - low, 4_000_000 // (len(pairs[same - 1][3]) + 1)))
                part = pairs[low:high]
                kept = within_edits([p[2] for p in part], [p[3] for p in part], allowed)
                found = [p[:2] for p, k in zip(part, kept) if k]
                yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64())], ["a", "b"])
                low = high

    def verified(pairs: DataFrame) -> DataFrame:
        one = bodies.select(F.col("line").alias("a"), F.col("body").alias("left"), F.col("size").alias("size_a"), F.col("edits").alias("edits_a"))
        two = bodies.select(F.col("line").alias("b"), F.col("body").alias("right"), F.col("size").alias("size_b"), F.col("edits").alias("edits_b"))
        return (pairs.join(one, "a").join(two, "b").withColumn("edits", F.least("edits_a", "edits_b"))
                .where(F.abs(F.col("size_a") - F.col("size_b")) <= F.col("edits")).select("a", "b", "left", "right", "edits").mapInArrow(compare, "a bigint, b bigint"))

    # first each line with the first one it meets, then only what is still apart
    links = verified(met.select(F.col("line").alias("a"), F.col("low").alias("b")).where("a != b").distinct())
    if grow_from is not None:
        links = links.unionByName(_around_gaps(bodies, worded, (1,), near_words))
    links = stage(links, "close")
    known = connected_components(links)
    apart = (met.select("key", "line").join(known.withColumnRenamed("node", "line"), "line", "left")
             .withColumn("component", F.coalesce("component", "line")).join(bodies.select("line", "size", "edits"), "line"))
    several = (apart.groupBy("key").agg(F.min("component").alias("one"), F.max("component").alias("other"), F.count("*").alias("n"))
               .where("one < other").select("key", "n"))
    if edits == 1 and grow_from is None:
        return connected_components(links.unionByName(_around_gaps(bodies, apart.join(several, "key").select("line").distinct())))
    apart = stage(apart.join(several, "key"), "apart")

    def bitmaps(batches):
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column(1), limit=1 << 18):
                flags, length = pair_parity(data, offsets), np.diff(offsets)
                words = np.packbits(flags, axis=1, bitorder="little").view(np.int64)
                most = allowed_edits(length, edits, grow_from)
                for allowed in range(edits, int(most.max(initial=edits)) + 1):
                    own = np.flatnonzero((most >= allowed) & (allowed_edits(length - allowed, edits, grow_from) <= allowed))
                    parts = parity_parts(flags[own], allowed).view(np.int64)
                    lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * v.shape[1], pa.int32()), pa.array(v.ravel()))
                             for v in (words[own], parts)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(own + low)), *lists], ["line", "parity", "parts"])

    marked = stage(bodies.select("line", "body").join(apart.select("line").distinct(), "line")
                   .mapInArrow(bitmaps, "line bigint, parity array<bigint>, parts array<bigint>"), "bitmaps")
    parts = marked.select("line", F.explode("parts").alias("part"))
    split = stage(apart.where(F.col("n") > FEW).join(parts, "line").withColumn("key", F.xxhash64("key", "part")).drop("part")
                  .unionByName(apart.where(F.col("n") <= FEW)).drop("n"), "split")
    several = split.groupBy("key").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one < other").select("key")
    split = stage(split.join(several, "key").join(marked.select("line", "parity").dropDuplicates(["line"]), "line"), "split")
    reach = F.least("a.edits", "b.edits")
    flipped = sum((F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    rest = (split.alias("a").join(split.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component"))
                                  & (F.abs(F.col("a.size") - F.col("b.size")) <= reach) & (flipped <= 4 * reach))
            .select(F.col("a.line").alias("a"), F.col("b.line").alias("b")).distinct())
    return connected_components(links.unionByName(verified(rest)))


@settled("around-gaps")
def _around_gaps(bodies: DataFrame, lines: DataFrame, steps: tuple[int, ...] = (32, 1), near_words: int = 0) -> DataFrame:
    """Links (``a``, ``b``) that join those of the ``lines`` that are one edit apart, or one
    word if ``near_words`` is given.  Wide gaps first leave out lines that have no partner."""
    for step in steps:

        def keys_of(batches, step=step):
            for batch in batches:
                for low, _, data, offsets in text_chunks(batch.column(1), limit=1 << 16):
                    if near_words:
                        hasher, chosen, starts, ends = line_words(data, offsets, offsets[:-1], offsets[1:], near_words)
                    else:
                        hasher, chosen, starts, ends = SpanHasher(data), np.arange(len(offsets) - 1), offsets[:-1], offsets[1:]
                    for own, keys in gap_keys(hasher, starts, ends, step):
                        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(chosen[own] + low)), pa.array(keys.view(np.int64))], ["line", "key"])

        keys = stage(bodies.select("line", "body").join(lines, "line").mapInArrow(keys_of, "line bigint, key bigint"), "gaps")
        shared = keys.groupBy("key").agg(F.min("line").alias("first"), F.max("line").alias("last")).where("first < last")
        met = keys.join(shared.select("key", "first"), "key")
        lines = met.select("line").distinct()
    return met.where("line != first").select(F.col("line").alias("a"), F.col("first").alias("b")).distinct()


@settled("copies")
def _copied_documents(places: DataFrame, classes: DataFrame, share: float) -> DataFrame:
    """Groups of documents (``node``, ``component``) with more than ``share`` of their different
    lines in common.  Each is compared with those in which its lines stand first; of
    copies, the lines that no other document has lead to the first copy."""
    sets = stage(places.groupBy("row").agg(F.collect_set("class").alias("lines")).withColumn("n", F.size("lines")), "sets")
    pairs = (places.select("row", "class").distinct().join(classes, "class").where("row != origin")
             .select(F.col("row").alias("a"), F.col("origin").alias("b")).distinct())
    sizes = [sets.select(F.col("row").alias(side), F.col("n").alias(f"n_{side}")) for side in "ab"]
    even = stage(pairs.join(sizes[0], "a").join(sizes[1], "b").withColumn("least", share * F.greatest("n_a", "n_b"))
                 .where(F.least("n_a", "n_b") > F.col("least")).select("a", "b", "least"), "even")
    lines = [sets.select(F.col("row").alias(side), F.col("lines").alias(f"lines_{side}")) for side in "ab"]
    return connected_components(even.join(lines[0], "a").join(lines[1], "b")
                                .where(F.size(F.array_intersect("lines_a", "lines_b")) > F.col("least")))


@settled("repeated-lines")
def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", edits: int = 1,
                   near_bytes: int = 30, spread: float = 0.0, grow_from: int | None = 60) -> DataFrame:
    """One row per document: the id, ``n_lines``, ``n_removed`` and ``removed``, the numbers
    (from 0) of the lines to remove."""
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))

    def hash_lines(batches):
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column(1)):
                starts, ends, owner = line_spans(data, offsets)
                filled = np.concatenate([[0], np.cumsum(IN_WORD[data])])
                hashes = np.where(filled[ends] > filled[starts], SpanHasher(data).spans(starts, ends).view(np.int64), 0)
                bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=high - low))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes))],
                    ["id", "lines"])

    id_type = source.schema["id"].dataType.simpleString()
    texts = stage(source.mapInArrow(hash_lines, f"id {id_type}, lines array<bigint>")
                  .withColumn("row", F.monotonically_increasing_id()), "lines")
    near = close_lines(source.select("text"), edits, near_bytes, grow_from)
    places = (texts.select("id", "row", F.posexplode("lines").alias("place", "line")).where("line != 0")
              .join(near.withColumnRenamed("node", "line"), "line", "left")
              .withColumn("class", F.coalesce("component", "line")))
    places = stage(places.select("id", "row", "place", "class"), "places")
    classes = places.groupBy("class").agg(F.count("*").alias("n"), F.min(F.struct("id", "row", "place")).alias("first")).where("n > 1")
    classes = stage(classes.select("class", F.col("first.row").alias("origin")), "classes")
    held = (places.groupBy("row", "class").agg(F.sort_array(F.collect_list("place")).alias("at"))
            .join(classes, "class").withColumn("owner", F.col("row")))
    if spread > 0:
        copies = _copied_documents(places, classes, spread)
        for side in ("owner", "origin"):
            group = copies.select(F.col("node").alias(side), F.col("component").alias("group"))
            held = held.join(group, side, "left").withColumn(side, F.coalesce("group", side)).drop("group")
    later = F.when(F.col("owner") == F.col("origin"), F.slice("at", 2, F.size("at"))).otherwise(F.col("at"))
    later = held.groupBy("row").agg(F.sort_array(F.flatten(F.collect_list(later))).alias("removed"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return texts.select("id", "row", F.size("lines").alias("n_lines")).join(later, "row", "left").select(
        F.col("id").alias(id_column), F.col("n_lines").cast("long").alias("n_lines"),
        F.size(removed).cast("long").alias("n_removed"), removed.alias("removed"))


def without_lines(docs: DataFrame, removed: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents (of unique ids) without the lines that ``removed`` numbers."""
    lists = removed.where("n_removed > 0").select(F.col(id_column).alias("_id"), F.col("removed").alias("_removed"))
    lines = F.filter(F.split(docs[text_column], "\n", -1), lambda line, i: ~F.array_contains("_removed", i))
    return (docs.join(lists, docs[id_column] == F.col("_id"), "left")
            .withColumn(text_column, F.when(F.col("_removed").isNull(), docs[text_column]).otherwise(F.array_join(lines, "\n")))
            .drop("_id", "_removed"))


def query_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every document that an earlier line of the corpus repeats."""
    return repeated_lines(load_table(spark, folder, "documents"))
