"""Task-local edit-distance join: find lines that share a segment, then verify their distance.

Number the longer line's segments from 0, and define the excess of segment i as the number of edits
before it minus i. Take the last segment with an excess of CONTEXT_EDITS or, if there is none, the
last with the highest excess. That segment contains no edits and, treating the line as circular, the
next j segments contain at most j edits for any j up to CONTEXT_EDITS. This bounds both how far the
segment can shift and how much the text after it can differ between the two lines.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from hypocaust.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    runs,
    to_utf8_buffers,
)

# Number of segments to compare after a matching segment, before comparing the full lines.
CONTEXT_EDITS = 3

# Number of positions or matches processed at a time, so that their arrays fit in the CPU cache.
_BATCH_SIZE = 1 << 14

# Above this bucket size, text that repeats within a chunk is only looked up once.
_BUSY = 8

# Above this bucket size, lookups use binary search.
_CROWDED = 32

# Approximate number of diagonals per vectorised batch of line-pair comparisons.
_DIAGONALS = 1 << 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The (start, end) character ranges that are hashed into a key, relative to the segment's start.
KeyShape = Sequence[tuple[int, int]]


class _EncodedLines:
    """Lines stored as chunks of `data`, one byte per character. Equal characters get equal bytes.

    Two chunks that are both marked as `paired` need not be compared. `work` counts the matches
    skipped for that reason, plus those that produced a pair. In a `repetitive` chunk one position
    represents all positions with the same text, so position filters do not apply to it.
    """

    def __init__(self, batches: Iterable[pa.RecordBatch], keep_texts: bool):
        data, tables, texts = bytearray(), [], []
        for batch in batches:
            if keep_texts:
                texts.append(pa.concat_arrays([batch["text"]]).cast(pa.large_string()))
            text, _ = to_utf8_buffers(batch["text"])
            data += text[np.roll(text & 0xC0 != 0x80, -1)].data
            numeric = batch.drop_columns(["text", "spans"])
            tables.append(
                {name: np.array(numeric[name]) for name in numeric.schema.names}
            )
            self.spans = batch["spans"][0].as_py()
        self.columns = {
            name: np.concatenate([t[name] for t in tables]) for name in tables[0]
        }
        self.texts = pa.chunked_array(texts, pa.large_string())
        self.paired = np.zeros(len(self["node"]), bool)
        self.work = 0
        self.repetitive = np.zeros_like(self.paired)
        self.offsets = lengths_to_offsets(self["stop"] + self.spans[-1] + CONTEXT_EDITS)
        # Map every eighth position to its chunk; with its context, no chunk is under eight bytes.
        rows = np.arange(len(self.paired), dtype=np.int32)
        self._row_of_eighth = np.repeat(rows, np.diff((self.offsets + 7) >> 3))
        data += bytes(self.spans[-1] + CONTEXT_EDITS + 8)
        self.data = np.frombuffer(data, np.uint8)
        self.words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def line(self, row: int) -> str:
        """Return the line text of the chunk at `row`."""
        return self.texts[row].as_py()[: self["length"][row]]

    def bigrams(self, rows: np.ndarray) -> np.ndarray:
        """Return a histogram of byte bigrams, hashed into 256 bins, for each line in `rows`."""
        rows, inverse = np.unique(rows, return_inverse=True)
        counts = self["length"][rows] - 1
        positions = concat_ranges(self.offsets[rows], counts)
        hashes = self.data[positions] * np.uint8(27) + self.data[1:][positions]
        bins = np.repeat(np.arange(len(rows)) * 256, counts) + hashes
        return np.bincount(bins, minlength=len(rows) * 256).reshape(-1, 256)[inverse]

    def mark(self, rows: np.ndarray) -> np.ndarray:
        """Mark `rows` as paired and return the first index in `rows` of each newly marked row."""
        unpaired = np.flatnonzero(~self.paired[rows])
        self.paired[rows] = True
        return unpaired[np.unique(rows[unpaired], return_index=True)[1]]

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map `positions` in `data` to their chunks and their offsets within the line."""
        rows = self._row_of_eighth[positions >> 3].astype(np.int64)
        rows += positions >= self.offsets[1:][rows]
        return rows, positions - self.offsets[rows]

    def distinct(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask that deduplicates ascending `positions` by chunk, text and context.

        The first occurrence is kept, and chunks with duplicates are marked as `repetitive`.
        """
        rows = self.locate(positions)[0]
        width = self.spans[-1] + CONTEXT_EDITS
        keys = _keys(self.words, positions, [(0, width)]) + rows.view("u8")
        _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        earliest = positions[first[inverse]]
        windows = sliding_window_view(self.data, width)
        is_dup = earliest != positions
        is_dup[is_dup.copy()] = (
            windows[positions[is_dup]] == windows[earliest[is_dup]]
        ).all(axis=1)
        self.repetitive[rows[is_dup]] = True
        return ~is_dup

    @cached_property
    def segments(self) -> list[np.ndarray]:
        """Start positions in `data` of the segments to index, in batches."""
        position_batches = []
        for _, batch in runs(np.cumsum(self["segments"]) // _BATCH_SIZE):
            counts = self["segments"][batch]
            rows = np.repeat(np.arange(batch.start, batch.stop), counts)
            segment_idx = concat_ranges(np.zeros_like(counts), counts)
            positions = segment_idx * self["length"][rows] // (self["edits"][rows] + 1)
            positions += self.offsets[rows]
            position_batches.append(positions[self.distinct(positions)])
        return position_batches


class _Index:
    """Hash index of the segments of `chunks`, which must be sorted by group, with a key per shape.

    Each entry packs a key's high bits with the segment's position. A Bloom filter (`bitmap`)
    rejects most absent keys, and `buckets` maps each key prefix to its start in the sorted entries.
    """

    def __init__(self, chunks: _EncodedLines, shapes: Sequence[KeyShape]):
        self.pieces, self.shape = chunks, shapes[0]
        self.low = np.uint64((1 << len(chunks.data).bit_length()) - 1)
        self.entries = np.empty(sum(map(len, chunks.segments)) * len(shapes), np.uint64)
        filled = 0
        for positions in chunks.segments:
            for shape in shapes:
                keys = _keys(chunks.words, positions, shape) & ~self.low
                self.entries[filled : filled + len(keys)] = keys | positions.view("u8")
                filled += len(keys)
        self.entries.sort()
        self.shift = 64 - max(filled.bit_length() - 2, 1)
        self.buckets = np.zeros((1 << (64 - self.shift)) + 1, np.int32)
        self.bitmap = np.zeros(len(self.buckets), np.uint32)
        for start in range(0, filled, _BATCH_SIZE):
            slots, bits = self._bits(self.entries[start : start + _BATCH_SIZE])
            run_starts = np.flatnonzero(np.diff(slots, prepend=-1) > 0)
            self.bitmap[slots[run_starts]] |= np.bitwise_or.reduceat(bits, run_starts)
            self.buckets[slots[run_starts] + 1] += np.diff(
                run_starts, append=len(slots)
            )
        np.cumsum(self.buckets, out=self.buckets)

    def _bits(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = (keys >> (self.shift - 10)).astype(np.uint32)
        one = np.uint32(1)
        return (keys >> self.shift).view("i8"), one << (hashes & 31) | one << (
            hashes >> 5 & 31
        )

    def _passing(self, probe: _EncodedLines) -> Iterator[np.ndarray]:
        for start in range(0, probe.offsets[-1], _BATCH_SIZE):
            count = min(_BATCH_SIZE, probe.offsets[-1] - start)
            words = probe.words[start : start + count + probe.spans[1]].copy()
            keys = _keys(words, slice(count), self.shape) & ~self.low
            slots, bits = self._bits(keys)
            positions = np.flatnonzero(
                self.bitmap.take(slots, mode="clip") & bits == bits
            )
            yield np.stack((keys[positions].view("i8"), positions + start))

    def matches(self, probe: _EncodedLines) -> Iterator[np.ndarray]:
        """Yield pairs of an indexed segment position and a position in `probe` that share a key.

        A group's entries for a key are contiguous. In large buckets, chunks skip their own group's
        entries, so a cluster of near-duplicates takes linear rather than quadratic time. Likewise,
        a paired chunk skips the entries of all paired chunks.
        """
        for keys, positions in _rebatch_pairs(self._passing(probe)):
            keys = keys.view("u8")
            slots = (keys >> self.shift).view("i8")
            starts = self.buckets[slots]
            ends = self.buckets[slots + 1]
            to_dedup = np.flatnonzero(ends - starts > _BUSY)
            duplicates = to_dedup[~probe.distinct(positions[to_dedup])]
            ends[duplicates] = starts[duplicates]
            to_bisect = np.flatnonzero(ends - starts > _CROWDED)
            rows = probe.locate(positions[to_bisect])[0]
            group, paired = probe["group"][rows], np.zeros(len(keys), bool)
            paired[to_bisect] = probe.paired[rows]
            bounds = (
                np.searchsorted(self.pieces["group"], group, side)
                for side in ("left", "right")
            )
            bounds = (
                keys[to_bisect] | self.pieces.offsets[row].view("u8") for row in bounds
            )
            group_start, group_end = (
                np.searchsorted(self.entries, bound) for bound in bounds
            )
            starts = np.append(starts, group_end)
            ends = np.append(ends, ends[to_bisect])
            ends[to_bisect] = group_start
            key_idx = np.append(np.arange(len(keys)), to_bisect)
            counts = ends - starts
            probe.work += int(counts[paired[key_idx]].sum())
            counts[paired[key_idx]] = 0
            yield from self._equal(
                self.entries, starts, counts, keys[key_idx], positions[key_idx]
            )
            keys, positions, entries = (
                keys[paired],
                positions[paired],
                self._unpaired(slots[paired]),
            )
            starts = np.searchsorted(entries, keys)
            counts = np.searchsorted(entries, keys | self.low, "right") - starts
            yield from self._equal(entries, starts, counts, keys, positions)

    def _unpaired(self, slots: np.ndarray) -> np.ndarray:
        """Return the sorted entries in the buckets `slots` that belong to unpaired chunks."""
        slots = np.unique(slots)
        starts = self.buckets[slots]
        entries = self.entries[concat_ranges(starts, self.buckets[slots + 1] - starts)]
        return entries[
            ~self.pieces.paired[self.pieces.locate((entries & self.low).view("i8"))[0]]
        ]

    def _equal(
        self,
        entries: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        keys: np.ndarray,
        positions: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Scan each key's range of `entries` and yield (segment position, key position) matches."""
        for _, batch in runs(np.cumsum(counts) // _BATCH_SIZE):
            candidates = entries[concat_ranges(starts[batch], counts[batch])]
            key_idx = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
            hits = np.flatnonzero(candidates & ~self.low == keys[key_idx])
            yield np.stack(
                ((candidates[hits] & self.low).view("i8"), positions[key_idx[hits]])
            )


def _rebatch_pairs(pairs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate two-row arrays into batches of at least _BATCH_SIZE columns, except the last."""
    buffer, count = [], 0
    for batch in pairs:
        buffer.append(batch)
        if (count := count + batch.shape[1]) >= _BATCH_SIZE:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def _keys(
    words: np.ndarray, positions: np.ndarray | slice, shape: KeyShape
) -> np.ndarray:
    keys = np.uint64(0)
    for start, end in shape:
        for offset in range(start, end, 7):
            keys += words[offset:][positions] & np.uint64(
                256 ** min(end - offset, 7) - 1
            )
            keys *= _HASH_MULTIPLIER
    return keys


def _key_shapes(spans: Sequence[int]) -> Iterator[list[KeyShape]]:
    """Yield the key shapes of each index. Segments are stored under all and probed by the first.

    The next segment contains at most one edit, so either its first part is also unchanged, or its
    second part is, shifted by at most one position. Such keys are far more selective than the
    segment alone.
    """
    first_end, second_end = spans[:2]
    middle = max(first_end, (first_end + second_end) // 2 - 1)
    yield [[(0, middle)]]
    if middle > first_end:
        yield [
            [(0, first_end), (middle + 1 + shift, second_end - 1 + shift)]
            for shift in (0, -1, 1)
        ]


def _plausible(
    longer: _EncodedLines, shorter: _EncodedLines, matches: np.ndarray
) -> np.ndarray:
    """Filter `matches` by group, length, position and context, and return distinct row pairs."""
    a_pos, b_pos = matches
    (a, a_offset), (b, b_offset) = longer.locate(a_pos), shorter.locate(b_pos)
    len_diff, edits = longer["length"][a] - shorter["length"][b], longer["edits"][a]
    shift, is_repetitive = (
        b_offset - a_offset,
        longer.repetitive[a] | shorter.repetitive[b],
    )
    shift[is_repetitive] = 0
    valid = np.flatnonzero(
        (abs(shift) + abs(shift + len_diff) <= edits)
        & (len_diff >= 0)
        & (longer["group"][a] != shorter["group"][b])
    )
    a_pos, b_pos, a, b, shift, len_diff = (
        x[valid] for x in (a_pos, b_pos, a, b, shift, len_diff)
    )
    segment = -(-a_offset[valid] * (edits[valid] + 1) // longer["length"][a])
    in_range = (abs(shift) <= segment + CONTEXT_EDITS) & (
        abs(shift + len_diff) <= edits[valid] - segment
    )
    valid = np.flatnonzero(
        ((len_diff > 0) | (longer["node"][a] > shorter["node"][b]))
        & (in_range | is_repetitive[valid])
        & (b_offset[valid] < shorter["stop"][b])
    )
    pending = valid[~(longer.paired[a[valid]] & shorter.paired[b[valid]])]
    a_pos, b_pos, pairs = a_pos[pending], b_pos[pending], a[pending] << 32 | b[pending]
    pairs, first, inverse = np.unique(pairs, return_index=True, return_inverse=True)
    # A pair needs only one passing match, and for near-duplicates the first usually passes.
    passed = _passes_context_filter(longer, shorter, a_pos[first], b_pos[first])
    retry = ~passed[inverse]
    retry[first] = False
    passed[
        inverse[retry][
            _passes_context_filter(longer, shorter, a_pos[retry], b_pos[retry])
        ]
    ] = True
    shorter.work += len(valid) - len(pending) + int(passed[inverse].sum())
    return np.stack(np.divmod(pairs[passed], 1 << 32))


def _passes_context_filter(
    longer: _EncodedLines, shorter: _EncodedLines, a_pos: np.ndarray, b_pos: np.ndarray
) -> np.ndarray:
    """Check whether the texts after each pair of segments could be within CONTEXT_EDITS edits."""
    segment_len = longer.spans[0]
    width = longer.spans[-1] - longer.spans[0]
    a_context = sliding_window_view(longer.data, width)[a_pos + segment_len]
    b_windows = sliding_window_view(shorter.data, width)
    unmatched = np.ones(a_context.shape, bool)
    for shift in range(-CONTEXT_EDITS, CONTEXT_EDITS + 1):
        unmatched &= a_context != b_windows[b_pos + segment_len + shift]
    return unmatched.sum(axis=1) <= CONTEXT_EDITS


def sharing_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield candidate node pairs (a, b) where a segment of a occurs in b and passes the filters.

    Every chunk in a candidate pair is emitted, but only with its first match, so there are no more
    rows than chunks. The `work` column sums to the number of matches needed to process all pairs.
    """
    for longer, shorter, candidates in _match_batches(batches, keep_texts=False):
        new_pairs = []
        for pairs in candidates:
            if len(
                new_idx := np.union1d(longer.mark(pairs[0]), shorter.mark(pairs[1]))
            ):
                new_pairs.append(pairs[:, new_idx])
        if new_pairs:
            a, b = np.hstack(new_pairs)
            work = np.full(len(a), shorter.work // len(a))
            yield pa.record_batch(
                [longer["node"][a], shorter["node"][b], work], ["a", "b", "work"]
            )
        del longer, shorter


def linking_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the edges (a, b) of a spanning forest over the groups linked by similar full lines.

    Lines whose groups are already connected are not compared, so there are fewer edges than groups.
    """
    parents = {}

    def find_root(group: int) -> int:
        while (parent := parents.get(group, group)) != group:
            parents[group] = parents.get(parent, parent)
            group = parents[group]
        return group

    for longer, shorter, candidates in _match_batches(batches, keep_texts=True):
        edges = []
        for a, b in _iter_candidate_pairs(longer, shorter, candidates):
            groups = zip(longer["group"][a].tolist(), shorter["group"][b].tolist())
            pending = np.flatnonzero(
                [find_root(a_root) != find_root(b_root) for a_root, b_root in groups]
            )
            pending = pending[
                _passes_bigram_filter(longer, shorter, a[pending], b[pending])
            ]
            for i in pending[
                _bytes_within_edits(longer, shorter, a[pending], b[pending])
            ]:
                a_row, b_row = a[i], b[i]
                a_root, b_root = find_root(int(longer["group"][a_row])), find_root(
                    int(shorter["group"][b_row])
                )
                edits = int(longer["edits"][a_row])
                if a_root != b_root and within_edits(
                    longer.line(a_row), shorter.line(b_row), edits
                ):
                    parents[b_root] = a_root
                    edges.append({"a": a_root, "b": b_root})
        if edges:
            yield pa.RecordBatch.from_pylist(edges)
        del longer, shorter


def _match_batches(
    batches: Iterator[pa.RecordBatch], keep_texts: bool
) -> Iterator[tuple[_EncodedLines, _EncodedLines, Iterator[np.ndarray]]]:
    """Hash join the chunks that have `segments` with themselves, then with each remaining batch.

    Yields (build side, probe side, candidate pairs). The build-side chunks must come first in
    `batches`, sorted by group. Only they are held in memory in full, and they are indexed once.
    """
    remainder = []

    def iter_build_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if count := pc.sum(pc.greater(batch["segments"], 0)).as_py():
                yield batch[:count]
            if count < len(batch):
                remainder.append(batch[count:])
                return

    build_batches = iter_build_batches()
    for first in build_batches:
        longer = _EncodedLines(chain([first], build_batches), keep_texts)
        release_memory()
        indexes = [_Index(longer, shapes) for shapes in _key_shapes(longer.spans)]
        del longer.segments
        probes = (
            _EncodedLines([batch], keep_texts) for batch in chain(remainder, batches)
        )
        for shorter in chain([longer], probes):
            yield longer, shorter, _probe_indexes(indexes, shorter)
        del longer, shorter, indexes
    for _ in batches:
        pass
    release_memory()


def _probe_indexes(
    indexes: Sequence[_Index], shorter: _EncodedLines
) -> Iterator[np.ndarray]:
    for index in indexes:
        for matches in _rebatch_pairs(index.matches(shorter)):
            yield _plausible(index.pieces, shorter, matches)


def _iter_candidate_pairs(
    longer: _EncodedLines, shorter: _EncodedLines, candidates: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield deduplicated row pairs in batches, ordered by increasing length difference."""
    packed_pairs = [a << 32 | b for a, b in candidates]
    if packed_pairs:
        a, b = pairs = np.stack(
            np.divmod(np.unique(np.concatenate(packed_pairs)), 1 << 32)
        )
        pairs = pairs[
            :, np.argsort(longer["length"][a] - shorter["length"][b], kind="stable")
        ]
        for _, batch in runs(
            np.cumsum(longer["edits"][pairs[0]].clip(16)) // _DIAGONALS
        ):
            yield pairs[:, batch]


def _passes_bigram_filter(
    longer: _EncodedLines, shorter: _EncodedLines, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Check that each line `b` lacks at most two bigrams of `a` per edit, the most one can break."""
    missing = (longer.bigrams(a) - shorter.bigrams(b)).clip(0).sum(axis=1)
    return missing <= 2 * longer["edits"][a]


def _bytes_within_edits(
    longer: _EncodedLines, shorter: _EncodedLines, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Check whether the bytes of full lines `a` and `b` are within the edit limit of `a`.

    Uses Ukkonen's algorithm. `frontier` holds the furthest position in the shorter line reached on
    each diagonal at the current cost. Distances never decrease along a diagonal, so bytes past the
    ends of the lines do not affect the result.
    """
    edits = longer["edits"][a]
    len_diff = longer["length"][a] - shorter["length"][b]
    starts = shorter.offsets[b]
    within = np.zeros(len(a), bool)
    ends = starts + shorter["length"][b]
    base_shifts = longer.offsets[a] - starts
    middle = int(edits.max(initial=0)) + 1
    frontier = np.tile(starts - 1, (2 * middle + 1, 1))
    targets = (middle + len_diff, np.arange(len(a)))
    for cost in range(middle):
        if within.all():
            break
        low = middle + max(-cost, (len_diff - edits).min() + cost)
        high = middle + min(cost, (len_diff + edits).max() - cost) + 1
        next_frontier = np.maximum(frontier[low:high], frontier[low + 1 : high + 1]) + 1
        np.maximum(next_frontier, frontier[low - 1 : high - 1], out=next_frontier)
        shifts = base_shifts + np.arange(low - middle, high - middle)[:, None]
        _extend_diagonals(
            longer.data, shorter.data, next_frontier.ravel(), shifts.ravel(), ends
        )
        frontier[low:high] = next_frontier
        within |= (frontier[targets] >= ends) & (cost <= edits)
    return within


def _extend_diagonals(
    a_data: np.ndarray,
    b_data: np.ndarray,
    positions: np.ndarray,
    shifts: np.ndarray,
    ends: np.ndarray,
) -> None:
    """Advance `positions` in place while `b_data` matches `a_data` at `positions + shifts`.

    Positions are interleaved by line: position i need not advance past `ends[i % len(ends)]`.
    """
    equal = b_data.take(positions, mode="clip") == a_data.take(
        positions + shifts, mode="clip"
    )
    active, width = np.flatnonzero(equal), 2
    while len(active):
        width = min(3 * width, max(6, _DIAGONALS // len(active)))
        window = positions[active] + np.arange(1, width + 1)[:, None]
        equal = b_data.take(window, mode="clip") == a_data.take(
            window + shifts[active], mode="clip"
        )
        steps = np.where(equal, width + 1, np.arange(1, width + 1)[:, None]).min(axis=0)
        positions[active] += np.minimum(steps, width)
        active = active[steps > width]
        active = active[positions[active] < ends[active % len(ends)]]


def within_edits(one: str, other: str, edits: int) -> bool:
    """Return whether the edit distance between two strings is at most `edits`."""
    return (
        _edit_distance_upper_bound(one, other, edits) <= edits
        or _bounded_edit_distance(one, other, edits) <= edits
    )


def _edit_distance_upper_bound(one: str, other: str, limit: int) -> int:
    """Return an upper bound on the edit distance, or any value above `limit`, in linear time.

    Aligns words greedily. On a mismatch, skips a few words until two consecutive words match again
    and adds the length of the longer skipped span to the cost.
    """
    a_words = one.split(" ")
    b_words = other.split(" ")
    i = j = cost = 0
    while cost <= limit and (i < len(a_words) or j < len(b_words)):
        if i < len(a_words) and j < len(b_words) and a_words[i] == b_words[j]:
            i, j = i + 1, j + 1
            continue
        lookahead = (
            (i + n, j + skipped - n)
            for skipped in range(1, 12)
            for n in range(skipped + 1)
        )
        anchors = (
            (x, y) for x, y in lookahead if a_words[x : x + 2] == b_words[y : y + 2]
        )
        x, y = next(anchors, (len(a_words), len(b_words)))
        cost += max(
            len(words) + sum(map(len, words)) for words in (a_words[i:x], b_words[j:y])
        )
        i, j = x, y
    return cost


def _bounded_edit_distance(one: str, other: str, limit: int) -> int:
    """Return the edit distance, or any value above `limit` if the distance exceeds it.

    Uses Myers' bit-vector algorithm. Distances never decrease along a diagonal, so it can exit
    early once the diagonal that ends in the final cell exceeds `limit`.
    """
    shorter, longer = sorted((one, other), key=len)
    code_points = np.frombuffer(longer.encode("utf-32-le"), "<u4")
    v_pos = ones = (1 << len(longer)) - 1
    v_neg, char_masks, distance = 0, {}, len(longer)
    for column, char in enumerate(shorter, 1):
        if char not in char_masks:
            match_bits = np.packbits(code_points == ord(char), bitorder="little")
            char_masks[char] = int.from_bytes(match_bits.tobytes(), "little")
        equal = char_masks[char] | v_neg
        d_zero = (((equal & v_pos) + v_pos) ^ v_pos) | equal
        h_pos = (v_neg | ones ^ (d_zero | v_pos)) << 1 | 1
        v_pos = ((v_pos & d_zero) << 1 | ones ^ (d_zero | h_pos)) & ones
        v_neg = h_pos & d_zero & ones
        if column % 16 == 0 or column == len(shorter):
            prefix_mask = ones >> (len(shorter) - column)
            distance = (
                column
                + (v_pos & prefix_mask).bit_count()
                - (v_neg & prefix_mask).bit_count()
            )
            if distance > limit:
                break
    return distance
