"""Corpus-wide deduplication of exact and near-duplicate lines.

The search has no false negatives. A line with an edit distance threshold of k is split into k + 1
segments, and by the pigeonhole principle every similar line contains one of them unchanged, near
its original position.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hypocaust.llm.components import connected_components, min_by_component
from hypocaust.llm.edits import (
    CONTEXT_EDITS,
    linking_groups,
    sharing_segments,
    within_edits,
)
from hypocaust.llm.frames import (
    broadcast_if_small,
    num_partitions_for,
    select_without_inlining,
    unpack_row,
    limit_arrow_batch_size,
    pack_row,
)
from hypocaust.session import (
    Materialiser,
    materialise,
    release_shuffles,
    working_tables,
)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Target number of segments per task, at about 50 bytes each. More segments produce more tasks.
SEGMENTS_PER_TASK = 3_000_000

# Target number of segment matches per verification task. Long lines cost more to compare, so a
# match's weight increases by one for every _EDITS_PER_MATCH allowed edits.
MATCHES_PER_TASK = 20_000_000
_EDITS_PER_MATCH = 25

# Tasks run in waves so that only one wave's texts are on disk at a time. A wave's character budget
# is the total length of the lines, or this minimum for a small corpus.
MIN_WAVE_CHARACTERS = 200_000_000

# Columns that identify an occurrence of a line, in the sort order that decides which one is kept.
_POSITION_COLUMNS = ["id", "version", "number"]

# Lines are assigned to tasks by length band, and bands grow geometrically by _BAND_RATIO. A task
# indexes the segments of consecutive bands whose lengths differ by a factor of at most _TASK_RATIO.
_BAND_RATIO = 1.01
_TASK_RATIO = 1.4
_FAMILY_RATIO = 1.12

# Maximum number of characters of a segment that the search compares.
_MAX_GRAM = 10

_PAIRS_PER_TASK = 5_000

_ROUTE_TYPE = pa.struct(
    {
        "task": pa.int32(),
        "band": pa.int64(),
        "is_own": pa.bool_(),
        "tile": pa.int32(),
        "tiles": pa.int32(),
        "spans": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class LineMatchConfig:
    """Threshold for treating two distinct normalised lines as near-duplicates.

    Their edit similarity, 1 - edit distance / length of the longer line, must be at least
    `min_similarity`.
    """

    min_similarity: float = 0.9

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError("need 0 < min_similarity <= 1")

    def edits(self, length: Column) -> Column:
        """Return the maximum edit distance for a match, given the longer line's `length`."""
        return F.floor(length * (1 - self.min_similarity) + 1e-9).cast("int")


@dataclass(frozen=True)
class _SearchTask:
    """A task that indexes one `tile` (hash bucket) of the `own` bands and scans the `read` bands.

    `spans` holds the minimum character length of one segment, two consecutive segments, and so on.
    """

    own: range
    read: list[int]
    tile: int
    tiles: int
    spans: list[int]
    work: int
    characters: int


def dedup_lines(
    docs: DataFrame,
    config: LineMatchConfig = LineMatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the first occurrence in each connected component of exact or near-duplicate lines.

    Texts are split on line feeds, and each line is normalised to its lowercased runs of letters and
    digits, joined by spaces. Occurrences are ordered by id, then line number. Returns every row
    with its text rewritten and an `n_lines_removed` column, overwriting any existing column of that
    name. Other columns pass through.

    Lines with no letters or digits are always kept, so null and empty texts are unchanged. Texts
    and lines are never truncated. Null ids sort first, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    Empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(docs.sparkSession)
    doc_key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))
    docs = docs.select(
        pack_row(), doc_key.alias("document"), F.col(text_col).alias("text")
    )
    with working_tables(docs.sparkSession, compression="zstd") as store:
        duplicate_positions = materialise(
            _find_duplicate_positions(docs, config, store)
        )
    docs = docs.join(_group_by_document(duplicate_positions), "document", "left")
    docs = docs.withColumn(
        "lines", F.when(F.isnotnull("numbers"), F.split("text", "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "numbers"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return unpack_row(
        docs,
        {
            text_col: F.when(F.isnull("numbers"), F.col("text")).otherwise(
                deduped_text
            ),
            "n_lines_removed": F.coalesce(F.array_size("numbers"), F.lit(0)).cast(
                "long"
            ),
        },
    )


def _find_duplicate_positions(
    docs: DataFrame, config: LineMatchConfig, store: Materialiser
) -> DataFrame:
    """Return the positions of all occurrences except the first in each duplicate cluster."""
    occurrences = store(_extract_normalised_lines(docs))
    counts = occurrences.groupBy("node").agg(F.min("place"), F.count("*"))
    counts = store(counts.toDF("node", "first", "copies"))
    duplicate_nodes = counts.filter("copies > 1")
    duplicate_nodes = broadcast_if_small(duplicate_nodes, duplicate_nodes.count())
    exact_duplicates = occurrences.join(duplicate_nodes, "node")
    singletons = occurrences.join(duplicate_nodes, "node", "anti").withColumn(
        "copies", F.lit(1)
    )
    deduplicated = store(exact_duplicates.drop("place", "first").distinct())
    lines = singletons.drop("place").unionByName(deduplicated)
    edges = _build_edges(
        lines.withColumn("edits", config.edits(F.col("length"))), store
    )
    first_positions = counts.select("node", F.col("first").alias("value"))
    near_duplicates = first_positions.join(
        min_by_component(first_positions, edges), "node"
    )
    near_duplicates = near_duplicates.filter("value != smallest").select("value.*")
    return (
        exact_duplicates.filter("place != first")
        .select("place.*")
        .union(near_duplicates)
    )


def _extract_normalised_lines(docs: DataFrame) -> DataFrame:
    """Return the position, normalised text, length and hash of each line that contains a word."""
    docs = select_without_inlining(docs, "document.*", "text")
    lines = docs.select(
        "*", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    normalised = F.concat_ws(
        " ", F.regexp_extract_all(F.lower("line"), F.lit(WORD_PATTERN), 0)
    )
    lines = select_without_inlining(
        lines, F.struct(*_POSITION_COLUMNS).alias("place"), normalised.alias("form")
    )
    lines = lines.filter("form != ''")
    return lines.withColumns({"length": F.length("form"), "node": F.xxhash64("form")})


def _group_by_document(positions: DataFrame) -> DataFrame:
    """Aggregate the materialised `positions` into a set of line `numbers` per `document`."""
    grouped = positions.groupBy(F.struct("id", "version").alias("document"))
    line_numbers = grouped.agg(F.collect_set("number").alias("numbers"))
    return broadcast_if_small(line_numbers, positions.count())


def _build_edges(lines: DataFrame, store: Materialiser) -> DataFrame:
    """Return edges between distinct `lines` that give the same components as all similar pairs.

    Near-duplicates with a common prefix or suffix are clustered first, at linear cost, so that the
    full search does not have to generate and verify the pairs within those clusters.
    """
    clusters = connected_components(
        _filter_similar_pairs(_find_affix_pairs(lines, store), lines, store)
    )
    grouped = lines.join(broadcast_if_small(clusters, clusters.count()), "node", "left")
    grouped = grouped.withColumn("group", F.coalesce("group", "node"))
    return clusters.toDF("a", "b").union(
        _run_similarity_search(
            _find_candidate_lines(grouped, store), store, compare=True
        )
    )


def _length_band(
    length_expr: str, ratio: float = _BAND_RATIO, offset: float = 0
) -> Column:
    return F.floor(F.log(ratio, F.expr(f"greatest({length_expr}, 1)")) + offset)


def _find_affix_pairs(lines: DataFrame, store: Materialiser) -> DataFrame:
    """Pair each line `a` with the most frequent lines `b` that share its prefix or suffix."""
    prefix = F.substring("form", 1, 24)
    suffix = F.substring("form", -24, 24)
    band, shifted_band = (
        _length_band("length", _FAMILY_RATIO, offset) for offset in (0, 0.5)
    )
    blocking_keys = [prefix], [suffix], [prefix, band], [suffix, shifted_band]
    bucket = F.explode(F.array(*(F.xxhash64(*key) for key in blocking_keys))).alias(
        "bucket"
    )
    members = lines.select("node", "copies", bucket)
    # Pack the sort key (copies, then the node's low bits) into one number to keep hash aggregation.
    leader = F.expr("max_by(node, shiftleft(copies, 24) + (node & 16777215)) AS leader")
    leaders = (
        members.groupBy("bucket")
        .agg(leader, F.count("*").alias("size"))
        .filter("size > 1")
    )
    leaders = store(leaders.drop("size"))
    pairs = members.join(broadcast_if_small(leaders, leaders.count()), "bucket")
    return pairs.filter("node != leader").selectExpr("node AS a", "leader AS b")


def _find_candidate_lines(lines: DataFrame, store: Materialiser) -> DataFrame:
    """Return the `lines` that may match one in another group, with verification cost as `work`."""
    pairs = _run_similarity_search(
        lines.withColumn("work", F.lit(0)), store, compare=False
    )
    endpoints = pairs.selectExpr("stack(2, a, 0L, b, work) AS (node, work)")
    nodes = store(endpoints.groupBy("node").agg(F.sum("work").alias("work")))
    return store(lines.join(broadcast_if_small(nodes, nodes.count()), "node"))


def _run_similarity_search(
    lines: DataFrame, store: Materialiser, compare: bool
) -> DataFrame:
    """Return candidate pairs of `lines`, or verified edges if `compare` is true.

    Each line is sent to every task that may index a similar line of equal or greater length. Texts
    are shuffled and only then expanded into a key per segment or position, since shuffling the keys
    would move far more data. The pairs to compare, which can be quadratic in the cluster size,
    never leave the task.
    """
    lines = lines.withColumn("band", _length_band("length"))
    spark = lines.sparkSession
    bands = _collect_band_stats(lines)
    results = []
    total_chars = sum(band.characters for band in bands)
    waves = _split_into_waves(
        _plan_tasks(bands), total_chars, spark.sparkContext.defaultParallelism
    )
    search_fn = linking_groups if compare else sharing_segments
    schema = "a long, b long" if compare else "a long, b long, work long"
    for wave in waves:
        if len(waves) > 1:
            release_shuffles(spark)
        results.append(store(_pieces(lines, wave).mapInArrow(search_fn, schema)))
    if len(waves) > 1:
        release_shuffles(spark)
    return reduce(lambda acc, df: acc.union(df), results)


def _split_into_waves(
    tasks: list[_SearchTask], total_chars: int, num_cores: int
) -> list[list[_SearchTask]]:
    """Split `tasks` into waves by character budget, with enough tasks to keep all cores busy."""
    budget = max(total_chars, MIN_WAVE_CHARACTERS)
    waves, wave_chars = [[]], 0
    for task in tasks:
        if wave_chars + task.characters > budget and len(waves[-1]) >= num_cores:
            waves.append([])
            wave_chars = 0
        waves[-1].append(task)
        wave_chars += task.characters
    return waves


def _collect_band_stats(lines: DataFrame) -> list[Row]:
    """Collect statistics for each length band of `lines`, ordered from shortest to longest."""
    span_exprs = (
        f"min(least({num_segments}L * length div (edits + 1), {num_segments * _MAX_GRAM}))"
        for num_segments in range(1, CONTEXT_EDITS + 2)
    )
    agg_exprs = {
        "lines": "count(*)",
        "characters": "sum(length)",
        "segments": "sum(if(edits > 0, edits + 1, 0))",
        "work": f"sum(work * (1 + edits div {_EDITS_PER_MATCH}))",
        "longest": "max(length)",
        "shortest_similar": "min(length - edits)",
        "spans": f"array({', '.join(span_exprs)})",
    }
    bands = lines.groupBy("band").agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    # Safe to collect: bands grow geometrically, so there are fewer than 2,000 for any corpus.
    return sorted(bands.collect())


def _group_adjacent_bands(bands: list[Row]) -> Iterator[list[Row]]:
    """Yield groups of adjacent `bands` that fit one task. An oversized band gets its own group."""
    group, segments, work = [], 0, 0
    for band in bands:
        segments = segments + band.segments
        work = work + band.work
        is_full = segments > SEGMENTS_PER_TASK or work > MATCHES_PER_TASK
        if group and (is_full or band.longest > group[0].longest * _TASK_RATIO):
            yield group
            group = []
            segments = band.segments
            work = band.work
        group.append(band)
    if group:
        yield group


def _plan_tasks(bands: list[Row]) -> list[_SearchTask]:
    """Plan the search tasks for `bands`, largest first. Each pair of lines belongs to one task."""
    tasks = []
    for group in _group_adjacent_bands([band for band in bands if band.segments]):
        num_lines, segments, work = (
            sum(band[stat] for band in group) for stat in ("lines", "segments", "work")
        )
        required_tasks = max(
            num_partitions_for(segments, SEGMENTS_PER_TASK),
            num_partitions_for(work, MATCHES_PER_TASK),
        )
        min_length = min(band.shortest_similar for band in group)
        candidate_bands = [
            band for band in bands if min_length <= band.longest <= group[-1].longest
        ]
        index_bands = range(group[0].band, group[-1].band + 1)
        scan_bands = [band.band for band in candidate_bands]
        spans = list(map(min, zip(*(band.spans for band in group))))
        num_tiles = min(required_tasks, num_lines)
        num_chars = sum(band.characters for band in candidate_bands)
        for tile in range(num_tiles):
            tasks.append(
                _SearchTask(
                    index_bands,
                    scan_bands,
                    tile,
                    num_tiles,
                    spans,
                    work // num_tiles,
                    num_chars,
                )
            )
    return sorted(tasks, key=lambda task: (task.work, task.characters), reverse=True)


def _pieces(lines: DataFrame, tasks: list[_SearchTask]) -> DataFrame:
    """Build one partition per task, with the circularly padded `text` of every line it scans.

    Segments can start at any position before `stop`. A line's own `segments` are indexed in only
    one task, and indexed lines sort first within the partition.
    """
    routes = [
        (task_id, band, band in task.own, task.tile, task.tiles, task.spans)
        for task_id, task in enumerate(tasks)
        for band in task.read
    ]
    routes = pa.Table.from_struct_array(pa.array(routes, _ROUTE_TYPE))
    routed = lines.join(F.broadcast(lines.sparkSession.createDataFrame(routes)), "band")
    routed = routed.selectExpr("*", "length - spans[0] + 1 AS stop").filter("stop > 0")
    lookahead = f"(spans[{CONTEXT_EDITS}] + {CONTEXT_EDITS})"
    padded_text = f"concat(form, repeat(left(form, {lookahead}), int({lookahead} div length) + 1))"
    task_inputs = routed.selectExpr(
        *("task", "node", "group", "length", "edits", "stop", "spans"),
        "if(is_own AND edits > 0 AND tile = pmod(node, tiles), edits + 1, 0) AS segments",
        f"left({padded_text}, stop + {lookahead}) AS text",
    )
    task_inputs = task_inputs.repartitionById(max(len(tasks), 1), "task").drop("task")
    return task_inputs.sortWithinPartitions(F.col("segments") == 0, "group")


def _filter_similar_pairs(
    pairs: DataFrame, lines: DataFrame, store: Materialiser
) -> DataFrame:
    """Keep the candidate `pairs` (a, b) whose lines are within the edit distance threshold."""
    pairs = store(pairs.distinct())
    nodes = pairs.selectExpr("explode(array(a, b)) AS node").distinct()
    texts = lines.join(broadcast_if_small(nodes, nodes.count()), "node", "semi")
    texts = store(texts.select("node", "form", "edits"))
    pairs = pairs.repartition(num_partitions_for(pairs.count(), _PAIRS_PER_TASK))
    pairs = pairs.join(texts.toDF("a", "one", "edits"), "a")
    pairs = pairs.join(texts.toDF("b", "other", "other_edits"), "b")
    pairs = pairs.withColumn("edits", F.greatest("edits", "other_edits"))
    pairs = pairs.filter("abs(length(one) - length(other)) <= edits")
    return pairs.mapInArrow(_verify_pairs, "a long, b long")


def _verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the pairs (a, b) whose texts `one` and `other` are within edit distance `edits`."""
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("one", "other", "edits"))
        yield batch.select(["a", "b"]).filter(
            pa.array(map(within_edits, *columns), pa.bool_())
        )
