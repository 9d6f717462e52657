"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's reference text,
which a suffix automaton finds in one pass. Encoding a phrase costs the logarithm of the reference
length, so the phrase count estimates the cross entropy. The predicted language is the one that
needs the fewest bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypocaust.llm import arrays
from hypocaust.llm.frames import (
    select_without_inlining,
    share,
    limit_arrow_batch_size,
    with_struct_fields,
)

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"

# The automata are broadcast, so both their number and their total size are limited.
MAX_LANGUAGES = 256
MAX_MODEL_BYTES = 1 << 29

# Texts are split into chunks of this size for vectorised parsing. Each chunk starts a new phrase.
CHUNK_BYTES = 256

_PASSAGE_PATTERN = r"(?s).{1,60}\S{0,20}"
_PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class Automaton:
    """Suffix automaton of a reference text, extended so that a mismatch starts the next phrase.

    The first `width` states mark the start of a new phrase. Each state is represented by the offset
    of its row in `moves`, the flattened transition table.
    """

    columns: np.ndarray
    moves: np.ndarray
    width: int
    phrase_bits: float

    @classmethod
    def of(cls, reference: np.ndarray) -> "Automaton":
        """Build an automaton from the bytes of a reference text."""
        alphabet, symbols = np.unique(reference, return_inverse=True)
        unknown = len(alphabet)
        padding = len(alphabet) + 1
        width = len(alphabet) + 2
        columns = np.full(256, unknown, np.uint8)
        columns[alphabet], columns[_PADDING_BYTE] = np.arange(len(alphabet)), padding
        edges = _build_suffix_automaton(symbols.tolist())
        transitions = np.tile(np.arange(width, dtype=np.int32), (width + len(edges), 1))
        for state, targets in enumerate(edges, start=width):
            for symbol, target in targets.items():
                transitions[state, symbol] = width + target
        transitions[:unknown] = transitions[transitions[width, :unknown]]
        transitions[:, padding] = width
        phrase_bits = np.log2(max(len(reference), 1)) + np.log2(CHUNK_BYTES)
        return cls(columns, (transitions * width).ravel(), width, float(phrase_bits))

    def phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of `byte_matrix`."""
        root = self.width**2
        initial_state = (self.width - 2) * self.width
        states = np.full(byte_matrix.shape[1], initial_state)
        counts = np.zeros(byte_matrix.shape[1], np.int16)
        for symbols in byte_matrix:
            states = self.moves.take(states + self.columns.take(symbols))
            counts += states < root
        return counts


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return the suffix automaton's transitions. Paths from state 0 spell all substrings."""
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(targets: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(targets)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(edges) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return edges


def fit_languages(
    labelled: DataFrame,
    exemplar_bytes: int = 48_000,
    sample_rows: int = 1_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, Automaton]:
    """Fit one automaton per language on a bounded sample of the `labelled` rows.

    About `sample_rows` rows per language are sampled by hash. Their passages are shuffled,
    deduplicated and taken round-robin across rows until the reference text reaches
    `exemplar_bytes`. Rows with a null language or no letters are ignored, so the result may be
    empty.
    """
    row_hash = F.xxhash64(id_col, text_col)
    rows = labelled.select(lang_col, row_hash, text_col).toDF("lang", "draw", "text")
    rows = rows.filter(F.isnotnull("lang") & F.col("text").rlike(LETTER_PATTERN))
    lang_counts = rows.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return {}
    row_count = F.create_map(*(F.lit(value) for row in lang_counts for value in row))[
        F.col("lang")
    ]
    passages = F.regexp_extract_all(
        F.make_valid_utf8("text"), F.lit(_PASSAGE_PATTERN), 0
    )
    shuffled = F.sort_array(
        F.transform(
            passages,
            lambda passage: F.struct(F.xxhash64(passage), passage.alias("passage")),
        )
    )
    sample = rows.filter(F.pmod("draw", row_count) < sample_rows)
    sample = select_without_inlining(
        sample, "lang", shuffled["passage"].alias("passages")
    )
    round_robin_window = Window.partitionBy("lang").orderBy(
        "turn", F.xxhash64("passage"), "passage"
    )
    selected = (
        sample.select("lang", F.posexplode("passages").alias("turn", "passage"))
        .groupBy("lang", "passage")
        .agg(F.min("turn").alias("turn"), F.octet_length("passage").alias("bytes"))
        .withColumn("before", F.sum("bytes").over(round_robin_window) - F.col("bytes"))
        .filter(F.col("before") < exemplar_bytes)
    )
    sorted_passages = F.sort_array(F.collect_list(F.struct("before", "passage")))[
        "passage"
    ]
    exemplars = (
        selected.groupBy("lang").agg(F.array_join(sorted_passages, " ")).collect()
    )
    automata = {}
    for lang, text in sorted(exemplars):
        automata[lang] = Automaton.of(_normalise_texts(pa.array([text]))[0])
        if (
            sum(automaton.moves.nbytes for automaton in automata.values())
            > MAX_MODEL_BYTES
        ):
            raise ValueError(
                f"{len(exemplars)} languages need a smaller exemplar_bytes"
            )
    return automata


def identify_language(
    docs: DataFrame, automata: dict[str, Automaton], text_col: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and a confidence `score` from 0 to 1 to `docs`.

    Texts are never truncated. The score is the probability of the predicted language, treating the
    estimated bits as true code lengths. Ties are broken by language name. Texts that are null or
    have no letters get `und` and 0, as do all texts if `automata` is empty. The prediction depends
    only on the text, so duplicate rows get the same result. Existing `lang_pred` and `score`
    columns are overwritten and other columns pass through. Empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(docs.sparkSession)
    model = share(docs.sparkSession, dict(sorted(automata.items())))

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in arrays.iter_slices(texts):
                yield _predict(texts[row_slice], model.value)

    # Prevent pushdown of filters on the result, which would parse every text twice.
    predict_udf = predict_language.asNondeterministic()
    return with_struct_fields(docs, predict_udf(F.make_valid_utf8(text_col)))


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and offsets, collapsing each run of ASCII non-letters to a space."""
    data, offsets = arrays.to_utf8_buffers(
        arrays.wrap_texts(pc.utf8_lower(texts), b" ", b" ")
    )
    is_separator = ((data < ord("a")) | (data > ord("z"))) & (data < 0x80)
    is_redundant = is_separator & np.roll(is_separator, 1)
    is_redundant[offsets[:-1]] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_redundant), offsets)
    return np.where(is_separator, np.uint8(arrays.SPACE), data)[~is_redundant], offsets


def _predict(texts: pa.Array, automata: dict[str, Automaton]) -> pa.StructArray:
    lang_indices = np.full(len(texts), len(automata))
    scores = np.zeros(len(texts))
    has_letter = np.asarray(
        pc.match_substring_regex(texts, LETTER_PATTERN).fill_null(False)
    )
    if automata and has_letter.any():
        chunks, chunk_offsets = arrays.to_padded_rows(
            *_normalise_texts(texts.filter(has_letter)), CHUNK_BYTES, _PADDING_BYTE
        )
        byte_matrix = np.ascontiguousarray(chunks.T)
        bits = np.array(
            [
                np.add.reduceat(
                    automaton.phrases(byte_matrix), chunk_offsets[:-1], dtype=np.int64
                )
                * automaton.phrase_bits
                for automaton in automata.values()
            ]
        )
        lang_indices[has_letter] = bits.argmin(axis=0)
        scores[has_letter] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
    languages = pa.array([*automata, UNDETERMINED_LANGUAGE]).take(lang_indices)
    return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])
