"""Exact token counting without materialising the tokens.

Texts are split into fixed-length chunks regardless of token boundaries, and the transducer runs
vectorised over all chunks. This gives each chunk a map from entry state to exit state and token
count. A parallel prefix scan composes the maps, and a text's count is the difference of two prefix
sums.
"""

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import normalizers

from hypocaust.llm import arrays
from hypocaust.llm.frames import share, limit_arrow_batch_size
from hypocaust.llm.transducer import SPECIAL_TOKEN_SYMBOL, START_STATE, Transducer

# A prime, so that the chunks of a periodic text start in every phase of its period.
CHUNK_SYMBOLS = 127
CHUNKS_PER_SCAN = 8192

_LOOKBACK_SYMBOLS = 20


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column with the number of ids the tokenizers library produces per text.

    No special tokens are added, and one that appears literally in a text counts as a single token.
    Null and empty texts have zero tokens, and texts are never truncated. Each row is counted
    independently, including duplicates. An existing `n_tokens` column is replaced and other columns
    pass through. Empty input yields empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    transducer = share(docs.sparkSession, Transducer(tokenizer_file))

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in arrays.iter_slices(texts):
                yield pa.array(
                    count_batch_tokens(transducer.value, texts[row_slice].to_pylist())
                )

    return docs.withColumn("n_tokens", count_tokens_udf(F.make_valid_utf8(text_col)))


def count_batch_tokens(
    transducer: Transducer, texts: list[str | None], chunk_symbols: int = CHUNK_SYMBOLS
) -> np.ndarray:
    """Count the tokens of each text in a batch within a single task."""
    special_pattern = "|".join(
        map(re.escape, sorted(transducer.special_strings, key=len, reverse=True))
    )
    texts = [_normalise_text(text or "", special_pattern) for text in texts]
    symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<i4")
    offsets = arrays.lengths_to_offsets([len(text) for text in texts])
    chunks, chunk_offsets = arrays.to_padded_rows(
        symbols, offsets, chunk_symbols, arrays.SPACE
    )
    state = START_STATE
    running_totals = [np.zeros(1, np.int64)]
    for chunk_batch in np.array_split(chunks, -(-len(chunks) // CHUNKS_PER_SCAN)):
        state_maps = _build_state_maps(
            transducer, chunk_batch, transducer.make_room(state)
        )
        state, prefix_sums = _prefix_scan(*state_maps)
        running_totals.append(running_totals[-1][-1] + prefix_sums)
    return np.diff(np.concatenate(running_totals)[chunk_offsets])


def _normalise_text(text: str, special_pattern: str) -> str:
    """Normalise `text` to NFC and replace each special token with a single placeholder symbol."""
    return SPECIAL_TOKEN_SYMBOL.join(
        (
            part
            if unicodedata.is_normalized("NFC", part)
            else normalizers.NFC().normalize_str(part)
        )
        for part in (re.split(special_pattern, text) if special_pattern else [text])
    )


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all chunks' state maps as sorted entries (`chunk << 32 | state`), exits and counts.

    A map only needs the states in which its chunk can be entered. It is seeded with the state
    predicted from the previous chunk's tail, then extended until it covers every exit state of the
    previous map.
    """
    tails = chunks[:-1, -_LOOKBACK_SYMBOLS:]
    in_last_word = np.logical_and.accumulate(tails[:, ::-1] != arrays.SPACE, axis=1)[
        :, ::-1
    ]
    tails = np.where(in_last_word, tails, arrays.SPACE)
    predicted_states, _ = transducer.run(np.full(len(tails), START_STATE), tails)
    frontier = (np.arange(len(chunks)) << 32) | np.append(
        initial_state, predicted_states
    )
    state_maps = np.empty((3, 0), np.int64)
    while len(frontier):
        states, counts = transducer.run(frontier & 0xFFFFFFFF, chunks[frontier >> 32])
        exits = (((frontier >> 32) + 1) << 32) | states
        state_maps = np.hstack((state_maps, (frontier, exits, counts)))
        frontier = np.setdiff1d(exits[exits >> 32 < len(chunks)], state_maps[0])
    return tuple(state_maps[:, np.argsort(state_maps[0])])


def _prefix_scan(
    entries: np.ndarray, exits: np.ndarray, counts: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the final state and the cumulative token count at the end of each chunk.

    The scan starts from the first chunk's only entry and uses pointer jumping: each step composes
    every map with its successor, which doubles the number of chunks a map spans and extends the
    known prefix sums by that span.
    """
    num_chunks = (entries[-1] >> 32) + 1
    successors = np.minimum(np.searchsorted(entries, exits), len(entries) - 1)
    path = np.zeros(1, np.int64)
    exclusive_sums = np.zeros(1, np.int64)
    span_counts = counts
    while len(path) < num_chunks:
        exclusive_sums = np.append(exclusive_sums, exclusive_sums + span_counts[path])
        path = np.append(path, successors[path])
        successors, span_counts = (
            successors[successors],
            span_counts + span_counts[successors],
        )
    path = path[:num_chunks]
    return int(exits[path[-1]] & 0xFFFFFFFF), exclusive_sums[:num_chunks] + counts[path]
