"""Sample and decode SentencePiece segmentations for subword regularisation (Kudo, 2018).

The possible segmentations of a text form a lattice, which is sampled by forward filtering and
backward sampling. The forward pass sums the path weights up to each byte; the backward pass then
samples pieces from the end, which selects a full path in proportion to its weight. Pieces never
cross a word boundary, so the lattice factorises by word: the forward pass runs once per distinct
word, the backward pass once per occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hypocaust.llm import arrays
from hypocaust.llm.frames import share, limit_arrow_batch_size

SPACE_MARK = "▁"

# Processing is vectorised across words, so longer words get a forced piece boundary at this
# interval (in bytes).
MAX_WORD_LENGTH = 4_096

_NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback, as byte strings and a trie."""

    spellings: pa.LargeBinaryArray
    lengths: np.ndarray
    log_probabilities: np.ndarray
    shorter: (
        np.ndarray
    )  # suffix link: the longest piece that is a proper suffix of each piece
    byte_pieces: np.ndarray
    edges: pd.Index  # trie edges keyed by node * 256 + byte; edge i leads to node i + 1
    ending: np.ndarray  # id of the piece that each edge completes
    prefix: bytes  # dummy prefix that the model prepends to every text

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a model. BPE models only store ranks, so probabilities are derived by Zipf's law."""
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(len(model))
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_pieces)):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot be lossless"
            )
        non_text_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_to_id = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode(): piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in non_text_checks)
        }
        if any(b" " in piece.lstrip(b" ") for piece in piece_to_id):
            raise ValueError(f"{model_file} has pieces that span several words")
        id_to_piece = {piece_id: piece for piece, piece_id in piece_to_id.items()}
        id_to_piece |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_pieces)
        }
        id_to_piece = [id_to_piece.get(piece_id, b"") for piece_id in ids]
        prefixes = sorted(
            {piece[:end] for piece in piece_to_id for end in range(len(piece) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        piece_suffixes = (
            (piece[start:] for start in range(1, len(piece))) for piece in id_to_piece
        )
        return cls(
            pa.array(id_to_piece, pa.large_binary()),
            np.array(list(map(len, id_to_piece))),
            _log_probabilities(
                np.array(list(map(model.get_score, ids))), list(piece_to_id.values())
            ),
            np.array(
                [
                    next((piece_to_id[s] for s in suffixes if s in piece_to_id), _NONE)
                    for suffixes in piece_suffixes
                ]
            ),
            np.array(byte_pieces),
            pd.Index(
                [
                    prefix_to_node[prefix[:-1]] * 256 + prefix[-1]
                    for prefix in prefixes[1:]
                ]
            ),
            np.array([piece_to_id.get(prefix, _NONE) for prefix in prefixes[1:]]),
            b" " if model.encode("a", out_type=str)[0].startswith(SPACE_MARK) else b"",
        )


def _log_probabilities(scores: np.ndarray, piece_ids: list[int]) -> np.ndarray:
    if np.exp(scores[piece_ids]).sum() > 1.01 or (scores == scores.round()).all():
        ranks = np.argsort(np.argsort(-scores[piece_ids], kind="stable")) + 1
        scores[piece_ids] = -np.log(ranks * (1 / ranks).sum())
    return scores


def sample_pieces(
    docs: DataFrame,
    model_file: str,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add an `ids` column with a segmentation sampled in proportion to probability ** alpha.

    Sampling depends only on the text, the row's key and `seed`, not on partitioning or task
    retries. Null keys are treated like any other key, and duplicate rows get the same ids. Texts
    are not normalised and out-of-vocabulary characters use byte fallback, so `decode_pieces`
    restores any text of any length. Null text yields null and empty text yields an empty array.
    An existing `ids` column is replaced and other columns pass through. Empty input yields empty
    output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    vocabulary = share(docs.sparkSession, Vocabulary.load(model_file))

    @F.arrow_udf("array<int>")
    def sample_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, seeds in batches:
            for row_slice in arrays.iter_slices(texts):
                yield sample_texts(
                    vocabulary.value,
                    texts[row_slice],
                    seeds[row_slice].to_numpy(),
                    alpha,
                )

    return docs.withColumn(
        "ids", sample_udf(text_col, F.xxhash64(F.lit(seed), key_col))
    )


def decode_pieces(
    df: DataFrame, model_file: str, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Decode the piece ids in `ids_col` into `output_col`, replacing any column of that name.

    A null array yields null. Control pieces, null ids and out-of-vocabulary ids are skipped.
    """
    limit_arrow_batch_size(df.sparkSession)
    vocabulary = share(df.sparkSession, Vocabulary.load(model_file))

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in arrays.iter_slices(id_lists):
                yield _decode_ids(vocabulary.value, id_lists[row_slice])

    return df.withColumn(output_col, decode_udf(ids_col))


def sample_texts(
    vocabulary: Vocabulary, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> pa.ListArray:
    """Sample piece ids for a batch of texts within a single task."""
    is_empty = pc.equal(texts.fill_null(""), "")
    data, offsets = arrays.to_utf8_buffers(
        pc.if_else(is_empty, None, arrays.wrap_texts(texts, vocabulary.prefix))
    )
    boundaries = _find_word_boundaries(data, offsets)
    words = arrays.from_utf8_buffers(data, boundaries).dictionary_encode()
    lattice = _Lattice(
        vocabulary, words.dictionary, alpha * vocabulary.log_probabilities
    )
    # Each random draw is a hash of the text's seed and the byte offset within that text.
    words_per_text = np.diff(np.searchsorted(boundaries, offsets))
    counter_bases = np.repeat(seeds - offsets[:-1], words_per_text)
    sampled_ids = lattice.sample_backward(
        words.indices.to_numpy(), boundaries, counter_bases
    )
    piece_ends = np.flatnonzero(sampled_ids != _NONE)
    list_offsets = np.searchsorted(piece_ends, offsets, "right").astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, sampled_ids[piece_ends], mask=texts.is_null()
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == arrays.SPACE) & (data[:-1] != arrays.SPACE)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    split_counts = (np.diff(boundaries) - 1) // MAX_WORD_LENGTH
    split_numbers = arrays.concat_ranges(np.ones_like(split_counts), split_counts)
    split_points = (
        np.repeat(boundaries[:-1], split_counts) + split_numbers * MAX_WORD_LENGTH
    )
    # Move back to the start of the UTF-8 character, which has at most three continuation bytes.
    for _ in range(3):
        split_points -= (data[split_points] & 0xC0) == 0x80
    is_boundary[split_points] = True
    return np.flatnonzero(is_boundary)


class _Lattice:
    """Forward-filtered segmentation lattices for a set of distinct words.

    Each word has a start node and one node after each byte. The pieces that end at a node are its
    `longest` piece and those reachable from that piece through suffix links.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array, weights: np.ndarray):
        self.vocabulary = vocabulary
        self.weights = weights
        # No trie piece contains 0xFF, so that byte separates words and serves as their start node.
        data, self.starts = arrays.to_utf8_buffers(arrays.wrap_texts(words, b"\xff"))
        self.longest = self._longest_pieces(np.append(data, np.uint8(0xFF)))
        self.longest[self.starts] = _NONE
        self.log_mass = np.zeros(len(self.longest))
        nodes = self.starts[:-1] + 1
        while len(nodes):
            self._filter_forward(nodes)
            nodes = nodes[self.longest[nodes + 1] != _NONE] + 1

    def _longest_pieces(self, data: np.ndarray) -> np.ndarray:
        longest = np.full(len(data), _NONE)
        is_char_start = (data & 0xC0) != 0x80
        positions = np.flatnonzero(is_char_start)
        nodes = np.zeros(len(positions), np.int64)
        while len(positions):
            edges = self.vocabulary.edges.get_indexer(nodes * 256 + data[positions])
            positions = positions[edges >= 0]
            edges = edges[edges >= 0]
            pieces = self.vocabulary.ending[edges]
            longest[positions[pieces != _NONE]] = pieces[pieces != _NONE]
            positions, nodes = positions + 1, edges + 1
        # Use byte fallback where no piece ends. Paths only visit such nodes for out-of-vocabulary
        # characters.
        return np.where(longest == _NONE, self.vocabulary.byte_pieces[data], longest)

    def _log_mass_via(self, nodes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return (
            self.log_mass[nodes - self.vocabulary.lengths[pieces]]
            + self.weights[pieces]
        )

    def _filter_forward(self, nodes: np.ndarray) -> None:
        pieces = self.longest[nodes]
        self.log_mass[nodes] = self._log_mass_via(nodes, pieces)
        while len(
            active := np.flatnonzero(
                (pieces := self.vocabulary.shorter[pieces]) != _NONE
            )
        ):
            nodes, pieces = nodes[active], pieces[active]
            piece_log_mass = self._log_mass_via(nodes, pieces)
            self.log_mass[nodes] = np.logaddexp(self.log_mass[nodes], piece_log_mass)

    def sample_backward(
        self,
        word_indices: np.ndarray,
        boundaries: np.ndarray,
        counter_bases: np.ndarray,
    ) -> np.ndarray:
        """Return the sampled piece ending at each byte offset, or `_NONE` where none ends.

        `word_indices` identifies the word between each pair of consecutive `boundaries`.
        """
        sampled_ids = np.full(boundaries[-1] + 1, _NONE, np.int32)
        nodes = self.starts[word_indices + 1] - 1
        positions = boundaries[1:]
        while len(nodes):
            sampled_ids[positions] = pieces = self._draw(
                nodes, _splitmix64_uniform(counter_bases + positions)
            )
            piece_lengths = self.vocabulary.lengths[pieces]
            nodes = nodes - piece_lengths
            positions = positions - piece_lengths
            active = np.flatnonzero(self.longest[nodes] != _NONE)
            nodes = nodes[active]
            positions = positions[active]
            counter_bases = counter_bases[active]
        return sampled_ids

    def _draw(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Select one piece per node by inverse transform sampling with the uniform `draws`."""
        sampled_ids = pieces = self.longest[nodes]
        pending = np.arange(len(nodes))
        while len(pending):
            draws = draws - np.exp(
                self._log_mass_via(nodes, pieces) - self.log_mass[nodes]
            )
            pieces = self.vocabulary.shorter[pieces]
            active = np.flatnonzero((draws >= 0) & (pieces != _NONE))
            pending = pending[active]
            nodes = nodes[active]
            pieces = pieces[active]
            draws = draws[active]
            sampled_ids[pending] = pieces
        return sampled_ids


def _splitmix64_uniform(counters: np.ndarray) -> np.ndarray:
    """Map each counter to a uniform value in [0, 1) using the SplitMix64 generator."""
    mixed = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> 31)) >> 11) * 2.0**-53


def _decode_ids(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.StringArray:
    ids = id_lists.flatten().fill_null(_NONE).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(vocabulary.spellings))
    data, offsets = arrays.to_utf8_buffers(
        vocabulary.spellings.take(pa.array(ids, mask=is_unknown))
    )
    list_offsets = arrays.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    texts = arrays.from_utf8_buffers(data, offsets[list_offsets])
    without_prefix = pc.binary_replace_slice(texts, 0, len(vocabulary.prefix), b"")
    texts = pc.if_else(pc.starts_with(texts, vocabulary.prefix), without_prefix, texts)
    return pc.if_else(id_lists.is_null(), None, arrays.to_string_array(texts))
