"""SentencePiece encoding and decoding, using Viterbi search over shared word prefixes.

Each text is normalised, which replaces spaces with a marker, and split into words that no piece
can span. A task sorts its distinct uncached words, which is equivalent to a depth-first traversal
of their trie. The forward score of a prefix does not depend on later characters, so each trie node
is scored once and reused for every word with that prefix.

For a unigram model the best path is the most probable one. For a BPE model a transition is valid
only if running BPE on the previous and current pieces alone yields those same two pieces. Exactly
one path satisfies this, and it equals the result of running BPE on the whole word (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023), so the ids match those used in training.
"""

import re
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from tillmark.llm.runtime import to_list_array

SPACE_MARKER = "▁"

# Piece type and model type enum values, as stored in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

# Per-worker cache limits: total characters of segmented words, and number of lattice transitions.
_REMEMBERED_CHARS, _REMEMBERED_STEPS = 5_000_000, 500_000
# A full word cache is cleared when the miss rate on a batch's distinct words exceeds this ratio.
_CACHE_STALE_RATIO = 0.7
_CHARS_PER_WALK = 2_000_000
# An out-of-vocabulary character scores this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "


@dataclass(frozen=True)
class PieceModel:
    """A serialised SentencePiece model and its ``(text, score, type)`` pieces, indexed by id."""

    serialised: bytes
    pieces: tuple[tuple[str, float, int], ...]
    merges: bool
    marks_start: bool

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a model file on the driver. Jobs broadcast it to the executors."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialised: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise ``ValueError`` if it cannot encode word by word."""
        pieces, specs = [], {2: {}, 3: {}}
        for field_number, message in _parse_protobuf_fields(serialised):
            if field_number == 1:
                piece = dict(_parse_protobuf_fields(message))
                (score,) = struct.unpack("<f", piece.get(2, bytes(4)))
                pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
            elif field_number in specs:
                specs[field_number].update(_parse_protobuf_fields(message))
        trainer, normaliser = specs[2], specs[3]
        piece_types = {piece_type for _, _, piece_type in pieces}
        if trainer.get(3, UNIGRAM) > BPE or not piece_types <= {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "Only unigram and BPE models without user-defined pieces are read"
            )
        if any(
            SPACE_MARKER in text.lstrip(SPACE_MARKER)
            for text, _, piece_type in pieces
            if piece_type == NORMAL
        ):
            raise ValueError("The model has pieces that span words")
        return cls(
            serialised, tuple(pieces), trainer.get(3) == BPE, bool(normaliser.get(3, 1))
        )


def encode_pieces(
    docs: DataFrame, model: PieceModel, source: str = "text", target: str = "token_ids"
) -> DataFrame:
    """Add a column of token ids for each text, without truncation or BOS/EOS tokens.

    - Null text returns null and empty text an empty array. Out-of-vocabulary characters fall back
      to byte pieces, or to the unknown piece if the model has none.
    - Ties between equally likely paths are broken in favour of the longer last piece.
    - Rows are encoded independently, including duplicates, with no shuffle.
    - Other columns pass through; an existing ``target`` column is overwritten.
    """
    get_encoder = _cache_per_worker(docs, model, _Encoder)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = get_encoder()
        for texts in batches:
            ids = to_list_array(list(encoder.encode(texts.to_pylist())), np.int32)
            yield pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=texts.is_null()
            )

    return docs.withColumn(target, encode(col(source).cast("string")))


def decode_pieces(
    docs: DataFrame, model: PieceModel, source: str = "token_ids", target: str = "text"
) -> DataFrame:
    """Add a column with the normalised text decoded from each array of token ids.

    As with any SentencePiece model, a literal space marker in the input decodes to a space.
    Null returns null and an empty array an empty string. Control pieces are skipped, null and
    out-of-range ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    An existing ``target`` column is overwritten.
    """
    get_decoder = _cache_per_worker(docs, model, _Decoder)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = get_decoder()
        for batch in batches:
            yield pa.array([decoder.decode(ids.values) for ids in batch], pa.string())

    return docs.withColumn(target, decode(col(source).cast("array<int>")))


def _cache_per_worker[T](
    docs: DataFrame, model: PieceModel, factory: Callable[..., T]
) -> Callable[[], T]:
    """Return a getter that builds one instance per Python worker, cached on the broadcast value."""
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"model": model.serialised}
    )

    def get_instance():
        cache = model_broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(PieceModel.parse(cache["model"]))
        return cache["tool"]

    return get_instance


class _MemoDict(dict):
    """A dict that computes and caches missing values. A hit is far cheaper than a cached call."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class Lattice:
    """Finds the best segmentation of each word, reusing the scores of common prefixes."""

    def __init__(self, model: PieceModel) -> None:
        self._scores = {}
        self._ids = {}
        self._byte_ids = {}
        for piece_id, (text, score, piece_type) in enumerate(model.pieces):
            packed_id = struct.pack("=i", piece_id)
            if piece_type == NORMAL:
                self._scores[text], self._ids[text] = score, packed_id
            elif piece_type == BYTE:
                self._byte_ids[int(text[1:-1], 16)] = packed_id
            elif piece_type == UNKNOWN:
                self._unknown_id = packed_id
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            text[:end] for text in self._scores for end in range(len(text) + 1)
        }
        self._merges = model.merges
        self._forget()
        self.nodes_scored = 0

        split_on_newlines = self._byte_ids and not any(
            "\n" in text for text in self._scores
        )
        word_char = (
            f"[^{SPACE_MARKER}\n]" if split_on_newlines else f"[^{SPACE_MARKER}]"
        )
        self.split = re.compile(
            f"{SPACE_MARKER}*+{word_char}+|{SPACE_MARKER}+|\n"
        ).findall

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word with its token ids, packed as 32-bit integers.

        ``path`` has one entry per trie node from the root to the current node: its forward score,
        the last piece on its best path, and its longest suffix that is a prefix of some piece.
        """
        path = [(0.0, "", "")]
        prev_word = ""
        is_bpe = self._merges
        for word in sorted(words):
            if self._remembered > _REMEMBERED_STEPS:
                self._forget()
            prefix_len, transitions = 0, self._steps
            for prev_word_char, word_char in zip(prev_word, word):
                if prev_word_char != word_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            suffix = path[-1][2]
            for char in word[prefix_len:]:
                suffix, arcs = transitions[suffix + char]
                best_score = -inf
                for offset, piece, score, can_follow in arcs:
                    prev_score, prev_piece, _ = path[offset]
                    if is_bpe:
                        if can_follow[prev_piece]:
                            best_score, best_piece = prev_score + score, piece
                            break
                    elif prev_score + score > best_score:
                        best_score, best_piece = prev_score + score, piece
                path.append((best_score, best_piece, suffix))
            self.nodes_scored += len(word) - prefix_len
            prev_word = word
            yield word, self._trace_back(path)

    def _forget(self) -> None:
        self._steps, self._arcs, self._remembered = (
            _MemoDict(self._step),
            _MemoDict(self._arc),
            0,
        )

    def _step(self, text: str) -> tuple[str, tuple]:
        """Return the longest suffix that can start a piece, and arcs ending here, longest first."""
        self._remembered += 1
        suffixes = [text[start:] for start in range(len(text) + 1)]
        arcs = tuple(
            self._arcs[s] for s in suffixes if s in self._scores or len(s) == 1
        )
        return next(suffix for suffix in suffixes if suffix in self._beginnings), arcs

    def _arc(self, piece: str) -> tuple[int, str, float, _MemoDict]:
        can_follow = _MemoDict(partial(self._survives_merging, right=piece))
        return (
            -len(piece),
            piece,
            self._scores.get(piece, self._unknown_score),
            can_follow,
        )

    def _survives_merging(self, left: str, right: str) -> bool:
        """Return whether running BPE on ``left + right`` yields exactly those two pieces."""
        self._remembered += 1
        symbols = list(left + right)
        get_score = self._scores.get
        pair_scores = [get_score(a + b, -inf) for a, b in pairwise(symbols)]
        while pair_scores and (best_score := max(pair_scores)) > -inf:
            merge_index = pair_scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
            del pair_scores[merge_index]
            for i in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(pair_scores))
            ):
                pair_scores[i] = get_score(symbols[i] + symbols[i + 1], -inf)
        return symbols == ([left, right] if left else [right])

    def _trace_back(self, path: list[tuple[float, str, str]]) -> bytes:
        ids, end, vocab = [], len(path) - 1, self._ids
        while end:
            piece = path[end][1]
            end -= len(piece)
            if piece in vocab:
                ids.append(vocab[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return b"".join(ids[::-1])


class _Encoder:
    """Encodes texts using a bounded cache of segmented words.

    Common words appear early, so a full cache keeps its entries until the miss rate gets too high.
    """

    def __init__(self, model: PieceModel) -> None:
        self._normalise = SentencePieceProcessor(model_proto=model.serialised).normalize
        self._lattice = Lattice(model)
        self._known, self._known_chars = {}, 0

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        batch, batch_chars = [], 0
        for text in texts:
            batch.append(self._lattice.split(self._normalise(text)) if text else [])
            batch_chars += len(text or "")
            if batch_chars >= _CHARS_PER_WALK:
                yield from self._encode_words(batch)
                batch, batch_chars = [], 0
        yield from self._encode_words(batch)

    def _encode_words(self, batch: list[list[str]]) -> Iterator[np.ndarray]:
        distinct_words = set(chain.from_iterable(batch))
        uncached = distinct_words.difference(self._known)
        if self._known_chars > _REMEMBERED_CHARS and len(
            uncached
        ) > _CACHE_STALE_RATIO * len(distinct_words):
            self._known, self._known_chars, uncached = {}, 0, distinct_words
        self._known.update(self._lattice.segment(uncached))
        for words in batch:
            yield np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.int32)
        if self._known_chars > _REMEMBERED_CHARS:
            for _ in uncached:
                self._known.popitem()
        else:
            self._known_chars += sum(map(len, uncached))


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        def piece_to_bytes(text: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes([int(text[1:-1], 16)])
            special_surfaces = {UNKNOWN: _UNKNOWN_SURFACE, CONTROL: ""}
            return special_surfaces.get(
                piece_type, text.replace(SPACE_MARKER, " ")
            ).encode()

        texts, _, piece_types = zip(*model.pieces)
        self._surfaces = np.array(list(map(piece_to_bytes, texts, piece_types)), object)
        self._shown = np.array(piece_types) != CONTROL
        self._marks_start = [
            model.marks_start and text.startswith(SPACE_MARKER) for text in texts
        ]
        self._unknown = piece_types.index(UNKNOWN)

    def decode(self, ids: pa.Array | None) -> str | None:
        if ids is None:
            return None
        ids = (ids.fill_null(-1) if ids.null_count else ids).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        ids = ids[self._shown[ids]]
        text = b"".join(self._surfaces[ids].tolist()).decode(errors="replace")
        return text[1:] if len(ids) and self._marks_start[ids[0]] else text


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while message[offset] & 0x80:
            value |= (message[offset] & 0x7F) << shift
            offset, shift = offset + 1, shift + 7
        offset += 1
        return value | message[offset - 1] << shift

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += length
            yield field_number, message[offset - length : offset]
