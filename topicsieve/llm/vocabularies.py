"""Tokenize texts with both a byte-level BPE and a SentencePiece vocabulary in one pass.

Neither tokenizer has a token that spans a single space between two words. Texts are therefore
pre-tokenized into *pieces* at those spaces, and each worker encodes a piece once and caches its
tokens. The result is identical to encoding the full texts, but several times faster.
"""

import json
import os
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from topicsieve.llm.frames import to_list_array
from topicsieve.llm.words import Runs, sizes_to_offsets, to_utf8_bytes

FOLDER_VARIABLE = "TOKENIZER_DIR"
REMEMBERED_PIECES = 2**19
REMEMBERED_TOKENS = 2**22

# tiktoken's running time is quadratic in the piece length, so longer pieces use a fallback.
QUICK_PIECE_CHARS = 256

# The byte-level BPE pre-tokenization regex, and the bytes its vocabulary stores without remapping.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Possible leading bytes of a UTF-8 whitespace character.
SPACE_LEADS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class ByteLevelBpe:
    """A byte-level BPE tokenizer in the ``tokenizers`` JSON format, with ids in merge order.

    Attributes:
        spellings: The decoded bytes of each token id.
    """

    def __init__(self, tokenizer_json: str) -> None:
        remapped_bytes = sorted(set(range(256)) - set(VISIBLE_BYTES))
        byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
        vocab = json.loads(tokenizer_json)["model"]["vocab"]
        tokens = sorted(vocab, key=vocab.get)
        self.spellings = [
            token.translate(byte_decoder).encode("latin-1") for token in tokens
        ]
        ranks = {token_bytes: rank for rank, token_bytes in enumerate(self.spellings)}
        self._definition = tokenizer_json
        self._for_long = None
        self._quick = tiktoken.Encoding(
            "byte-level",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, pieces: Sequence[str]) -> list[list[int]]:
        """Return the token ids of each piece, treating special token strings as plain text."""
        fast = self._quick.encode_ordinary
        fallback = self._encode_long
        return [
            (fast if len(piece) <= QUICK_PIECE_CHARS else fallback)(piece)
            for piece in pieces
        ]

    def _encode_long(self, piece: str) -> list[int]:
        if self._for_long is None:
            self._for_long = tokenizers.Tokenizer.from_str(self._definition)
            self._for_long.encode_special_tokens = True
        return self._for_long.encode(piece, add_special_tokens=False).ids


class PieceBpe:
    """A SentencePiece tokenizer that prepends a space to the text and splits on whitespace.

    Attributes:
        spellings: The decoded bytes of each token id.
    """

    def __init__(self, model: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.spellings = list(map(self._spelling, range(len(self._model))))

    def encode(self, pieces: Sequence[str]) -> list[list[int]]:
        """Return the token ids of each piece. Every piece must start with a space."""
        return self._model.encode([piece[1:] for piece in pieces], num_threads=1)

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace("▁", " ").encode()


class VocabularyPair:
    """The contents of two vocabulary files, A and B. Broadcast it so each worker loads it once.

    Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable. Only the driver
    reads the files, so they do not need to exist on the executors.
    """

    def __init__(self, byte_level_file: str, sentencepiece_file: str) -> None:
        tokenizer_dir = Path(os.environ.get(FOLDER_VARIABLE, ""))
        self._byte_level = (tokenizer_dir / byte_level_file).read_text(encoding="utf-8")
        self._piece = (tokenizer_dir / sentencepiece_file).read_bytes()
        self._memory = None

    def encode(self, texts: pa.Array) -> list[tuple[Runs, np.ndarray]]:
        """Return the token ids and token byte lengths of each space-prefixed text, for A and B.

        A text gets no tokens if it is empty or does not round-trip exactly through both A and B.
        """
        if self._memory is None:
            self._memory = _PieceTokenCache(
                ByteLevelBpe(self._byte_level), PieceBpe(self._piece)
            )
        pieces, offsets = _split_into_pieces(texts)
        piece_ids = self._memory.numbers_of(pieces)
        is_lossy = Runs(~self._memory.is_exact[piece_ids], offsets).sums() > 0
        is_valid = ~is_lossy & (pc.binary_length(texts).to_numpy() > 0)
        piece_ids, offsets = Runs(piece_ids, offsets).where(
            np.repeat(is_valid, np.diff(offsets))
        )
        results = []
        for cached_tokens, vocab in zip(self._memory.tokens, self._memory.spellings):
            ids, starts = cached_tokens.take(piece_ids)
            results.append(
                (Runs(ids, starts[offsets]), pc.binary_length(vocab).to_numpy()[ids])
            )
        return results


class _PieceTokenCache:
    """Cache of each piece's ``tokens`` per encoder, and whether it round-trips through them all."""

    def __init__(self, *encoders: ByteLevelBpe | PieceBpe) -> None:
        self._encoders = encoders
        self.spellings = [
            pa.array(encoder.spellings, pa.binary()) for encoder in encoders
        ]
        self._forget()

    def numbers_of(self, pieces: pa.Array) -> np.ndarray:
        if (
            len(self._numbers) > REMEMBERED_PIECES
            or len(self.tokens[0].values) > REMEMBERED_TOKENS
        ):
            self._forget()
        dict_array = pieces.dictionary_encode()
        cache = self._numbers
        n_cached = len(self._numbers)
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        piece_ids = np.array(
            [cache.setdefault(piece, len(cache)) for piece in distinct]
        )
        if len(cache) > n_cached:
            self._learn(distinct[piece_ids >= n_cached].tolist())
        return piece_ids[dict_array.indices.to_numpy()]

    def _learn(self, pieces: list[str]) -> None:
        expected = pa.array(pieces, pa.binary())
        is_exact = np.ones(len(pieces), bool)
        for i, encoder in enumerate(self._encoders):
            encoded = encoder.encode(pieces)
            offsets = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64))
            ids = np.fromiter(chain.from_iterable(encoded), np.int32)
            decoded = pc.binary_join(
                to_list_array(self.spellings[i].take(ids), offsets), b""
            )
            is_exact &= np.asarray(pc.equal(decoded, expected))
            self.tokens[i] = self.tokens[i].followed_by(Runs(ids, offsets))
        self.is_exact = np.append(self.is_exact, is_exact)

    def _forget(self) -> None:
        self._numbers, self.is_exact = {}, np.zeros(0, bool)
        self.tokens = [Runs(np.zeros(0, np.int32), np.zeros(1, np.int64))] * len(
            self._encoders
        )


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split space-prefixed texts before each single space; return pieces and per-text offsets."""
    utf8 = to_utf8_bytes(texts)
    data = np.roll(utf8.values, 1)
    maybe_space = np.isin(np.arange(256), SPACE_LEADS)
    splits = np.ones(len(data) + 1, bool)
    splits[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] != ord(" ")) & ~maybe_space[utf8.values[1:]]
    )
    splits[utf8.bounds] = True
    offsets = np.flatnonzero(splits).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )
    return pieces, np.searchsorted(offsets, utf8.bounds)
