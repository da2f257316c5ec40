"""Batch encoding that tokenizes each distinct word once.

In most tokenizers, no token spans a non-whitespace character and the whitespace after it. Texts are
split at those safe boundaries, only words missing from the worker's cache are tokenized, and each text's
token ids are assembled from those of its words. The result is identical to calling the tokenizer directly.
"""

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import batched, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from touchline.llm.arrays import (
    MEGABYTE,
    to_binary_array,
    iter_balanced_slices,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
)

BATCH_BYTES = 4 * MEGABYTE
TOKEN_IDS_TYPE = pa.list_(pa.int32())

_CACHE_BYTES = 32 * MEGABYTE
_CACHE_PARTS = 1000
_CALL_BYTES = 32 << 10
_WORDS_PER_INPUT = 100
_WORD_DELIMITER = " ~"
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
_WORD_GAP = re.compile(r"(?<=\w) (?=\w)")
_SPACE_MARK = "▁"
_PROBE_TEXT = "It's 12.5 o'clock,  said she.\nNo!\n\n  (Über 3\nél) -\n \t x y \n"


def get_vocabulary_path(name: str) -> str:
    """Return the path of a file under ``TOKENIZER_DIR``. It must exist at the same path on the executors."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_safe_split_points(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> np.ndarray:
    """Return all text boundaries and every byte position where a separator follows a visible character."""
    is_split = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_split[1:-1] |= data[1:] == separator
    candidates = np.flatnonzero(is_split)
    previous_bytes = data[candidates - 1]
    is_split[candidates[previous_bytes <= ord(" ")]] = False
    after_multibyte = candidates[previous_bytes >= 0x80]
    is_split[after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]] = (
        False
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)


class TextEncoder:
    """Encodes Arrow string arrays with ``encode_words``, using a size-bounded cache of token ids per word."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        separators: bytes,
        vocabulary_size: int,
    ):
        self.separators = separators
        self.vocabulary_size = vocabulary_size
        self._encode_words = encode_words
        self._words: list[pa.Array] = []
        self._ids: list[pa.ListArray] = []

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its token ids."""
        word_offsets, chunks = self._look_up(texts)
        lengths = [ids.value_lengths().to_numpy()[indices] for ids, indices in chunks]
        return np.diff(lengths_to_offsets(_concat_ids(lengths))[word_offsets])

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the text offsets into it, appending ``end_id`` to each text if given."""
        word_offsets, chunks = self._look_up(texts)
        id_lists = [ids.take(indices) for ids, indices in chunks]
        ids = _concat_ids([chunk.flatten().to_numpy() for chunk in id_lists])
        offsets = lengths_to_offsets(
            _concat_ids([chunk.value_lengths().to_numpy() for chunk in id_lists])
        )[word_offsets]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, Iterator[tuple[pa.ListArray, np.ndarray]]]:
        """Return each text's word offset and an iterator of :meth:`_ids_of` results, in chunks of a few megabytes."""
        data, offsets = get_bytes_and_offsets(texts)
        split_points = find_safe_split_points(data, offsets, self.separators)
        words = to_binary_array(data, split_points)
        chunks = (
            words[start:stop].dictionary_encode()
            for start, stop in iter_balanced_slices(split_points, 2 * BATCH_BYTES)
        )
        return np.searchsorted(split_points, offsets), map(self._ids_of, chunks)

    def _ids_of(
        self, dict_encoded: pa.DictionaryArray
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token id lists and each word's index into them. Words are cached in insertion order."""
        if (
            sum(words.nbytes for words in self._words) > _CACHE_BYTES
            or len(self._words) > _CACHE_PARTS
        ):
            self._words, self._ids = [], []
        hit_indices = pc.index_in(
            pa.chunked_array(self._words, pa.binary()),
            value_set=dict_encoded.dictionary,
        )
        id_lists = (
            pa.chunked_array(self._ids, TOKEN_IDS_TYPE)
            .filter(hit_indices.is_valid())
            .chunks
        )
        hit_indices = hit_indices.drop_null().to_numpy()
        is_new = np.ones(len(dict_encoded.dictionary), bool)
        is_new[hit_indices] = False

        if len(new_words := dict_encoded.dictionary.filter(is_new)):
            batches = (
                new_words[start:stop]
                for start, stop in iter_balanced_slices(
                    get_bytes_and_offsets(new_words)[1], _CALL_BYTES
                )
            )
            id_lists.append(
                pa.concat_arrays(
                    [
                        self._encode_words(batch.cast(pa.string()).to_pylist())
                        for batch in batches
                    ]
                )
            )
            self._words.append(new_words)
            self._ids.append(id_lists[-1])
        list_indices = np.empty(len(is_new), np.int32)
        list_indices[np.concatenate([hit_indices, np.flatnonzero(is_new)])] = np.arange(
            len(is_new)
        )
        return pa.concat_arrays(id_lists), list_indices[dict_encoded.indices.to_numpy()]


def _concat_ids(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int32), *parts])


@lru_cache(maxsize=1)
def load_encoder(path: str) -> TextEncoder:
    """Load the encoder for a ``tokenizers`` file or a SentencePiece ``.model``, once per worker.

    Special tokens, truncation and padding are disabled. Texts are not split if the tokenizer has no safe
    boundaries. SentencePiece prefixes every input, so long texts are passed to it in chunks, not word by word.
    """
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        encode_texts = partial(
            _encode_in_parts if _can_split_on_spaces(processor) else _encode_pieces,
            processor,
        )
        return TextEncoder(encode_texts, b"", len(processor))

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    separators = next(
        (
            candidate
            for candidate in (b" \n", b" ")
            if _can_split_at(tokenizer, candidate)
        ),
        b"",
    )
    encode_words = partial(
        _encode_concatenated if separators else _encode_individually, tokenizer
    )
    return TextEncoder(encode_words, separators, tokenizer.get_vocab_size())


def _encode_pieces(processor: SentencePieceProcessor, texts: list[str]) -> pa.ListArray:
    return pa.array(processor.encode(texts, num_threads=1), TOKEN_IDS_TYPE)


def _encode_in_parts(
    processor: SentencePieceProcessor, texts: list[str]
) -> pa.ListArray:
    """Like :func:`_encode_pieces`, but split long texts at single spaces, which each chunk's dummy prefix restores."""

    def encode_chunks(text: str) -> Iterator[np.ndarray]:
        start = 0
        while space_match := _WORD_GAP.search(text, start + _CALL_BYTES):
            yield np.array(
                processor.encode(text[start : space_match.start()]), np.int32
            )
            start = space_match.end()
        yield np.array(processor.encode(text[start:]), np.int32)

    return pa.array(
        [_concat_ids(list(encode_chunks(text))) for text in texts], TOKEN_IDS_TYPE
    )


def _can_split_on_spaces(processor: SentencePieceProcessor) -> bool:
    """Return whether no piece crosses a word boundary and the model adds a dummy prefix space to every input."""
    if any(
        _SPACE_MARK in piece.lstrip(_SPACE_MARK)
        for piece in processor.id_to_piece(list(range(len(processor))))
    ):
        return False
    return processor.encode(_PROBE_TEXT) == [
        piece
        for chunk in _WORD_GAP.split(_PROBE_TEXT)
        for piece in processor.encode(chunk)
    ]


def _encode_individually(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    return pa.array(
        [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        TOKEN_IDS_TYPE,
    )


def _encode_concatenated(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Like :func:`_encode_individually`, but amortize the tokenizer's per-input overhead across many words.

    Words with a safe boundary at both ends are concatenated, each followed by a single-token delimiter.
    """
    can_join = np.array(
        [
            word[0] == " "
            and not word[-1].isspace()
            and _WORD_DELIMITER[-1] not in word
            for word in words
        ]
    )
    inputs = [
        _WORD_DELIMITER.join([*batch, ""])
        for batch in batched(compress(words, can_join), _WORDS_PER_INPUT)
    ]
    encoded = _encode_individually(tokenizer, [_WORD_DELIMITER, *inputs])
    delimiter_ids = encoded[0].as_py()
    ids = encoded[1:].flatten().to_numpy()
    word_ends = np.flatnonzero(np.isin(ids, delimiter_ids))
    if len(delimiter_ids) != 1 or len(word_ends) != can_join.sum():
        return _encode_individually(tokenizer, words)
    joined_ids = to_list_array(
        np.delete(ids, word_ends), np.append(0, word_ends - np.arange(len(word_ends)))
    )
    id_lists = pa.concat_arrays(
        [joined_ids, _encode_individually(tokenizer, list(compress(words, ~can_join)))]
    )
    return id_lists.take(
        np.where(can_join, np.cumsum(can_join), len(joined_ids) + np.cumsum(~can_join))
        - 1
    )


def _can_split_at(tokenizer: Tokenizer, separators: bytes) -> bool:
    """Return whether a sample text pre-tokenizes identically with and without splitting at ``separators``."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.rstrip or len(token.content.split()) != 1 for token in added_tokens
    ):
        return False

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    data, offsets = get_bytes_and_offsets(pa.array([_PROBE_TEXT]))
    words = (
        to_binary_array(data, find_safe_split_points(data, offsets, separators))
        .cast(pa.string())
        .to_pylist()
    )
    return pre_tokenize(_PROBE_TEXT) == [
        piece for word in words for piece in pre_tokenize(word)
    ]
