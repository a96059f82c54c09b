"""Tokenize texts without truncation, using a ``tokenizers`` vocabulary file."""

import os
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from placewise.llm.arrays import lengths_to_offsets
from placewise.llm.texts import Texts, byte_class

ID_TYPE = np.dtype("<u4")
TOKENIZER_CHUNK_BYTES = 4 << 20

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 256

_BREAKS = byte_class(b" \n")
_PUNCTUATION = b"!#$%&*,.:;?"
_ASCII_LETTERS = byte_class(
    bytes(range(ord("A"), ord("Z") + 1)) + bytes(range(ord("a"), ord("z") + 1))
)
# In UTF-8, every non-ASCII whitespace character starts with one of the four excluded bytes.
_NEVER_STARTS_SPACE = byte_class(
    bytes(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def tokenize_texts(
    texts: pa.Array, vocabulary: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts, append ``end_id`` to each, and return the concatenated token ids and per-text offsets."""
    ids, offsets = _get_encoder(vocabulary).encode(texts)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def ids_to_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's token ids as little-endian uint32 bytes, which Spark transfers much faster than an array."""
    return Texts(
        ids.astype(ID_TYPE, copy=False).tobytes(), offsets * ID_TYPE.itemsize
    ).to_arrow()


@cache
def _get_encoder(vocabulary: str) -> "_TextEncoder | _WordEncoder":
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachingWordEncoder(tokenizer)
        if _supports_word_caching(tokenizer)
        else _TextEncoder(tokenizer)
    )


def _supports_word_caching(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(symbol) is not None for symbol in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content.encode()) & {*_PUNCTUATION, *b" \n"}
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class _TextEncoder:
    """Encoder that tokenizes each text in full, without caching."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        rows = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]
        return np.array(
            [token for row in rows for token in row], ID_TYPE
        ), lengths_to_offsets([len(row) for row in rows])


class _CachingWordEncoder:
    """Encoder that produces the same ids as ``_TextEncoder`` but only tokenizes words missing from its cache.

    A byte-level tokenizer always splits before the last whitespace character of a run, and between a letter and a
    punctuation mark. The span between two such boundaries has the same token ids regardless of context.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[bytes, bytes] = {}
        sizes = {
            index: len(token)
            for token, index in tokenizer.get_vocab(with_added_tokens=False).items()
        }
        sizes |= {
            index: len(token.content.encode())
            for index, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.array(
            [sizes.get(index, 0) for index in range(max(sizes) + 1)]
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = Texts.of(column)
        boundaries = _word_boundaries(texts)
        words = Texts(texts.content, boundaries).to_arrow().dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = Texts.of(
            pa.array(self._look_up(unique_words), pa.large_binary()).take(words.indices)
        )
        offsets = (
            encoded.offsets[np.searchsorted(boundaries, texts.offsets)]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(encoded.content, ID_TYPE), offsets

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS // 2))
        encoded_words = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded_words) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                indices, self._tokenize([words[index] for index in indices])
            ):
                encoded_words[index] = ids
                if len(words[index]) <= _MAX_CACHED_WORD_BYTES:
                    self._known[words[index]] = ids
        return encoded_words

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        decoded = [word.decode(errors="replace") for word in words]
        [encoding] = self._tokenizer.encode_batch_fast(
            [decoded], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        word_starts = lengths_to_offsets([len(word.encode()) for word in decoded])
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_starts
        )
        return ids_to_bytes(ids, offsets).to_numpy(zero_copy_only=False).tolist()


def _word_boundaries(texts: Texts) -> np.ndarray:
    is_boundary = np.zeros(len(texts.content) + 1, bool)
    is_boundary[:-2] = texts.marks(_BREAKS)[:-1] & texts.marks(_NEVER_STARTS_SPACE)[1:]
    is_boundary[1:-1] |= (
        texts.marks(_ASCII_LETTERS)[:-1] & texts.marks(byte_class(_PUNCTUATION))[1:]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
