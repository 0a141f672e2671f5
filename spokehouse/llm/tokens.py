"""Encode text as token ids using a public ``tokenizers`` file, caching each word's ids per worker."""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spokehouse.llm.tasks import split_bytes, decode_texts, flatten_bytes

ENCODE_BYTES = 2 << 20
REMEMBERED_BYTES = 64 << 20

_IDS = pa.list_(pa.uint32())
_WORDS_PER_CALL = 8192
_MAX_CHUNKS = 256

_PROBE_TEXT = (
    "It's 12.5,  they'd say... Größe é, ça.\n\n\tNew  line, (x) = y.z \n a,b.\r\nEnd \n"
)


def _byte_lookup_table(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _byte_lookup_table(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MAY_END_SPACE = _byte_lookup_table(
    bytes(chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace())
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in ``directory`` (default: ``TOKENIZER_DIR``). Executors read the same path."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where text can be split without breaking a token.

    These are spaces and newlines that start a whitespace run or precede a letter, and periods and
    commas that follow a letter.
    """
    inner = data[1:-1]
    indices = 1 + np.flatnonzero(
        (inner == ord(" "))
        | (inner == ord("\n"))
        | (inner == ord("."))
        | (inner == ord(","))
    )
    before = data[indices - 1]
    current = data[indices]
    after = data[indices + 1]
    return indices[
        np.where(
            current <= ord(" "),
            ~_MAY_END_SPACE[before] | _IS_LETTER[after],
            _IS_LETTER[before],
        )
    ]


class Encoder:
    """Caching encoder that returns the same ids as tokenizing full texts without added special tokens.

    Texts are split into words, whose token ids are cached up to ``REMEMBERED_BYTES``. If splitting
    changes the ids of a probe text, the encoder falls back to tokenizing full texts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._known = pa.schema({"word": pa.large_binary(), "ids": _IDS}).empty_table()
        self._by_word = True
        probe = pa.array([_PROBE_TEXT.encode()])
        self._by_word = (
            self.encode(probe, 0)[0][:-1].tolist() == self._tokenize(probe)[0].as_py()
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            decode_texts(words), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _IDS)

    def _learn(self, words: pa.Array) -> pa.ChunkedArray:
        """Tokenize and cache new words, appending them as a separate chunk to avoid copying the cache."""
        if self._known.nbytes > REMEMBERED_BYTES:
            # Evict the newer half, since frequent words tend to be cached early.
            self._known = self._known[: len(self._known) // 2]
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        new_entries = pa.table(
            [words, pa.concat_arrays(list(map(self._tokenize, batches)))],
            ["word", "ids"],
        )
        self._known = pa.concat_tables([self._known, new_entries])
        return new_entries["ids"]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, tokenizing cache misses. ``words`` must be distinct."""
        matches = pc.index_in(self._known["word"], value_set=words)
        cache_hits = matches.drop_null().to_numpy()
        chunks = self._known["ids"].filter(matches.is_valid()).chunks
        indices = np.full(len(words), -1)
        indices[cache_hits] = np.arange(len(cache_hits))
        if len(cache_hits) < len(words):
            chunks += self._learn(words.filter(indices < 0)).chunks
            indices[indices < 0] = np.arange(len(cache_hits), len(words))
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        # Arrow's pool would otherwise retain memory from evicted words and earlier slices.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(chunks, _IDS).combine_chunks().take(indices)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the texts' boundary offsets."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[_find_word_starts(data)] = True
        # Don't split before a text's last byte, where the lookahead would come from the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = split_bytes(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        return np.insert(
            ids.values.to_numpy(), id_offsets[1:], end_id
        ), id_offsets + np.arange(len(id_offsets))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return this process's cached encoder, which a worker reuses across tasks."""
    return Encoder(path)
