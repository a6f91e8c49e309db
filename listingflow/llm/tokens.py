"""Encode texts as token IDs using a tokenizer file from the ``tokenizers`` library."""

import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from listingflow.llm.arrays import to_list_array, slice_by_size
from listingflow.llm.words import split_words
from listingflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Token IDs are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PLAIN_WORD = f"^(?P<letters>[{_LATIN_LETTERS}]+)(?P<rest>|[[:punct:]].*)$"
_WORDS_PER_LOOKUP = 1 << 18


class Encoder:
    """Encode each text as token IDs followed by ``end_id``.

    The contents of the tokenizer file are serialised with the tasks.
    """

    def __init__(self, tokenizer_file: str | Path, end_id: int):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end = _serialise_ids([end_id])
        self._tokenizer: Tokenizer | None = None

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Return the serialised token IDs of each text, treating null as empty."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return (ids + self._end for ids in self._encode_texts(texts.fill_null("")))

    def _encode_texts(self, texts: pa.Array) -> Iterator[bytes]:
        return (self._encode_text(text.as_py()) for text in texts)

    def _encode_text(self, text: str) -> bytes:
        return _serialise_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )


class WordEncoder(Encoder):
    """Encoder for uncased tokenizers that drop whitespace and split letters from punctuation.

    Encodes each distinct word once and passes runs of Latin letters directly to the tokenizer's
    model. This produces the same IDs as :class:`Encoder` several times faster.
    """

    def _encode_texts(self, texts: pa.Array) -> Iterator[bytes]:
        words = split_words(texts)
        ids = self._encode_vocabulary(words.vocabulary)
        codes = to_list_array(words.codes, words.per_text)
        for chunk in slice_by_size(words.per_text, _WORDS_PER_LOOKUP):
            ids_by_text = to_list_array(
                ids.take(codes[chunk].flatten()), words.per_text[chunk]
            )
            yield from pc.binary_join(ids_by_text, b"").to_pylist()

    def _encode_vocabulary(self, vocabulary: pa.Array) -> pa.Array:
        char_map = [self._spell(chr(code_point)) for code_point in range(256)]
        tokenize = self._tokenizer.model.tokenize

        def encode_letters(letters: str) -> bytes:
            return _serialise_ids(
                [token.id for token in tokenize(letters.translate(char_map))]
            )

        prefixes, suffixes = pc.extract_regex(vocabulary, _PLAIN_WORD).flatten()
        prefix_ids = _encode_distinct(
            encode_letters, pc.ascii_lower(prefixes.fill_null(""))
        )
        suffix_ids = _encode_distinct(
            self._encode_text, pc.coalesce(suffixes, vocabulary)
        )
        return pc.binary_join_element_wise(prefix_ids, suffix_ids, b"")

    def _spell(self, char: str) -> str:
        """Normalise and pre-tokenise a character into the form the model expects."""
        normalised = self._tokenizer.normalizer.normalize_str(char)
        return "".join(
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        )


def _encode_distinct(encode: Callable[[str], bytes], words: pa.Array) -> pa.Array:
    dict_array = words.dictionary_encode()
    ids = map(encode, dict_array.dictionary.to_numpy(zero_copy_only=False))
    return pa.array(ids, pa.binary()).take(dict_array.indices)


def _serialise_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
