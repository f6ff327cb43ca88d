"""Encode text as token ids.

Each row's ids are packed into one binary value of little-endian unsigned 32-bit integers. Spark
treats it as opaque bytes, and a trainer can read it with ``numpy.frombuffer(ids, "<u4")``.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.batches import set_default_arrow_batch_size, rebatch_by_text_bytes
from tillhouse.llm.corpus import select_texts

ID_TYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.list_(pa.uint32())
_BATCH_BYTES = 8 * 2**20
_CACHE_BYTES = 56 * 2**20
_WORDS_PER_CALL = 512
_SEPARATOR = "\x01"
_SPACING_PROBE = " One two,  three.\n\nIt's\t4 5 ! ?\r\n\x0b\x0csix "

BatchEncoder = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` vocabulary file and the end-of-document token id."""

    path: str
    end_id: int


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


def _split_words(batch: pa.Array) -> pa.ListArray:
    """Split on ASCII whitespace, and between an ASCII letter and a following period or comma."""
    batch = pa.concat_arrays([batch.cast(pa.string())])
    offsets = np.frombuffer(batch.buffers()[1], np.int32, len(batch) + 1)
    text = np.frombuffer(batch.buffers()[2], np.uint8, offsets[-1])
    punct_idx = np.flatnonzero((text == ord(".")) | (text == ord(",")))
    punct_idx = punct_idx[np.isin(text[punct_idx - 1], list(ascii_letters.encode()))]
    offsets = (offsets + np.searchsorted(punct_idx, offsets)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.insert(text, punct_idx, ord(" "))),
    ]
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.string(), len(batch), buffers)
    )


def _join_words(words: pa.Array, separator: str) -> str:
    """Concatenate the words into one string, appending the separator after each."""
    word_list = pa.ListArray.from_arrays([0, len(words)], words)
    return pc.binary_join(word_list, separator)[0].as_py() + separator


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a mask of end-of-word ids, or None if an alphabetic word may not end in one."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocab = tokenizer.get_vocab()
    if not suffix or any(byte + suffix not in vocab for byte in ByteLevel.alphabet()):
        return None
    if any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    is_end = np.zeros(max(vocab.values()) + 1, dtype=bool)
    is_end[
        [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
    ] = True
    return is_end


class _Encoder:
    """Caching tokenizer wrapper that produces identical ids with as few calls as possible.

    If a tokenizer discards whitespace and splits letters from punctuation, encoding a text is
    equivalent to encoding its words one by one. Words repeat, so in that case each distinct word is
    encoded once and its ids are cached. Other tokenizers encode the full text.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator_ids = self._ids(_SEPARATOR)
        self._is_word_end = _build_word_end_mask(self._tokenizer)
        self._forget_words()
        self._is_wordwise = self._encodes_words_apart()

    def encode(self, batch: pa.Array) -> pa.ListArray:
        return self._by_word(batch) if self._is_wordwise else self._by_text(batch)

    def _encodes_words_apart(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or len(pre_tokenizer.pre_tokenize_str("a. b, c")) != 5:
            return False
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_SPACING_PROBE, *added_tokens])
        return self._by_word(probe).equals(self._by_text(probe))

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _by_text(self, batch: pa.Array) -> pa.ListArray:
        return pa.array([self._ids(text) for text in batch.to_pylist()], _ID_LIST_TYPE)

    def _by_word(self, batch: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > _CACHE_BYTES:
            self._forget_words()
        words = _split_words(batch)
        dict_array = words.flatten().dictionary_encode()
        # Probing the small batch dictionary is faster than building a hash table of cached words.
        batch_codes = pc.index_in(self._words, dict_array.dictionary)
        cached_codes = batch_codes.drop_null().to_numpy()
        new_codes = np.delete(np.arange(len(dict_array.dictionary)), cached_codes)
        # Group alphabetic words together, since all-alphabetic chunks are cheaper to encode.
        new_codes = new_codes[
            pc.sort_indices(
                pc.utf8_is_alpha(dict_array.dictionary.take(new_codes))
            ).to_numpy()
        ]
        new_words = dict_array.dictionary.take(new_codes)
        new_ids = self._learn(new_words)

        distinct_word_ids = pa.concat_arrays(
            [*self._word_ids.filter(batch_codes.is_valid()).chunks, new_ids]
        )
        ids = distinct_word_ids.take(
            np.argsort(np.concatenate([cached_codes, new_codes]))
        ).take(dict_array.indices)
        self._words = pa.chunked_array([*self._words.chunks, new_words])
        self._word_ids = pa.chunked_array([*self._word_ids.chunks, new_ids])
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _learn(self, words: pa.Array) -> pa.ListArray:
        starts = range(0, len(words), _WORDS_PER_CALL)
        chunks = (
            self._together(words[start : start + _WORDS_PER_CALL]) for start in starts
        )
        return pa.concat_arrays([pa.array([], _ID_LIST_TYPE), *chunks])

    def _together(self, words: pa.Array) -> pa.ListArray:
        """Encode words in one call, splitting at end-of-word ids if each word has exactly one."""
        if self._is_word_end is not None and pc.all(pc.utf8_is_alpha(words)).as_py():
            ids = self._ids(_join_words(words, " "))
            ends = np.flatnonzero(self._is_word_end[ids]) + 1
            if len(ends) == len(words):
                return pa.ListArray.from_arrays(np.append(0, ends), ids)
        return self._separated(words)

    def _separated(self, words: pa.Array) -> pa.ListArray:
        """Encode words in one call, splitting the ids on a separator appended to each word."""
        ids = self._ids(_join_words(words, f" {_SEPARATOR} "))
        separator_idx = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(self._separator_ids) != 1 or len(separator_idx) != len(words):
            return self._by_text(words)
        offsets = np.append(0, separator_idx - np.arange(len(separator_idx)))
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_idx))

    def _forget_words(self) -> None:
        self._words = pa.chunked_array([], pa.string())
        self._word_ids = pa.chunked_array([], _ID_LIST_TYPE)


def _append_end_id(ids: pa.ListArray, end_id: int) -> pa.Array:
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), offsets[1:], end_id).astype(
        ID_TYPE, copy=False
    )
    byte_offsets = pa.array(
        (offsets + np.arange(len(offsets))) * ID_TYPE.itemsize, pa.int32()
    )
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def make_batch_encoder(spark: SparkSession, vocabulary: Vocabulary) -> BatchEncoder:
    """Return a ``mapInArrow`` function that drops ``text`` and appends an ``ids`` column.

    The vocabulary file is read on the driver and broadcast, so executors do not need a local copy.
    """
    set_default_arrow_batch_size(spark)
    definition = Path(vocabulary.path).read_text(encoding="utf-8")
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _Encoder(
                broadcast_state.value["definition"]
            )
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            ids = _append_end_id(
                broadcast_state.value["encoder"].encode(batch["text"]),
                vocabulary.end_id,
            )
            yield batch.drop_columns("text").append_column("ids", ids)

    return encode


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids``.

    The full text is encoded without adding special tokens, then the end-of-document id is appended.
    """
    encode = make_batch_encoder(docs.sparkSession, vocabulary)
    return select_texts(docs).mapInArrow(encode, "doc_id bigint, ids binary")
