"""Encode texts as token ids with a given tokenizer, and split documents into bounded chunks."""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter
from functools import cached_property, lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from tallyard.llm import tasks

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

# Memory budget per Python worker for caching the token ids of words.
MEMO_BYTES = 48 << 20
WORDS_AT_ONCE = 4096

ID = np.dtype("<u4")

# Synthetic text that covers every kind of word boundary used in pre-tokenization.
PROBE = "It's one, two.\nThree...  four.\n\n five,six.seven   é à,\n12.5 (a).\n\tEnd.) "


class _ByteStringStore:
    """Append-only store of byte strings. Buffers grow in place to avoid copying existing values."""

    def __init__(self) -> None:
        self.data = bytearray()
        self.bounds = array("i", [0])

    def extend(self, values: pa.BinaryArray) -> None:
        data, offsets = tasks.get_utf8_buffer(values)
        self.bounds.frombytes((offsets[1:] + len(self.data)).tobytes())
        self.data += data.data

    @property
    def rows(self) -> pa.BinaryArray:
        return tasks.to_binary_array(
            np.frombuffer(self.data, np.uint8), np.asarray(self.bounds)
        )

    @property
    def nbytes(self) -> int:
        return len(self.data) + len(self.bounds) * self.bounds.itemsize


class CachingEncoder:
    """Tokenizer wrapper that produces the same token ids but caches them per distinct word.

    Caching is only correct if no token spans a word boundary. If encoding ``PROBE`` word by word
    changes its token ids, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()
        self.words = _ByteStringStore()
        self.ids = _ByteStringStore()
        probe = pa.array([PROBE])
        per_word_ids, (full_text_ids,) = (
            self._ask(texts).to_pylist() for texts in (_pretokenize(probe)[0], probe)
        )
        self.by_word = b"".join(per_word_ids) == full_text_ids

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the token ids of all texts, and each text's offsets into it."""
        if self.by_word:
            words, text_offsets = _pretokenize(texts)
            dict_array = words.dictionary_encode()
            encoded = self._recall(dict_array.dictionary).take(dict_array.indices)
        else:
            encoded = self._ask(texts)
            text_offsets = np.arange(len(texts) + 1)
        data, byte_offsets = tasks.get_utf8_buffer(encoded)
        return data.view(ID), byte_offsets[text_offsets].astype(np.int64) // ID.itemsize

    @cached_property
    def spellings(self) -> pa.BinaryArray:
        """The decoded bytes of each token id. Requires a byte-level tokenizer."""
        if not isinstance(self.tokenizer.decoder, decoders.ByteLevel):
            raise ValueError("Only a byte-level tokenizer can restore every text")
        # Byte-level vocabularies store visible bytes as is and remap the rest to U+0100 onwards.
        remapped_bytes = (
            byte
            for byte in range(256)
            if chr(byte) == " " or not chr(byte).isprintable()
        )
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        added_tokens = self.tokenizer.get_added_tokens_decoder()

        def decode_token(token_id: int) -> bytes:
            token = self.tokenizer.id_to_token(token_id) or ""
            return (
                token.encode()
                if token_id in added_tokens
                else token.translate(byte_decoder).encode("latin1")
            )

        return pa.array(map(decode_token, range(self.size)), pa.binary())

    def _recall(self, words: pa.BinaryArray) -> pa.BinaryArray:
        if self.words.nbytes + self.ids.nbytes > MEMO_BYTES:
            self.words, self.ids = _ByteStringStore(), _ByteStringStore()
        word_indices = (
            pc.index_in(self.words.rows, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(word_indices) + np.arange(len(cache_misses))
        for start in range(0, len(cache_misses), WORDS_AT_ONCE):
            new_words = words.take(cache_misses[start : start + WORDS_AT_ONCE])
            self.ids.extend(self._ask(new_words))
            self.words.extend(new_words)
        return self.ids.rows.take(cache_indices)

    def _ask(self, texts: pa.Array) -> pa.BinaryArray:
        """Tokenize each text, bypassing the cache, and return its token ids as bytes."""
        texts = texts.view(pa.string()).to_pylist()
        ids = [
            enc.ids
            for enc in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        offsets = np.cumsum([0, *map(len, ids)])
        return tasks.to_binary_array(np.fromiter(chain.from_iterable(ids), ID), offsets)


def _pretokenize(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts losslessly into words. Return the words and each text's offsets into them.

    Splits occur before a space that precedes a word, before a newline that ends one, and before a
    comma or full stop that follows a letter.
    """
    data, text_offsets = tasks.get_utf8_buffer(texts)
    is_visible = (data > 32) & (data < 127)
    is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    # Multi-byte whitespace starts with the byte C2 or E1 to E3, and special tokens with "<".
    starts_word = (
        (is_visible & (data != ord("<")))
        | ((data > 0xC2) & (data < 0xE1))
        | (data > 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & starts_word[1:]
    is_boundary[1:-1] |= is_visible[:-1] & (data[1:] == ord("\n"))
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return tasks.to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    return CachingEncoder(definition)


class Vocabulary:
    """A ``tokenizers`` file, broadcast to the executors.

    ``file`` is a path, or the name of a file in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, spark: SparkSession, file: str) -> None:
        base_dir = "" if os.path.dirname(file) else os.environ.get("TOKENIZER_DIR", "")
        self.definition = spark.sparkContext.broadcast(
            Path(base_dir, file).read_text("utf-8")
        )

    @property
    def encoder(self) -> CachingEncoder:
        return _get_encoder(self.definition.value)

    @property
    def size(self) -> int:
        return self.encoder.size


def count_tokens(
    docs_df: DataFrame, vocabulary: Vocabulary, keep: list[str]
) -> DataFrame:
    """Return the ``keep`` columns and ``n_tokens``, the text's token count plus one for EOS."""

    def count_batch(texts: pa.StringArray) -> list[np.ndarray]:
        return [np.diff(vocabulary.encoder.encode(texts)[1]) + 1]

    return tasks.map_texts(docs_df, count_batch, "n_tokens long", keep)


def tokenize_and_chunk(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    eos_id: int,
    id_type: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids_crc32``, the checksum of the chunk's ids as little-endian 32-bit
    integers. Only a document's last chunk can be shorter than ``capacity``. A null or empty text
    yields the single token ``eos_id``.

    If a numpy ``id_type`` is given, also returns ``ids`` as bytes and ``copy``, the number of
    identical chunks seen earlier in the task, so that a hash can distinguish duplicate rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    docs_df = docs_df.select("doc_id", F.col("text").cast("string"))
    added_ddl = "piece int, start long, length long, ids_crc32 long"
    if id_type:
        added_ddl += ", ids binary, copy long"
    schema = tasks.extend_schema(docs_df, ["doc_id"], added_ddl)

    def chunk_batches(batches: tasks.Batches) -> tasks.Batches:
        seen_counts = Counter()
        for batch, texts in tasks.iter_text_slices(batches):
            ids, doc_offsets = vocabulary.encoder.encode(texts)
            ids, doc_offsets = np.insert(
                ids, doc_offsets[1:], eos_id
            ), doc_offsets + np.arange(len(doc_offsets))
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(texts)), chunk_counts)
            chunk_indices = (
                np.arange(len(doc_indices))
                - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
            )
            chunk_offsets = np.append(
                doc_offsets[doc_indices] + chunk_indices * capacity, len(ids)
            )
            checksums = [
                zlib.crc32(ids[start:end]) for start, end in pairwise(chunk_offsets)
            ]
            doc_ids = batch["doc_id"].take(doc_indices)
            columns = [
                doc_ids,
                chunk_indices.astype(np.int32),
                chunk_indices * capacity,
                np.diff(chunk_offsets),
                checksums,
            ]
            if id_type:
                copy_indices = []
                for key in zip(doc_ids.to_pylist(), chunk_indices.tolist(), checksums):
                    copy_indices.append(seen_counts[key])
                    seen_counts[key] += 1
                columns += [
                    tasks.to_binary_array(ids.astype(id_type), chunk_offsets),
                    copy_indices,
                ]
            yield pa.record_batch(columns, schema.names)

    return tasks.map_batches(docs_df, chunk_batches, schema)
