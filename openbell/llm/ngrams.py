"""N-gram hashing, counting and loss computation for a block of documents."""

import zlib
from collections.abc import Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from openbell.llm.text import HASH_MULTIPLIER, TokenizedTexts, lengths_to_offsets

# Hash of the end-of-document token, also used as padding before a document's first word.
_BOUNDARY = np.uint64(0x243F6A8885A308D3)


def is_word(key):
    """Return whether a key identifies a unigram. Accepts arrays or columns.

    A key is a 63-bit n-gram hash followed by a low bit that is set when n > 1.
    """
    return key % 2 == 0


def compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array; grouping bytes by position suits mostly small values."""
    return zlib.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def decompress_array(data: bytes, dtype: type) -> np.ndarray:
    """Restore an array compressed by `compress_array`."""
    byte_planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).ravel().view(dtype)


def encode_documents(tokenized: TokenizedTexts) -> dict[str, Any]:
    """Dictionary-encode documents as vocabulary `hashes` and compressed token `codes`."""
    hashes = np.append(tokenized.spelling_hashes(), _BOUNDARY)
    codes = np.insert(tokenized.codes, tokenized.offsets[1:], len(hashes) - 1).astype(
        np.uint32
    )
    n_tokens = np.diff(tokenized.offsets) + 1
    return {
        "n_tokens": n_tokens,
        "hashes": hashes.tobytes(),
        "codes": compress_array(codes),
    }


def lookup_sorted_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys found in `sorted_keys`, and their indices in that array."""
    indices = np.searchsorted(sorted_keys, keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == keys[found]
    return found, indices[found]


class Counts(NamedTuple):
    """Sorted n-gram keys with their counts in the target and background corpora."""

    key: np.ndarray
    target: np.ndarray
    background: np.ndarray

    @classmethod
    def of_table(cls, table: pa.Table) -> "Counts":
        """Build from an Arrow table with matching column names. Rows need not be sorted."""
        sort_indices = np.argsort(table["key"].to_numpy())
        return cls(*(table[name].to_numpy()[sort_indices] for name in cls._fields))

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return target counts (row 0) and background counts (row 1), with 0 for missing keys."""
        found, indices = lookup_sorted_keys(self.key, keys)
        counts = np.zeros((2, len(keys)), np.int64)
        counts[:, found] = self.target[indices], self.background[indices]
        return counts


class NgramBlock:
    """The n-grams of documents encoded by `encode_documents`, with their `is_target` flags.

    Attributes:
        ngrams: The key of the n-gram ending at each token, with shape (order, n_tokens).
        owner: The document index of each token.
    """

    def __init__(self, encoded: Mapping[str, Any], order: int) -> None:
        token_hashes = np.frombuffer(encoded["hashes"], np.uint64)[
            decompress_array(encoded["codes"], np.uint32)
        ]
        self.lengths = np.asarray(encoded["n_tokens"])
        self.is_target = np.asarray(encoded["is_target"])
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        positions = np.arange(len(token_hashes)) - self.starts[self.owner]
        self.ngrams = np.empty((order, len(token_hashes)), np.int64)
        hashes = np.zeros_like(token_hashes)
        for n in range(order):
            hashes = hashes * HASH_MULTIPLIER + np.where(
                positions >= n, np.roll(token_hashes, n), _BOUNDARY
            )
            self.ngrams[n] = hashes.view(np.int64) << 1 | (n > 0)

    def counts(self) -> Counts:
        """Count the n-grams in this block."""
        keys, background = np.unique(self.ngrams, return_counts=True)
        target_ngrams = self.ngrams[:, self.is_target[self.owner]]
        target_keys, counts = np.unique(target_ngrams, return_counts=True)
        target = np.zeros_like(background)
        target[np.searchsorted(keys, target_keys)] = counts
        return Counts(keys, target, background)

    def own_counts(self, key_indices: np.ndarray) -> np.ndarray:
        """Return each n-gram's count within its document, indexed by order and token."""
        key_doc_pairs = key_indices * len(self.lengths) + self.owner
        _, inverse, counts = np.unique(
            key_doc_pairs, return_inverse=True, return_counts=True
        )
        return counts[inverse]


class Smoothing(NamedTuple):
    """Model totals and the prior weight that each n-gram order gives to the next lower order."""

    n_tokens: int
    n_docs: int
    n_symbols: int
    priors: np.ndarray

    def mean_losses(
        self, block: NgramBlock, counts: np.ndarray, leave_one_out: np.ndarray
    ) -> np.ndarray:
        """Return each document's bits per token; P = (count + prior P') / (context count + prior).

        Args:
            counts: The model's count of the n-gram ending at each token, by order and token.
            leave_one_out: Mask of documents whose own n-grams were subtracted from `counts`.
        """
        probability = 1 / self.n_symbols
        context_counts = (self.n_tokens - leave_one_out * block.lengths)[block.owner]
        for ngram_counts, prior in zip(counts, self.priors):
            probability = (ngram_counts + prior * probability) / (
                context_counts + prior
            )
            context_counts = np.roll(ngram_counts, 1)
            context_counts[block.starts] = self.n_docs - leave_one_out
        return np.add.reduceat(-np.log2(probability), block.starts) / block.lengths
