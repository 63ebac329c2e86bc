"""BPE token counting using a heap over a linked list, without generating token IDs."""

import json
import re
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from openbell.llm.text import broadcast_with_code, map_texts

MAX_DEFINITION_BYTES = 64 * 2**20

_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHE_KEY_LENGTH = 40
# A word with its leading whitespace. Python, unlike Unicode, treats U+001C to U+001F as whitespace.
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*+[\S\x1c-\x1f]*+")
# SentencePiece encodes a space as U+2581.
_MARKED_WORD = re.compile("▁+[^▁]*|[^▁]+")
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add each text's token count as `n_tokens`, by BPE `tokenizer.json` or SentencePiece `.model`.

    Texts are not truncated, and BOS and EOS tokens are not counted. Special token strings in the
    text are handled as in the original library: as one token for `.json`, as ordinary text for
    `.model`. Null and empty texts have 0 tokens, and any word of n bytes takes O(n log n) time.
    Rows are counted independently, so duplicate rows and empty DataFrames are preserved. An
    existing `n_tokens` column is overwritten. The file is read on the driver, so executors do not
    need access to it.
    """
    path = Path(tokenizer_file)
    if path.stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer definition")
    if path.suffix == ".model":
        counter = PieceCounter(path.read_bytes())
    else:
        counter = TokenCounter(path.read_text("utf-8"))
    # Each worker deserialises a broadcast once, so the counter's cache is reused across its tasks.
    counter_bc = broadcast_with_code(docs.sparkSession, counter)
    return docs.withColumn(
        "n_tokens", map_texts(text_col, lambda t: counter_bc.value.count(t), "long")
    )


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, applying the lowest-ranked pair first and the leftmost on ties."""
    get_rank = ranks.get
    pair_ranks = map(get_rank, pairwise(symbols))
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    # The trailing None is a sentinel for both ends: after the last symbol, and at index -1.
    nodes = [*symbols, None]
    prev_idx = list(range(-1, len(symbols)))
    next_idx = list(range(1, len(nodes) + 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = None
        predecessor = prev_idx[left]
        successor = next_idx[right]
        next_idx[left], prev_idx[successor] = successor, left
        n_merges += 1
        if (rank := get_rank((nodes[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, nodes[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class _BoundedCache(dict):
    """Memoisation cache for short string keys that evicts all entries when full."""

    def __init__(self, compute: Callable[[str], int]) -> None:
        self.compute = compute

    def __missing__(self, key: str) -> int:
        value = self.compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


class TokenCounter:
    """Counts tokens using a `tokenizer.json` definition, caching the count for each word.

    Normalisation and pre-tokenization are delegated to the tokenizer's own components, since they
    depend on specific Unicode tables. A word must not extend from non-whitespace into whitespace.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _check_supported(config)
        model = config["model"]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.word_end = model.get("end_of_word_suffix") or ""
        self.ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(model["merges"])
        }
        special_tokens = sorted(
            (t["content"] for t in config["added_tokens"]), key=len, reverse=True
        )
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.chunks, self.words = _BoundedCache(self._count_chunk), _BoundedCache(
            self._count_word
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""
        return sum(map(self.chunks.__getitem__, _CHUNK.findall(text)))

    def _count_chunk(self, chunk: str) -> int:
        parts = self.special.split(chunk)
        total = len(parts) - 1
        for part in parts:
            normalized = (
                self.normalizer.normalize_str(part) if self.normalizer else part
            )
            for word, _ in self.splitter.pre_tokenize_str(normalized):
                total += self.words[word]
        return total

    def _count_word(self, word: str) -> int:
        symbols = list(word)
        symbols[-1] += self.word_end
        return len(symbols) - count_merges(symbols, self.ranks)


class PieceCounter:
    """Counts tokens for a SentencePiece BPE model, calling the library only to normalise text.

    Adjacent symbols merge if their concatenation is a piece, ranked by its negated score. An
    out-of-vocabulary character falls back to one symbol per byte, and these never merge.
    """

    def __init__(self, model_proto: bytes) -> None:
        self.model = model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(len(model))
        self.pieces = {
            model.id_to_piece(i): -model.get_score(i)
            for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        }
        # Reject unigram models (fractional scores) and user-defined pieces (which all score 0).
        if not (
            sum(map(model.is_byte, ids)) == 256
            and not any(map(model.is_unused, ids))
            and list(self.pieces.values()).count(0) <= 1
            and all(
                r.is_integer() and _MARKED_WORD.fullmatch(p)
                for p, r in self.pieces.items()
            )
        ):
            raise ValueError(
                "only plain BPE within words, with byte fallback, is supported"
            )
        self.ranks = {
            (piece[:split_idx], piece[split_idx:]): int(rank)
            for piece, rank in self.pieces.items()
            for split_idx in range(1, len(piece))
        }
        self.words = _BoundedCache(self._count_word)

    def count(self, text: str) -> int:
        """Return the number of tokens in `text`."""
        return sum(
            map(
                self.words.__getitem__, _MARKED_WORD.findall(self.model.normalize(text))
            )
        )

    def _count_word(self, word: str) -> int:
        symbols = []
        for character in word:
            symbols += (
                [character]
                if character in self.pieces
                else [""] * len(character.encode())
            )
        return len(symbols) - count_merges(symbols, self.ranks)


def _check_supported(config: dict) -> None:
    """Raise ValueError if counting chunk by chunk could disagree with the configured tokenizer."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    patterns = [step.get("pattern", {}).get("Regex") for step in split_steps]
    model_ok = model["type"] == "BPE" and not any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    pre_tokenizer_ok = (
        last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and patterns == ([] if last_step.get("use_regex", True) else [_WORD_PATTERN])
    )
    normalizer = config["normalizer"] or {"normalizers": []}
    normalizer_ok = all(
        step["type"] in ("NFC", "NFD", "Lowercase")
        or (step.get("pattern"), step.get("content")) == ({"Regex": r"\s+"}, " ")
        for step in normalizer.get("normalizers", [normalizer])
    )
    special_tokens_ok = not any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or (token["normalized"] and config["normalizer"])
        or re.search(r"\s", token["content"])
        for token in config["added_tokens"]
    )
    if not (model_ok and pre_tokenizer_ok and normalizer_ok and special_tokens_ok):
        raise ValueError(
            "only plain byte-level BPE whose words end at white space is supported"
        )
