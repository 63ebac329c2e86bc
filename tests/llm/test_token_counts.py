import json
import os
import random
import sys
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from openbell.llm import plans
from openbell.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    query,
    add_clashing_columns,
)


def tokenizer_file(name: str = plans.TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def library_counts(texts, name: str = plans.TOKENIZER_FILE) -> list[int]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


def test_document_token_counts_match_reference_tokenizer(spark, data_dir):
    docs = query(data_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
    counts = library_counts(text for _, text in docs)
    expected = [
        (i, len(text.encode()), n, n > 2048) for (i, text), n in zip(docs, counts)
    ]
    assert_same_rows(plans.count_document_tokens(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("name", [plans.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_random_unicode_token_counts_match_reference_tokenizer(name):
    rng = random.Random(0)
    edge_cases = [*" \n\t\x1c\x85\xa0\u180e\u2003\u0301ΣİK'sdl1!", "the"]
    edge_cases += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    unicode_chars = [
        chr(code) for code in range(sys.maxunicode // 8) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        "".join(
            rng.choice(rng.choice([edge_cases, edge_cases, unicode_chars]))
            for _ in range(12)
        )
        for _ in range(20_000)
    ]
    counter = TokenCounter(tokenizer_file(name).read_text("utf-8"))
    assert [counter.count(text) for text in texts] == library_counts(texts, name)


def test_sentencepiece_token_counts_match_reference_tokenizer(spark, data_dir):
    rng = random.Random(0)
    model_path = str(tokenizer_file("piece_bpe_32k.model"))
    fragments = [*" \n\t▁1é漢𠜎😀", " " * 7, "the", "ing", "<s>", "<0x0A>"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(2000)]
    texts += [
        *EDGE_CASE_TEXTS,
        *(text for (text,) in query(data_dir, "SELECT text FROM documents")),
    ]
    encodings = SentencePieceProcessor(model_file=model_path).encode(
        [text or "" for text in texts]
    )
    counts_df = count_tokens(
        make_dataframe(spark, enumerate(texts)), model_path
    ).select("doc_id", "n_tokens")
    assert_same_rows(counts_df.collect(), enumerate(map(len, encodings)))


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2


def test_count_tokens_handles_edge_cases_and_preserves_other_columns(spark):
    docs_df = add_clashing_columns(
        make_dataframe(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    )
    counts_df = count_tokens(docs_df, str(tokenizer_file())).select("score", "n_tokens")
    assert_same_rows(
        counts_df.collect(), [("kept", n) for n in library_counts(EDGE_CASE_TEXTS)]
    )
    assert count_tokens(docs_df.limit(0), str(tokenizer_file())).collect() == []


@pytest.mark.parametrize(
    "change",
    [{"pre_tokenizer": None}, {"normalizer": {"type": "Prepend", "prepend": "_"}}],
)
def test_rejects_unsupported_tokenizer_config(change):
    config = json.loads(tokenizer_file().read_text("utf-8"))
    with pytest.raises(ValueError, match="byte-level BPE"):
        TokenCounter(json.dumps(config | change))
