import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
)
from tests.support.frames import physical_plan
from trackmill.llm import tokenization
from trackmill.llm.texts import TextBatch
from trackmill.llm.token_counts import count_tokens
from trackmill.llm.tokenization import Encoder, tokenizer_path

VOCABULARIES = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")


def encode_whole_texts(name, texts):
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_splitting_and_caching_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_IDS", 20_000)
    fragments = [*"aaZİǅßÀ×÷1.,!$'é語😀ΣΑ▁\u0301\u00a0\u0085\u2003\u3000\x1c\t\r"]
    fragments += ["'s", "the", "<|endoftext|>"] + [" "] * 9 + ["\n"] * 3
    rng = random.Random(0)
    encoder = Encoder(tokenizer_path(name))
    assert encoder.boundaries.separators
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(300)
        ]
        ids, offsets = encoder.ids(TextBatch.of(pa.array(texts)))
        ids_per_text = [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        assert ids_per_text == encode_whole_texts(name, texts)


@pytest.mark.parametrize("name", VOCABULARIES[::2])
def test_counts_match_whole_text_encoding(spark, name):
    texts = [*EDGE_CASE_TEXTS, RandomTextGenerator(1).text(60_000), "ab" * 20_000]
    counts = collect_sorted_by_id(
        count_tokens(
            make_documents(spark, texts), tokenizer_path(name), batch_bytes=500
        )
    )
    assert [row.n_tokens for row in counts] == list(
        map(len, encode_whole_texts(name, texts))
    )
    assert [row.n_bytes for row in counts] == [
        len((text or "").encode()) for text in texts
    ]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    path = tokenizer_path(VOCABULARIES[0])
    docs = make_documents_with_ids(spark, [(1, "a b"), (1, "a b"), (None, "a")])
    assert collect_sorted_by_id(count_tokens(docs, path)) == [
        (1, 3, 2),
        (1, 3, 2),
        (None, 1, 1),
    ]
    assert count_tokens(make_documents(spark, []), path).collect() == []


def test_counting_does_not_shuffle(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    assert "Exchange" not in physical_plan(
        count_tokens(docs, tokenizer_path(VOCABULARIES[0]))
    )
