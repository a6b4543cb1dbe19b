import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    make_documents,
    make_documents_with_ids,
)
from trackmill.llm import queries
from trackmill.llm.packing import Bm25Index, TermStatistics, pack_by_retrieval
from trackmill.llm.texts import TextBatch
from trackmill.llm.tokenization import tokenizer_path


def pack(docs, **options):
    return pack_by_retrieval(
        docs, tokenizer_path(queries.PACKING_VOCABULARY), 1, **options
    )


def group_pieces(pieces, key_col, offset_col):
    """Group pieces by document or sequence in offset order, asserting that they are contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous.length for previous in groups[piece[key_col]]
        )
        groups[piece[key_col]].append(piece)
    return groups


def test_scores_match_bm25_formula(spark):
    texts = ["red fox red", "Red, hen!", "blue whale sings long songs", "", "fox whale"]
    index = Bm25Index(
        TextBatch.of(pa.array(texts)), TermStatistics.of(make_documents(spark, texts))
    )
    term_counts = [
        Counter(text.lower().replace(",", "").replace("!", "").split())
        for text in texts
    ]

    def score_term(term, counts):
        doc_freq = sum(term in other for other in term_counts)
        idf = math.log(1 + (5 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * counts[term]
            * 2.2
            / (counts[term] + 1.2 * (0.25 + 0.75 * counts.total() / 2.4))
        )

    for query_index, query in enumerate(term_counts):
        expected = [
            sum(score_term(term, counts) for term in query) for counts in term_counts
        ]
        assert index.scores(query_index) == pytest.approx(expected, rel=1e-5)


def test_pieces_reconstruct_all_documents_and_fill_sequences(spark):
    generator = RandomTextGenerator(1)
    texts = [*EDGE_CASE_TEXTS, generator.text(20_000), *[generator.text(30)] * 60]
    texts += [generator.text(num_words) for num_words in range(120)]
    pieces = pack(
        make_documents(spark, texts), window=256, shard_bytes=80_000
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_VOCABULARY))
    by_doc = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (
            np.frombuffer(b"".join(p.ids for p in by_doc[doc_id]), "<u4").tolist()
            == ids
        )
        assert {piece.doc_tokens for piece in by_doc[doc_id]} == {len(ids)}
    sequences = group_pieces(pieces, "sequence_id", "offset")
    lengths = [
        sum(piece.length for piece in sequence) for sequence in sequences.values()
    ]
    num_shards = len({sequence_id >> 32 for sequence_id in sequences})
    assert max(lengths) == 256 and 1 < num_shards < 6
    assert sum(length < 256 for length in lengths) <= num_shards


def test_packs_same_topic_documents_together(spark):
    generator = RandomTextGenerator(2)
    topics = [generator.words(25) for _ in range(8)]
    texts = [
        " ".join(generator.random.choices(topics[n % 8], k=15)) for n in range(400)
    ]
    pieces = pack(make_documents(spark, texts), window=200).collect()
    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    num_mixed = sum(
        len({piece.doc_id % 8 for piece in sequence}) > 1 for sequence in sequences
    )
    assert num_mixed < 0.15 * len(sequences)
    repartitioned = make_documents(spark, texts).repartition(7)
    assert sorted(pack(repartitioned, window=200).collect()) == sorted(pieces)


def test_sharding_colocates_related_documents_and_spreads_duplicates(spark):
    generator = RandomTextGenerator(3)
    topics = [generator.words(25) for _ in range(200)]
    texts = [
        " ".join(generator.random.sample(topics[n % 200], 22)) for n in range(1000)
    ]
    pieces = pack(
        make_documents(spark, texts + [generator.text(22)] * 500), shard_bytes=20_000
    ).collect()
    shard_by_doc = {piece.doc_id: piece.sequence_id >> 32 for piece in pieces}
    shard_sizes = Counter(shard_by_doc.values())
    assert len(shard_sizes) > 25 and max(shard_sizes.values()) < 80
    assert np.mean([shard_by_doc[n] == shard_by_doc[n + 200] for n in range(800)]) > 0.6


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    pieces = pack(
        make_documents_with_ids(spark, [(1, "a b"), (1, "a b"), (None, None)])
    ).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (1, 3): 2,
        (None, 1): 1,
    }
    assert pack(make_documents(spark, [])).collect() == []


def test_checksums_match_token_ids(spark):
    for piece in queries.training_pieces(
        make_documents(spark, [None, RandomTextGenerator(1).text(900)])
    ).collect():
        assert (
            piece.ids_crc32 == zlib.crc32(piece.ids)
            and len(piece.ids) == 4 * piece.length
        )
