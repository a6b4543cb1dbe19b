import lzma
import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
)
from trackmill.llm import queries
from trackmill.llm.context_tree import context_tree_scores
from trackmill.llm.unigram import unigram_scores


def split_words(text):
    return (text or "").encode().lower().split()


class ReferenceContextTree:
    """Reference context-tree weighting model; each prediction is a ratio of block probabilities."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(Counter)
        self.children = defaultdict(set)
        self.estimated = defaultdict(float)
        for text in texts:
            for context, prefix, bit in self.decisions(text):
                for context_length in range(depth + 1):
                    node = (context[:context_length], prefix)
                    self.estimated[node] += self.step(node, bit)
                    self.counts[node][bit] += 1
                    self.children[node].add((context[: context_length + 1], prefix))
        self.weighted = cache(self.weighted)

    def decisions(self, text):
        data = b"\n" * self.depth + b" ".join(split_words(text)) + b"\n"
        for position in range(self.depth, len(data)):
            bits = f"{data[position]:08b}"
            for bit_index in range(8):
                yield data[position - self.depth : position][::-1], bits[
                    :bit_index
                ], bits[bit_index]

    def step(self, node, bit):
        return math.log(
            (self.counts[node][bit] + 0.5) / (self.counts[node].total() + 1)
        )

    def weighted(self, node, context=None, bit=None):
        """Return a node's weighted log probability, including `bit` in `context` if given."""
        leaf_log_prob = self.estimated[node] + (self.step(node, bit) if bit else 0)
        if len(node[0]) == self.depth:
            return leaf_log_prob
        next_node = (context[: len(node[0]) + 1], node[1]) if bit else None
        split_log_prob = sum(
            self.weighted(child) for child in self.children[node] - {next_node}
        )
        split_log_prob += self.weighted(next_node, context, bit) if bit else 0
        return (
            max(leaf_log_prob, split_log_prob)
            + math.log1p(math.exp(-abs(leaf_log_prob - split_log_prob)))
            - math.log(2)
        )

    def score(self, text):
        log_ratios = (
            self.weighted((b"", prefix), context, bit) - self.weighted((b"", prefix))
            for context, prefix, bit in self.decisions(text)
        )
        return sum(log_ratios) / math.log(10)


@pytest.mark.parametrize("depth, broadcast_keys", [(1, 10_000), (3, 0), (5, 200)])
def test_context_tree_scores_match_reference(spark, depth, broadcast_keys):
    generator = RandomTextGenerator(depth, "abcdé")
    vocabulary = generator.words(12)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generator.random.choices(vocabulary, k=25)) for _ in range(12)),
    ]
    model = ReferenceContextTree([text for n, text in enumerate(texts) if n % 3], depth)
    docs = make_documents(spark, texts)
    is_training = col("doc_id") % 3 != 0
    result = collect_sorted_by_id(
        context_tree_scores(docs, is_training, depth, broadcast_keys)
    )
    assert [row.score for row in result] == pytest.approx(
        list(map(model.score, texts)), rel=1e-8
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100, 10_000])
def test_unigram_scores_match_reference(spark, broadcast_keys):
    generator = RandomTextGenerator(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generator.text(200_000),
        *(generator.text(60) for _ in range(30)),
    ]
    token_lists = [[*split_words(text), None] for text in texts]
    counts = Counter(token for tokens in token_lists[1::2] for token in tokens)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    result = unigram_scores(
        make_documents(spark, texts), col("doc_id") % 2 == 1, broadcast_keys
    )
    for row, tokens in zip(collect_sorted_by_id(result), token_lists, strict=True):
        expected_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        in_vocab_count = sum(token in counts for token in tokens)
        assert row[1:] == (
            len(tokens),
            in_vocab_count,
            counts.total(),
            pytest.approx(expected_score),
        )


def test_untrained_model_scores_eight_bits_per_byte_for_every_row(spark):
    long_text = RandomTextGenerator(1, "abc").text(200_000)
    docs = make_documents_with_ids(
        spark, [(1, "A  b"), (1, "A  b"), (2, long_text), (None, None)]
    )
    result = collect_sorted_by_id(context_tree_scores(docs, lit(None).cast("boolean")))
    assert [row[:2] for row in result] == [
        (1, 4),
        (1, 4),
        (2, len(long_text) + 1),
        (None, 1),
    ]
    assert [row.bits_per_byte for row in result] == pytest.approx([8] * 4)


def test_handles_empty_input(spark):
    for score_fn in (context_tree_scores, unigram_scores):
        assert score_fn(make_documents(spark, []), lit(True)).collect() == []


def test_model_compresses_held_out_text_better_than_lzma(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores = queries.lm_scoring(spark, data_dir).filter("held_out")
    rows = scores.join(queries.read_documents(spark, data_dir), "doc_id").collect()
    compressed = lzma.compress(
        b"\n".join(b" ".join(split_words(row.text)) for row in rows)
    )
    assert 0 < -sum(row.score for row in rows) / math.log10(256) < 0.9 * len(compressed)
