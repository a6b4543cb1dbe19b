"""Small synthetic corpora and helpers for the LLM tests."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.frames import frame
from trackmill.llm import passages

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "x",
    "12 34 !?",
    "Two\x0bWORDS",
    "naïve café 語 😀 e\u0301 \u00a0 \u2003 İstanbul \x00 \x1c end\r\n",
    "<|endoftext|> a\n <|endoftext|>b <|startoftext|> <s> ▁ c ▁d",
    "  it's  they 've\n\n'll  ",
)

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "start",
    "end",
    "key",
    "row",
    "home",
    "score",
    "spans",
    "kept",
    "shard",
    "ids",
    "part",
)


class RandomTextGenerator:
    """Generates random text from a vocabulary large enough to avoid accidental phrase overlap."""

    def __init__(
        self, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
    ) -> None:
        self.random = random.Random(seed)
        lengths = (self.random.randint(2, 9) for _ in range(3000))
        self._vocabulary = [
            "".join(self.random.choices(alphabet, k=length)) for length in lengths
        ]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self._vocabulary, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("clash")))


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential ids starting at 0."""
    return make_documents_with_ids(spark, list(enumerate(texts)))


def make_documents_with_ids(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        frame(spark, "doc_id long, text string", rows).repartition(3)
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def count_retried_pairs(monkeypatch) -> list[int]:
    """Return a list that records the pair count of each passage verification after the first."""
    match = passages._match
    match_tiles = passages._match_tiles
    pair_counts = []

    def match_spy(pairs, *args):
        pair_counts.append(pairs.count() if pair_counts else 0)
        return match(pairs, *args)

    def match_tiles_spy(probes, candidates, rule):
        pair_counts.append(probes.join(candidates, "tile").count())
        return match_tiles(probes, candidates, rule)

    monkeypatch.setattr(passages, "_match", match_spy)
    monkeypatch.setattr(passages, "_match_tiles", match_tiles_spy)
    return pair_counts


def make_merged_word_texts(num_variants: int) -> list[str]:
    """Build a base text and excerpts that each replace a span of its words with one unique word.

    Every text shares shingles with all the others, but none has a near duplicate.
    """
    words = RandomTextGenerator(8).words(100)
    spans = [
        (start, start + 2 + extra) for extra in range(40) for start in range(5, 45, 6)
    ]
    variants = (
        [*words[:a], f"<{a}-{b}>", *words[b:]][:50] for a, b in spans[:num_variants]
    )
    return [" ".join(text) for text in (words, *variants)]


def record_stored_row_counts(monkeypatch) -> list[int]:
    """Return a list that records the row count of each DataFrame materialized by passage removal."""
    original_stored, row_counts = passages.stored, []

    def stored_spy(df):
        result = original_stored(df)
        row_counts.append(result.count())
        return result

    monkeypatch.setattr(passages, "stored", stored_spy)
    return row_counts
