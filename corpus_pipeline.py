"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the full output of the previous stage, and the corpus directory.
Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, length, size, struct, when

from trackmill.llm.batches import stored
from trackmill.llm.decontamination import find_leaks
from trackmill.llm.language import LanguageModel
from trackmill.llm.passages import remove_repeated_passages
from trackmill.llm.queries import read_corpus_table, read_documents, training_pieces
from trackmill.llm.simhash import simhash_groups
from trackmill.operators.joins import lookup_join
from trackmill.session import build_session
from trackmill.sources.parquet import quoted

# Low enough to accept a text that mixes three languages evenly.
MIN_LANGUAGE_SCORE = 0.3


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written in a language learned from the labelled documents.

    Texts that are null or contain no letters are dropped. A null `lang` only excludes a row from
    training. If no row is labelled, no language can be ruled out, so any text with a letter is kept.
    """
    model = LanguageModel.fit(docs)
    text = col("text")
    if not model.languages:
        return docs.filter(text.rlike(r"\p{L}"))
    return docs.filter(model.column(spark, text)["score"] >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Rows with a null id are dropped. Among rows sharing an id, the one whose text sorts last is kept.
    """
    groups = simhash_groups(docs, shingle_words=3, max_distance=2)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    canonical_docs = docs.join(canonical_ids.hint("merge"), "doc_id", "left_semi")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    ranked = canonical_docs.select(
        struct(*map(quoted, docs.columns)).alias("row"), row_number.alias("place")
    )
    return ranked.filter(col("place") == 1).select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and update `n_chars`.

    A document is dropped if its id is null or the removal leaves only whitespace. Other documents
    with nothing to remove pass through unchanged, including null texts and duplicate rows.
    """
    # Carry an is-null flag in place of the text so that nulls can be restored afterwards.
    is_text = {name: name.lower() == "text" for name in docs.columns}
    fields = (
        isnull("text") if is_text[name] else col(quoted(name)) for name in docs.columns
    )
    row = struct(*(field.alias(name) for field, name in zip(fields, docs.columns)))
    deduplicated = remove_repeated_passages(docs, carry=row)

    remaining_text = col("kept")
    is_unchanged = size("removed") == 0
    columns = {name: col("carried")[name] for name in docs.columns}
    columns |= {
        name: when(~columns[name], remaining_text)
        for name in docs.columns
        if is_text[name]
    }
    if "n_chars" in columns:
        new_length = length(remaining_text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            new_length
        )
    filtered = deduplicated.filter(is_unchanged | remaining_text.rlike(r"\S"))
    return filtered.select(*(column.alias(name) for name, column in columns.items()))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    Rows with a null id cannot be checked and are also dropped. Null texts and uncontaminated
    duplicate rows are kept.
    """
    leaks = find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    contaminated_ids = leaks.select(
        col("doc_id").cast(docs.schema["doc_id"].dataType)
    ).distinct()
    rows = docs.select("doc_id", struct(*map(quoted, docs.columns)).alias("row"))
    return lookup_join(
        rows.dropna(subset="doc_id"), contaminated_ids, ["doc_id"], "left_anti"
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of related text, returning one row per piece with its `ids`.

    A null or empty text produces only the end-of-document token id.
    """
    return training_pieces(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
