"""Token counting with an Arrow UDF that encodes texts in batches and returns only the counts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from trackmill.llm.batches import make_text_udf
from trackmill.llm.texts import TextBatch
from trackmill.llm.tokenization import worker_encoder


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = 4 << 20
) -> DataFrame:
    """Count the UTF-8 bytes and tokens in each full `text`, returning `doc_id`, `n_bytes`, `n_tokens`.

    `tokenizer_path` points to a `.json` or `.model` vocabulary. Each batch holds about `batch_bytes`
    of text regardless of row count, and texts are split at safe boundaries before encoding. No
    shuffle is needed, and token ids never leave the Python worker.

    Null and empty texts have zero bytes and tokens. Null ids and duplicate rows are preserved.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(worker_encoder(tokenizer_path).lengths(TextBatch.of(texts)))

    text = col("text").cast("string")
    return docs.select(
        "doc_id",
        coalesce(octet_length(text), lit(0)).cast("long").alias("n_bytes"),
        make_text_udf(docs.sparkSession, count_batch, "long", batch_bytes)(text).alias(
            "n_tokens"
        ),
    )
