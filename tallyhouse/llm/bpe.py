"""Byte-level BPE encoding and decoding, splitting texts at boundaries that no merge can cross.

Two bytes can never be merged unless they are adjacent in some vocabulary token. Splitting between
such bytes and at the tokenizer's word boundaries yields short fragments that can be encoded
independently. A task encodes each distinct fragment in a batch once and concatenates the results,
producing exactly the same ids as the tokenizers library. No shuffle is required.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tallyhouse.llm.byte_pairs import Vocabulary
from tallyhouse.llm.documents import map_texts


class BytePairCodec:
    """A BPE tokenizer loaded from a JSON file, which only needs to be readable on the driver.

    Encoding and decoding return one row per input row, including duplicates, so empty input gives
    empty output. Nulls are treated as empty values, and values are never truncated. Only the columns
    listed in `keep` are passed through, with their nulls preserved.
    """

    def __init__(self, tokenizer_file: str):
        self._vocabulary = Vocabulary(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Encode each text into `ids` (little-endian 32-bit, as binary) and count them in `n_tokens`.

        Special tokens that appear literally in a text map to their own ids; none are added.
        """
        encoded_df = self._convert(docs, keep, "text", Vocabulary.encode, "ids binary")
        return encoded_df.withColumn("n_tokens", expr("length(ids) div 4"))

    def decode(
        self, encoded_df: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Decode each row's `ids` into `text`, including special tokens.

        Unknown ids are skipped. A partial character at the start or end becomes U+FFFD.
        """
        return self._convert(encoded_df, keep, "ids", Vocabulary.decode, "text string")

    def _convert(
        self,
        df: DataFrame,
        keep: Sequence[str],
        input_col: str,
        convert: Callable,
        output_ddl: str,
    ) -> DataFrame:
        vocabulary = self._vocabulary
        output_col = output_ddl.split()[0]
        if output_col in keep:
            raise ValueError(f"{output_col} is the result, and cannot be kept as well")

        def convert_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *passthrough, values = batch.columns
                yield pa.record_batch(
                    [*passthrough, convert(vocabulary, values)], [*keep, output_col]
                )

        values = coalesce(col(input_col).cast("binary"), lit(b"")).alias(output_col)
        ddl_parts = filter(None, [df.select(*keep).schema.toDDL(), output_ddl])
        return map_texts(
            df.select(*keep, values), convert_batches, ", ".join(ddl_parts)
        )
