"""SentencePiece encoding and decoding of DataFrames, without a shuffle.

The compiled ``PieceTransducer`` is proportional in size to its vocabulary and is broadcast to the executors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.batches import map_texts, configure_worker_import_path
from airside.llm.transducer import PieceTransducer

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"


def encode_pieces(
    docs: DataFrame, transducer: PieceTransducer, *, verify: bool = True
) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and, if ``verify`` is set, ``reversible`` (whether the text round-trips).

    A null or empty text has no pieces, texts are never truncated, and duplicate rows get the same
    result. No BOS or EOS token is added. A text fails to round-trip only if normalisation is lossy,
    for example when the text itself contains the space mark U+2581. Empty input produces empty
    output, and existing columns with these names are overwritten.
    """
    transducer_bc = docs.sparkSession.sparkContext.broadcast(transducer)

    def encode_batch(batch: pa.Array) -> dict:
        texts = batch.to_pylist()
        encoded = [transducer_bc.value.encode(text) for text in texts]
        piece_counts = [len(ids) for ids in encoded]
        return {
            "piece_ids": pa.ListArray.from_arrays(
                np.cumsum([0, *piece_counts]), np.concatenate(encoded)
            ),
            "n_pieces": piece_counts,
            "reversible": (
                transducer_bc.value.decode(ids) == text
                for ids, text in zip(encoded, texts, strict=True)
            ),
        }

    return map_texts(
        docs,
        encode_batch,
        "piece_ids array<int>, n_pieces long"
        + (", reversible boolean" if verify else ""),
    )


def decode_pieces(df: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Decode ``piece_ids`` into ``text``. A null array decodes to an empty string, and a null id to the unknown piece.

    Arrays are never truncated, and duplicate rows get the same result. Empty input produces empty output,
    and an existing ``text`` column is overwritten.
    """
    transducer_bc = df.sparkSession.sparkContext.broadcast(transducer)

    def decode(batch: pa.Array) -> pa.Array:
        id_lists = (ids.values.fill_null(-1).to_numpy() for ids in batch)
        return pa.array(map(transducer_bc.value.decode, id_lists), pa.string())

    configure_worker_import_path(df.sparkSession)
    return df.withColumn(
        "text", F.arrow_udf(decode, "string")(F.coalesce("piece_ids", F.array()))
    )
