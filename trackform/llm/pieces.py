"""SentencePiece encoding with sampled segmentations, and lossless decoding.

Segmentations are drawn by forward filtering and backward sampling (Kudo, "Subword Regularization",
2018). Encoding and decoding are both row-wise and require no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from trackform.errors import InputError
from trackform.llm.arrays import (
    Packed,
    make_list_array,
    lengths_to_offsets,
    decode_strings,
    make_struct_array,
    text_udf,
)
from trackform.llm.documents import with_struct_fields
from trackform.llm.lattice import Lattice
from trackform.llm.vocabulary import Vocabulary

# Sampling uses about 80 bytes of memory per byte of text.
_CHUNK_BYTES = 1 << 20


def _decode_piece_ids(piece_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = piece_ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    piece_bytes = Packed.of(
        vocabulary.spellings.take(valid_ids).fill_null("�".encode())
    )
    row_offsets = lengths_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())
    texts = decode_strings(
        Packed(piece_bytes.data, piece_bytes.offsets[row_offsets]).to_arrow()
    )
    if vocabulary.leading_space:
        texts = [text.removeprefix(" ") for text in texts]
    return pa.array(texts, pa.string(), np.asarray(piece_ids.is_null()))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    sharpness: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Append ``piece_ids``, ``n_pieces`` and ``round_trip`` (whether the ids decode to the text).

    A segmentation is sampled in proportion to its probability raised to the power ``sharpness``: 0
    samples uniformly, and large values pick the most likely one. Sampling depends only on ``seed``,
    the row's ``key`` and its text, so it is deterministic across retries, partitionings and
    duplicate rows. A null key is treated like any other value. Text is not normalised, and unknown
    characters fall back to byte pieces. Null text gives null ids; empty text gives an empty array.
    """
    if not vocabulary.is_lossless:
        raise InputError("Lossless encoding needs a vocabulary with byte fallback")

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        packed = Packed.of(texts)
        lattice = Lattice(
            packed.indented() if vocabulary.leading_space else packed, vocabulary
        )
        offsets, ids = lattice.sample(
            sharpness * vocabulary.log_probs, seeds.to_numpy()
        )
        piece_ids = make_list_array(offsets, ids, texts.is_null())
        round_trip = pc.equal(
            _decode_piece_ids(piece_ids, vocabulary), texts
        ).fill_null(True)
        return make_struct_array(
            piece_ids=piece_ids, n_pieces=np.diff(offsets), round_trip=round_trip
        )

    schema = "piece_ids array<int>, n_pieces long, round_trip boolean"
    encode_udf = text_udf(encode_batch, schema, _CHUNK_BYTES)
    return with_struct_fields(
        docs, encode_udf("text", xxhash64(lit(seed), col(key).cast("string")))
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``piece_ids`` into the ``text`` column. A null array gives null text.

    Control pieces decode to the empty string. Null or unknown ids and invalid UTF-8 become U+FFFD.
    """

    def decode_batch(piece_ids: pa.Array) -> pa.Array:
        return _decode_piece_ids(piece_ids, vocabulary)

    return df.withColumn("text", arrow_udf(decode_batch, "string")("piece_ids"))
