import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    enumerate_segmentations,
    read_document_column,
)
from trackform.errors import InputError
from trackform.llm import queries
from trackform.llm.arrays import Packed
from trackform.llm.lattice import Lattice
from trackform.llm.pieces import decode, encode
from trackform.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, build_vocabulary
from trackform.sources.tables import create_small_dataframe


def test_edge_case_texts_round_trip(spark, vocabulary):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "x")]
    encoded = encode(
        make_documents_df(spark, rows, extra=("piece_ids", "_spare0")), vocabulary
    )
    decoded = decode(encoded.drop("text"), vocabulary).collect()
    assert sort_rows((row.doc_id, row.text) for row in decoded) == sort_rows(rows)
    assert all(
        row.round_trip and row.n_pieces == len(row.piece_ids or ()) for row in decoded
    )
    assert {row.doc_id: row.piece_ids for row in decoded if not row.text} == {
        0: None,
        1: [],
    }
    assert {row._spare0 for row in decoded} == {"mine"}


@settings(deadline=None, max_examples=150)
@given(
    texts=st.lists(st.text(), min_size=1, max_size=4),
    sharpness=st.sampled_from([0, 0.5, 50]),
)
def test_sampled_pieces_concatenate_to_original_text(vocabulary, texts, sharpness):
    lattice = Lattice(Packed.of(pa.array(texts)), vocabulary)
    offsets, ids = lattice.sample(
        sharpness * vocabulary.log_probs, np.arange(len(texts))
    )
    pieces = [
        vocabulary.spellings.take(row).to_pylist()
        for row in np.split(ids, offsets[1:-1])
    ]
    assert [b"".join(row).decode() for row in pieces] == texts


@pytest.mark.parametrize("sharpness", [0.0, 0.5, 1.0])
def test_sample_frequencies_match_segmentation_probabilities(
    spark, toy_vocabulary, toy_pieces, sharpness
):
    text, n_rows = "abab ?bé", 20_000
    docs = spark.range(n_rows).selectExpr("id AS doc_id", f"'{text}' AS text")
    encoded = encode(docs, toy_vocabulary, sharpness=sharpness).toArrow()
    sample_counts = Counter(map(tuple, encoded["piece_ids"].to_pylist()))
    segmentations = enumerate_segmentations(
        f" {text}", toy_pieces, toy_vocabulary.byte_ids
    )
    weights = np.exp(
        [sharpness * toy_vocabulary.log_probs[list(ids)].sum() for ids in segmentations]
    )
    assert set(sample_counts) <= set(segmentations)
    for ids, expected in zip(segmentations, n_rows * weights / weights.sum()):
        assert abs(sample_counts[ids] - expected) < 4.5 * expected**0.5 + 2


def test_sampling_depends_only_on_seed_key_and_text(spark, vocabulary):
    rows = [(n, f"Internationalisation of {n % 3} understandings") for n in range(60)]

    def sample_piece_ids(docs, seed=0):
        return dict(
            encode(docs, vocabulary, seed=seed).select("doc_id", "piece_ids").collect()
        )

    baseline = sample_piece_ids(make_documents_df(spark, rows))
    resampled = sample_piece_ids(
        make_documents_df(spark, [(99, "another text"), *rows[::-2]]).coalesce(1)
    )
    assert all(
        baseline[doc_id] == ids for doc_id, ids in resampled.items() if doc_id != 99
    )
    assert len(set(map(tuple, baseline.values()))) > 10
    assert sample_piece_ids(make_documents_df(spark, rows), seed=1) != baseline


def test_lattice_chunk_size_does_not_affect_results(vocabulary):
    texts = Packed.of(pa.array(EDGE_CASE_TEXTS))
    seeds = np.arange(len(EDGE_CASE_TEXTS))
    unchunked, chunked = (Lattice(texts, vocabulary, size) for size in (10**9, 900))
    for actual, reference in zip(
        *(
            lattice.sample(vocabulary.log_probs, seeds)
            for lattice in (chunked, unchunked)
        )
    ):
        assert actual.tolist() == reference.tolist()
    expected = unchunked.log_likelihoods(vocabulary.log_probs)
    assert chunked.log_likelihoods(vocabulary.log_probs) == pytest.approx(expected)


def test_invalid_ids_decode_to_replacement_characters(spark, vocabulary):
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    df = create_small_dataframe(
        spark, [([1, None, -5, 10**6, lead_byte_id, 2],)], "piece_ids array<int>"
    )
    assert decode(df, vocabulary).first().text == "�" * 4


def test_rejects_vocabulary_without_byte_fallback(spark):
    with pytest.raises(InputError, match="byte fallback"):
        encode(make_documents_df(spark, []), build_vocabulary([None, "a"], [0, -0.5]))


def test_empty_table(spark, vocabulary):
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_sentencepiece_library_decodes_query_output(spark, small_data):
    texts = read_document_column(small_data)
    model = SentencePieceProcessor(
        model_file=f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{queries.PIECE_MODEL_FILE}"
    )
    encoded = queries.sampled_pieces(spark, small_data).collect()
    assert {row.doc_id: model.decode(row.piece_ids) for row in encoded} == texts
