import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from geocloak.llm import jobs, packing
from geocloak.llm.packing import assemble_sequences, pack_documents
from geocloak.llm.vocabularies import ID_TYPE, resolve_tokenizer_path
from tests.llm.made_up import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize("name", [jobs.BPE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_pieces_fill_sequences_and_reconstruct_every_document(spark, monkeypatch, name):
    monkeypatch.setattr(packing, "BLOCK_BYTES", 500)
    rows = make_edge_case_documents(*(generate_text(n, n) for n in range(60)))
    packed_df = pack_documents(
        documents(spark, rows), resolve_tokenizer_path(name), 50, 1
    )

    position, reconstructed = 0, []
    for piece in packed_df.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 50
        ) and piece.offset + piece.length <= 50
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(reconstructed[-1][2])
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, ID_TYPE).tolist())
        position += piece.length
    expected = zip(rows, reference_token_ids(name, [text for _, text in rows]))
    assert sort_rows(reconstructed) == sort_rows(
        (row[0], len(ids), ids) for row, ids in expected
    )

    sequences = (
        assemble_sequences(packed_df, 50, pad_id=7).orderBy("sequence_id").collect()
    )
    token_stream = [id_ for _, _, ids in reconstructed for id_ in ids] + [7] * (
        -position % 50
    )
    assert (
        np.frombuffer(
            b"".join(sequence.ids for sequence in sequences), ID_TYPE
        ).tolist()
        == token_stream
    )
    assert (
        sum(
            boundary.length
            for sequence in sequences
            for boundary in sequence.boundaries
        )
        == position
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(jobs.BPE_TOKENIZER_FILE), 8, 1
        ).count()
        == 0
    )


def test_job_returns_checksum_for_each_piece(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    token_ids_by_doc = dict(
        zip(docs["doc_id"], reference_token_ids(jobs.BPE_TOKENIZER_FILE, docs["text"]))
    )
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids_by_doc[piece.doc_id][piece.start :][: piece.length], ID_TYPE
            )
        )
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert max(piece.sequence_id for piece in pieces) == (total_tokens - 1) // 2048
