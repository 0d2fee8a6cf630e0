import pyarrow.parquet as pq
import regex
from hypothesis import given
from hypothesis import strategies as st

from geocloak.llm import jobs
from geocloak.llm.token_counts import (
    WORD_PATTERN,
    LongestMatchAutomaton,
    count_word_pieces,
)
from geocloak.llm.vocabularies import read_word_pieces, resolve_tokenizer_path
from tests.llm.made_up import documents, sort_rows, make_edge_case_documents


def count_greedy_tokens(word, vocab):
    start = count = 0
    while start < len(word):
        ends = range(min(len(word), start + 30), start, -1)
        start = next(
            (end for end in ends if "##" * (start > 0) + word[start:end] in vocab), None
        )
        if start is None:
            return None
        count += 1
    return count


def brute_force_counts(text, vocab):
    counts = [
        count_greedy_tokens(word, vocab)
        for word in regex.findall(WORD_PATTERN, text or "")
    ]
    return len(counts), sum(count or 1 for count in counts), counts.count(None)


@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,4}", fullmatch=True), max_size=14),
    st.text("ab", min_size=1),
)
def test_automaton_count_matches_greedy_tokenization(vocab, word):
    assert LongestMatchAutomaton(vocab).count(word) == count_greedy_tokens(word, vocab)


def test_counts_match_brute_force(spark):
    vocab = read_word_pieces(resolve_tokenizer_path(jobs.WORD_PIECES_FILE))
    rows = make_edge_case_documents(
        "ab" * 20_000,
        "## ##x # a##b",
        "unbelievably, antidisestablishmentarian\U00013000!",
    )
    actual = count_word_pieces(documents(spark, rows), vocab).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force_counts(text, vocab)) for doc_id, text in rows
    )
    assert any(row.n_unknown for row in actual)


def test_job_matches_brute_force(spark, sample_dir):
    vocab = read_word_pieces(resolve_tokenizer_path("piece_bpe_32k.model"))
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], *brute_force_counts(row["text"], vocab)) for row in docs
    ]
    assert sort_rows(jobs.word_piece_counts(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_handles_empty_input_and_null_text(spark):
    assert count_word_pieces(documents(spark, []), ["a"]).count() == 0
    assert count_word_pieces(documents(spark, [(1, None)]), ["a"]).collect() == [
        (1, 0, 0, 0)
    ]
