from hypothesis import given, settings
from hypothesis import strategies as st

from stayscore.llm.token_counts import WordPieceAutomaton, count_tokens
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, split_words


def _count_tokens_greedy(word: str, initial: set[str], continuation: set[str]) -> int:
    """Count tokens by brute-force longest-match-first search; return 0 if no piece matches."""
    count, pieces = 0, initial
    while word:
        matches = [piece for piece in pieces if word.startswith(piece)]
        if not matches:
            return 0
        word, count, pieces = (
            word[max(map(len, matches)) :],
            count + 1,
            continuation - {""},
        )
    return count


_PIECES = st.sets(st.text("ab\xe9", max_size=5), max_size=14)


@settings(max_examples=400, deadline=None, database=None)
@given(
    _PIECES, _PIECES, st.lists(st.text("ab\xe9", min_size=1, max_size=12), max_size=20)
)
def test_automaton_count_matches_greedy_tokenization(initial, continuation, words):
    automaton = WordPieceAutomaton(initial, continuation | {"a", "b"})
    for word in words:
        assert automaton.count(word) == _count_tokens_greedy(
            word, initial, continuation | {"a", "b"}
        )


def test_counts_tokens_for_every_row(spark):
    initial = {"w", "w1", "z" * 50, "un"}
    continuation = {*"0123456789", "23", "z" * 50, "able"}
    rows = [(1, "unable unab w123"), *make_edge_case_rows(10)]
    expected = []
    for doc_id, text in rows:
        counts = [
            _count_tokens_greedy(word, initial, continuation)
            for word in split_words(text)
        ]
        expected.append(
            (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        )
    counts_df = count_tokens(
        documents(spark, rows), WordPieceAutomaton(initial, continuation)
    )
    actual = counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown").collect()
    assert (1, 3, 5, 1) in expected and sort_rows(actual) == sort_rows(expected)
