from hypothesis import given
from hypothesis import strategies as st

from claimlake.llm.fingerprints import (
    compare_revisions,
    compare_trees,
    fingerprint_documents,
    merkle_tree,
    diff_trees,
)
from tests.llm.corpus import (
    ODD_DOCUMENTS,
    make_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.results import sort_rows, rows

TEXTS = st.text("aé.! \n", max_size=30)


def merkle_diff(old, new):
    return diff_trees(merkle_tree(old)[1], merkle_tree(new)[1])


@given(TEXTS, TEXTS)
def test_root_hashes_match_iff_texts_are_equal(left, right):
    assert (merkle_tree(left)[0] == merkle_tree(right)[0]) == (left == right)
    assert merkle_diff(left, left) == (1, [], [])
    assert 0 <= merkle_diff(left, right)[0] == merkle_diff(right, left)[0] <= 1


@given(TEXTS)
def test_each_level_covers_text_and_refines_parent_level(text):
    sections, paragraphs, sentences = (
        set(level.ends) for level in merkle_tree(text)[1]
    )
    assert sections <= paragraphs <= sentences
    assert max(sections, default=0) == max(sentences, default=0) == len(text)


def test_diff_locates_edited_sentence():
    assert merkle_diff("Één. Two.\nThree.", "Één. Twice.\nThree.") == (
        1 - 12 / 34,
        [(5, 10)],
        [(5, 12)],
    )


def test_inserted_paragraph_changes_at_most_two_sections():
    text = generate_prose(1, 8000)
    offset = text.index("\n", 20_000) + 1
    edited = text[:offset] + "Something new.\n" + text[offset:]
    assert merkle_diff(text, edited)[1:] == ([], [(offset, offset + 15)])
    old_digests, new_digests = (
        {d for d, _ in merkle_tree(t)[1][0].nodes_within([(0, len(t))])}
        for t in (text, edited)
    )
    assert len(old_digests) > 10 and len(new_digests - old_digests) <= 2


def test_duplicated_sentence_is_reported_as_added():
    assert merkle_diff("Same. ", "Same. Same. ")[1:] == ([], [(6, 12)])


def test_fingerprints_edge_case_rows_and_preserves_columns(spark):
    result = fingerprint_documents(
        with_conflicting_columns(make_df(spark, ODD_DOCUMENTS), "Fingerprint", "tree")
    )
    expected = [
        (doc_id, merkle_tree(text or "")[0], "mine")
        for doc_id, text, *_ in ODD_DOCUMENTS
    ]
    assert rows(result, "doc_id", "fingerprint", "_working0") == sort_rows(expected)
    assert rows(fingerprint_documents(make_df(spark, []))) == []


def test_stored_tree_diff_matches_direct_text_diff(spark):
    pairs = make_df(
        spark,
        [(1, "A. B.", "A. C."), (2, None, ""), (3, "A.", None)],
        "id int, old string, new string",
    )
    trees = fingerprint_documents(
        fingerprint_documents(pairs, "old").withColumnRenamed("tree", "before"), "new"
    )
    expected = [(1, 0.6, [(3, 5)], [(3, 5)]), (2, 1.0, [], []), (3, 0.0, [(0, 2)], [])]
    columns = ("id", "likeness", "removed", "added")
    assert rows(compare_trees(trees, "before", "tree"), *columns) == expected
    text_diffs = compare_revisions(pairs, "old", ["new"]).selectExpr(
        "id", "inline(differences)"
    )
    assert rows(text_diffs, *columns) == expected
