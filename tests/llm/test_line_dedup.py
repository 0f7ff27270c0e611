import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    add_typos,
    generate_prose,
    split_words,
    add_dirty_rows,
    with_conflicting_columns,
)
from tillwatch.llm.edit_distance import (
    SIGNATURE_BITS_PER_EDIT,
    compute_signatures,
    within_edits,
)
from tillwatch.llm.line_dedup import (
    drop_repeated_lines,
    remove_repeated_lines,
    repeated_lines,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@settings(max_examples=1500, deadline=None)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 5))
def test_banded_edit_distance_matches_full_matrix(left, right, max_edits):
    distance = edit_distance(left, right)
    assert within_edits(left, right, max_edits) == (distance <= max_edits)
    left_signature, _, right_signature = compute_signatures([left, "between", right])
    assert (
        left_signature ^ right_signature
    ).bit_count() <= SIGNATURE_BITS_PER_EDIT * distance


@pytest.mark.parametrize(
    ("max_edits", "min_length", "block_lines"), [(2, 30, 512), (2, 12, 3), (3, 8, 4)]
)
def test_repeated_lines_match_brute_force(spark, max_edits, min_length, block_lines):
    rng = random.Random(max_edits)
    originals = [generate_prose(rng, rng.randint(1, 12)) for _ in range(25)] + ["", " "]
    originals += [
        f"This notice starts many different lines: {generate_prose(rng, 3)}"
        for _ in range(25)
    ]
    texts = [
        "\n".join(
            add_typos(rng, rng.choice(originals), rng.randrange(6)) for _ in range(6)
        )
        for _ in range(120)
    ]
    texts += EDGE_CASE_TEXTS * 2
    lines = [
        (i, n, line)
        for i, text in enumerate(texts)
        for n, line in enumerate((text or "").split("\n"))
    ]

    def is_duplicate(line: str, other: str) -> bool:
        return (
            line == other
            or min(len(line), len(other)) >= min_length
            and within_edits(line, other, max_edits)
        )

    expected = [
        (doc_id, line_no)
        for index, (doc_id, line_no, line) in enumerate(lines)
        if split_words(line)
        and any(is_duplicate(line, other) for _, _, other in lines[:index])
    ]
    duplicates_df = repeated_lines(
        make_corpus(spark, texts), max_edits, min_length, block_lines
    )
    assert sorted(map(tuple, duplicates_df.collect())) == expected


def test_dedup_keeps_first_occurrence_of_each_line_with_dirty_rows(spark):
    boilerplate = "Subscribe to our newsletter for more"
    long_line = generate_prose(random.Random(0), 30_000)
    texts = [
        f"{boilerplate}\n\nPage 1\n{long_line}",
        "Subscribe to our newslettr for more!\n\nPage 2\nPage 2",
        f"Subscribe to our newsletter for less\nX{long_line}Y\n",
        None,
        "",
    ]
    assert collect_by_id(
        remove_repeated_lines(add_dirty_rows(make_corpus(spark, texts))),
        "text",
        "n_lines",
        "n_removed",
    ) == {
        0: (texts[0], 4, 0),
        1: ("\nPage 2", 4, 2),
        2: ("Subscribe to our newsletter for less\n", 3, 1),
        3: (None, 0, 0),
        4: ("", 0, 0),
    }


def test_dedup_preserves_columns_and_drops_emptied_documents(spark):
    docs = with_conflicting_columns(
        make_corpus(spark, ["a\nb", "b\n\na", "c\na", None])
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_by_id(deduped_df, "text", "n_chars", "row") == {
        0: ("a\nb", 3, "row"),
        2: ("c", 1, "row"),
        3: (None, 0, "row"),
    }


def test_handles_empty_corpus(spark):
    assert remove_repeated_lines(make_corpus(spark, [])).count() == 0
