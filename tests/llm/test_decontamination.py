import random
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_prose,
    replace_random_words,
    add_dirty_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from tillwatch.llm.decontamination import (
    SeedDesign,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)


def make_benchmark(spark, texts):
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    )


def overlaps(text: str, item: str) -> bool:
    doc_words, item_words = text.split(), item.split()
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + pos < len(doc_words) and doc_words[offset + pos] == word
            for pos, word in enumerate(item_words)
        ]
        if any(
            sum(matches[start : start + 13]) >= 11 for start in range(len(item_words))
        ):
            return True
    return False


def test_overlap_allows_two_substitutions_but_not_three(spark):
    item = [f"w{pos}" for pos in range(13)]
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if pos in edit else word for pos, word in enumerate(item))
        for edit in edits
    ]
    flags = collect_by_id(
        flag_contaminated(
            make_corpus(spark, texts), make_benchmark(spark, [" ".join(item)])
        ),
        "contaminated",
    )
    assert flags == {doc_id: len(edit) == 2 for doc_id, edit in enumerate(edits)}


@pytest.mark.parametrize("crowded", [128, 0])
def test_overlaps_match_brute_force(spark, crowded):
    rng = random.Random(0)
    items = [generate_prose(rng, rng.randint(14, 30)) for _ in range(6)]
    leaks = [
        replace_random_words(rng, rng.choice(items), rng.randrange(10))
        for _ in range(80)
    ]
    texts = [
        f"{generate_prose(rng, rng.randrange(9))} {leak} {generate_prose(rng, rng.randrange(9))}"
        for leak in leaks
    ]
    expected = [
        (i, j)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
        if overlaps(text, item)
    ]
    assert 20 < len(expected) < 70
    overlaps_df = find_overlaps(
        make_corpus(spark, texts), make_benchmark(spark, items), crowded=crowded
    )
    assert collect_sorted_tuples(overlaps_df, "doc_id", "item_id") == expected


def test_shared_template_alone_is_not_an_overlap(spark):
    template = "which of the following statements is true about"
    items = [f"{template} a{i} b{i} c{i} d{i} e{i}" for i in range(500)]
    texts = [
        f"{template} a7 b7 other d7",
        f"{template} a7 b7 c8 d8 e9",
        *(f"{template} x{n} y z" for n in range(500)),
    ]
    assert collect_sorted_tuples(
        find_overlaps(make_corpus(spark, texts), make_benchmark(spark, items)),
        "doc_id",
        "item_id",
    ) == [(0, 7)]


def test_handles_case_punctuation_short_items_and_dirty_rows(spark):
    question = "Wie groß ist die Straße vor dem alten Haus?"
    items = [None, "", "the of and", question, question]
    texts = [
        "WIE GROSS, ist die\nSTRASSE... vor dem alten Haus",
        f"{generate_prose(random.Random(1), 100_000)} {question}",
    ]
    texts += [question.replace("alten", "neuen"), *EDGE_CASE_TEXTS]
    docs = add_dirty_rows(make_corpus(spark, texts))
    benchmark_df = make_benchmark(spark, items)
    assert collect_sorted_tuples(find_overlaps(docs, benchmark_df)) == [
        (0, 3, 0, 8, 9),
        (1, 3, 100_000, 100_008, 9),
    ]
    filtered_df = drop_contaminated(docs, benchmark_df)
    assert filtered_df.dtypes == docs.dtypes
    assert {row.doc_id for row in filtered_df.collect()} == set(range(2, len(texts)))


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contaminated(
            make_corpus(spark, []), make_benchmark(spark, ["a b c d e f g h i"])
        ).count()
        == 0
    )
    assert collect_by_id(
        flag_contaminated(make_corpus(spark, ["a b", None]), make_benchmark(spark, [])),
        "n_items",
    ) == {0: 0, 1: 0}


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SeedDesign(masks=("1111111",))
