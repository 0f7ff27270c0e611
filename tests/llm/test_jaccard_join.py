import random
from itertools import combinations, pairwise

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    lower_words,
    generate_prose,
    replace_random_words,
    add_dirty_rows,
)
from tillwatch.llm.components import connected_components
from tillwatch.llm.jaccard_join import drop_near_duplicates, similar_documents


def brute_force_jaccard_join(texts: list, n: int, threshold_pct: int) -> dict:
    shingles = [
        {tuple(words[start : start + n]) for start in range(max(len(words) - n, 0) + 1)}
        - {()}
        for words in map(lower_words, texts)
    ]
    component_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = [low if label == high else label for label in component_ids]
    return dict(enumerate(zip(map(len, shingles), component_ids, degrees)))


def run_jaccard_join(docs, *args) -> dict:
    return collect_by_id(
        similar_documents(docs, *args), "n_shingles", "component_id", "n_links"
    )


@pytest.mark.parametrize(
    ("n", "percent", "block_rows"), [(4, 85, 512), (5, 80, 7), (1, 50, 16)]
)
def test_jaccard_join_matches_brute_force(spark, n, percent, block_rows):
    rng = random.Random(n)
    originals = [generate_prose(rng, rng.randint(20, 150)) for _ in range(15)]
    texts = [
        replace_random_words(rng, rng.choice(originals), rng.randrange(4))
        for _ in range(120)
    ]
    texts += [
        replace_random_words(rng, originals[0] + " " + originals[1], rng.randrange(4))
        for _ in range(70)
    ]
    texts += [
        f"{originals[2]} {generate_prose(rng, rng.randrange(20))}" for _ in range(30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(60)]
    base_words = generate_prose(rng, 200).split()
    texts += [
        " ".join(base_words[start : start + 80]) for start in range(0, 120, 4)
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    docs = make_corpus(spark, texts)
    expected = brute_force_jaccard_join(texts, n, percent)
    assert run_jaccard_join(docs, n, percent / 100, block_rows) == expected
    no_link_counts_df = similar_documents(
        docs, n, percent / 100, block_rows, count_links=False
    )
    assert collect_by_id(no_link_counts_df, "n_shingles", "component_id") == {
        doc_id: row[:2] for doc_id, row in expected.items()
    }


def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(count))

    # 17 of 20 shingles is exactly 85%; 25,499 of 30,000 is just below the threshold.
    texts = [
        make_numbered_text("a", 23),
        make_numbered_text("A", 20),
        *(make_numbered_text("b", count + 3) for count in (30_000, 25_499)),
    ]
    assert run_jaccard_join(make_corpus(spark, texts), 4, 0.85) == {
        0: (20, 0, 1),
        1: (17, 0, 1),
        2: (30_000, 2, 0),
        3: (25_499, 3, 0),
    }


def test_dedup_keeps_one_document_per_cluster_with_dirty_rows(spark):
    text = generate_prose(random.Random(0), 100)
    docs = add_dirty_rows(
        make_corpus(spark, [text + " more", text, None, None, "other", "OTHER"])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_by_id(deduped_df, "text") == {
        0: text + " more",
        2: None,
        3: None,
        4: "other",
    }


def test_handles_empty_corpus(spark):
    assert run_jaccard_join(make_corpus(spark, [])) == {}


def test_connected_components_handles_long_chains(spark):
    chains = [
        random.Random(start).sample(range(start, start + 60), 60) for start in (0, 100)
    ]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    edges_df = spark.createDataFrame([*edges, (500, 500)], "a long, b long")
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )
