import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, make_corpus, add_dirty_rows
from tests.support import collect_dicts, collect_sorted_tuples
from tillwatch.llm import mixing
from tillwatch.llm.mixing import assign_cyclic_weights, mix_sources


def make_sized_corpus(spark, sizes: list[tuple[str | None, int]]):
    return make_corpus(
        spark,
        ["word " * size or None for _, size in sizes],
        source=lambda doc_id: sizes[doc_id][0],
    )


def weights(spark, *pairs):
    return spark.createDataFrame(list(pairs), "source string, weight double")


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = make_sized_corpus(
        spark, [(source, 1) for source in (None, "a", "B", "", "😀", "￿", "a")]
    )
    assert dict(assign_cyclic_weights(docs, (1, 2, 3)).collect()) == {
        "": 1,
        "B": 2,
        "a": 3,
        "￿": 1,
        "😀": 2,
        None: 3,
    }


def test_redistributes_budget_until_no_source_exceeds_its_cap(spark):
    # Of the 1000-word budget, "c" is capped at 30. Two thirds of the remainder then exceeds the cap of 600 for "b".
    docs = add_dirty_rows(
        make_sized_corpus(
            spark, [("a", 790), ("b", 150), ("b", 50), ("c", 10), (None, 0)]
        )
    )
    mix = mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    assert collect_by_id(mix.usage(), "size", "source_size", "target", "taken") == {
        0: (790, 790, 370, 370),
        1: (150, 200, 600, 450),
        2: (50, 200, 600, 150),
        3: (10, 10, 30, 30),
        4: (0, 0, 0, 0),
    }
    mixed_df = mix.documents(docs)
    assert mixed_df.columns == [*docs.columns, "mix"]
    assert Counter(row.doc_id for row in mixed_df.collect()) == {0: 1, 1: 3, 2: 3, 3: 3}


def test_quotas_match_sainte_lague_allocation_and_blocks_are_full(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MIN_BLOCKS", 100)
    rng = random.Random(0)
    sizes = [
        (rng.choice(["a", "a", "a", "b", None]), rng.randrange(200)) for _ in range(300)
    ] + [("b", 30_000)]
    source_weights = {"a": 1.0, "b": 2.2, None: 1.3}

    def build_mix(docs, seed):
        return mix_sources(
            docs,
            weights(spark, *source_weights.items()),
            0.5,
            block_words=50,
            blocks_per_shard=7,
            seed=seed,
        )

    mix = build_mix(make_sized_corpus(spark, sizes), 1)
    allocated_blocks, expected = Counter(), Counter()
    for block_index in range(round(sum(size for _, size in sizes) * 0.5 / 50)):
        source = max(
            source_weights,
            key=lambda source: Fraction(str(source_weights[source]))
            / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[source] += 1
        expected[block_index // 7, source] += 1
    assert {
        (shard, source): quota for shard, source, quota in mix.quotas().collect()
    } == expected
    assert {
        total
        for _, _, total in mix.spans.groupBy("source", "block")
        .agg(F.sum("n_words"))
        .collect()
    } == {50}

    sampled_word_counts = collect_by_id(mix.usage(), "taken")
    assert sampled_word_counts == collect_by_id(
        build_mix(make_sized_corpus(spark, sizes).repartition(5), 1).usage(), "taken"
    )
    assert sampled_word_counts != collect_by_id(
        build_mix(make_sized_corpus(spark, sizes), 2).usage(), "taken"
    )


def test_excludes_unweighted_sources_and_breaks_ties_by_source_order(spark):
    docs = make_sized_corpus(spark, [("a", 2), ("b", 2), ("c", 2), ("d", 1)])
    mix = mix_sources(
        docs,
        weights(spark, ("a", 1.0), ("a", 0.5), ("b", 1.0), ("c", None), ("gone", 5.0)),
    )
    assert collect_sorted_tuples(mix.usage(), "doc_id", "target", "taken") == [
        (0, 3.5, 4),
        (1, 3.5, 3),
        (2, 0, 0),
        (3, 0, 0),
    ]


@pytest.mark.parametrize("sizes", [[], [("a", 0), (None, 0)]])
def test_handles_corpus_without_words(spark, sizes):
    docs = make_sized_corpus(spark, sizes)
    assert [
        row["taken"]
        for row in collect_dicts(
            mix_sources(docs, assign_cyclic_weights(docs, [1])).usage()
        )
    ] == [0] * len(sizes)
