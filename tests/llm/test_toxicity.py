import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_prose,
    add_dirty_rows,
    with_conflicting_columns,
)
from tillwatch.llm.toxicity import FtrlOptimiser, score_toxicity, train_toxicity


def make_labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, toxic int")
    )


def test_ftrl_update_matches_manual_calculation():
    optimiser = FtrlOptimiser(alpha=0.5, beta=1.0, l1=0.6, l2=1.0)
    z, n = optimiser.update(np.zeros(2), np.zeros(2), np.array([1.0, 2.0]), label=1)
    assert (z.tolist(), n.tolist()) == ([-0.5, -1.0], [0.25, 1.0])
    assert optimiser.weights(z, n).tolist() == pytest.approx(
        [0, (1 - 0.6) / ((1 + 1) / 0.5 + 1)]
    )


def test_learns_unigrams_bigrams_and_skip_grams_across_shards(spark):
    # Synthetic insults: a unigram, a bigram and a skip-gram. The words in the last two are non-toxic on their own.
    rng = random.Random(0)
    texts = []
    labels = [int(doc_id % 4 == 0) for doc_id in range(1600)]
    for label in labels:
        insult = (
            rng.choice(["Blorf!", "mud face", f"go {generate_prose(rng, 1)} away"])
            if label
            else ""
        )
        parts = "face", "mud", insult, "away", "go"
        texts.append(
            " ".join(
                f"{part} {generate_prose(rng, rng.randint(3, 20))}" for part in parts
            )
        )
    docs_df = make_corpus(
        spark,
        texts + [f"{generate_prose(rng, 100_000)} blorf", generate_prose(rng, 100_000)],
    )
    train_labels = [
        *enumerate(labels[:1200]),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (99_999, 1),
    ]
    model = train_toxicity(
        add_dirty_rows(docs_df), make_labels(spark, train_labels), docs_per_lane=500
    )

    scores = collect_by_id(score_toxicity(docs_df, model), "score")
    assert [int(scores[doc_id] >= 0.7) for doc_id in range(1200, 1602)] == [
        *labels[1200:],
        1,
        0,
    ]
    assert len(model.keys) < 30
    edge_case_rows = score_toxicity(
        add_dirty_rows(make_corpus(spark, EDGE_CASE_TEXTS)), model
    ).collect()
    assert len(edge_case_rows) == 4 * len(EDGE_CASE_TEXTS) and all(
        0 < row.score < 0.1 for row in edge_case_rows
    )


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25), ([(0, 1), (1, 0)], 0.5)]
)
def test_too_few_labels_produce_constant_score(spark, known, score):
    docs_df = make_corpus(spark, ["a b", None])
    model = train_toxicity(docs_df, make_labels(spark, known), FtrlOptimiser(epochs=1))
    assert collect_by_id(score_toxicity(docs_df, model), "score") == pytest.approx(
        {0: score, 1: score}
    )
