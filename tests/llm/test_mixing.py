"""Tests for source mixing against hand-computed quotas and a per-leaf sort."""

import random
from collections import Counter, defaultdict

import pytest

from leadlake.llm.mixing import MixConfig, allocate_quotas, mix_sources
from leadlake.llm.queries import TRAINING_MIX, training_mix
from tests.llm.support import SCHEMAS, split_words, read_shared_texts
from tests.support import data_dir, make_df

LEAF_SCHEMA = "domain string, lang string, source string, tokens long"
LEAF_ROWS = [
    ("a", "en", "s1", 10),
    ("a", "en", "s2", 90),
    ("a", "de", "s3", 50),
    ("b", None, None, 1000),
]


@pytest.mark.parametrize(
    "tokens, expected",
    [
        pytest.param(80, [10, 10, 20, 40], id="no shortage"),
        pytest.param(160, [10, 30, 40, 80], id="a source is helped by its sibling"),
        pytest.param(280, [10, 80, 50, 140], id="a language is helped by its sibling"),
        pytest.param(600, [10, 90, 50, 450], id="only then another domain helps"),
        pytest.param(9999, [10, 90, 50, 1000], id="all runs dry"),
        pytest.param(0, [0, 0, 0, 0], id="no budget"),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, tokens, expected):
    quotas = allocate_quotas(
        make_df(spark, LEAF_ROWS, LEAF_SCHEMA), MixConfig(tokens=tokens, max_epochs=1)
    ).collect()
    assert {row.source: row.quota for row in quotas} == dict(
        zip(["s1", "s2", "s3", None], expected)
    )


def test_quotas_sum_to_budget_and_skip_zero_weight_branches(spark):
    rng = random.Random(1)
    leaves = [
        (rng.choice("abc"), rng.choice("xyz"), f"s{n}", rng.randint(1, 10**12))
        for n in range(60)
    ]
    weights = {
        "lang": {"x": 0, "y": 0.3},
        "source": {f"s{n}": rng.random() for n in range(60)},
    }
    config = MixConfig(weights=weights, tokens=17 * 10**12 + 1, max_epochs=2)
    quotas = allocate_quotas(make_df(spark, leaves, LEAF_SCHEMA), config).collect()
    assert sum(row.quota for row in quotas) == config.tokens
    assert all(0 <= row.quota <= 2 * row.tokens and row.lang != "x" for row in quotas)


def test_each_leaf_fills_quota_in_epoch_and_shuffle_order(spark, as_if_large):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["small", None]
    rows = [
        (n, "w " * rng.randint(1, 30), None, rng.choice(sources)) for n in range(400)
    ]
    docs = make_df(
        spark,
        [*rows, (400, None, "xx", "void"), (401, " ", None, "hot")],
        SCHEMAS["documents"],
    )
    rows_by_source = defaultdict(list)
    for row in mix_sources(docs, MixConfig(tokens=10**9, seed=7)).collect():
        rows_by_source[row.source].append(
            (row.epoch, row.shuffle_key, row.doc_id, row.n_tokens)
        )
    assert sum(map(len, rows_by_source.values())) == 3 * len(rows)

    expected = []
    for source_rows in rows_by_source.values():
        running_total = 0
        for epoch, _, doc_id, n_tokens in sorted(source_rows):
            expected += [(doc_id, epoch, min(n_tokens, 1500 - running_total))] * (
                running_total < 1500
            )
            running_total += n_tokens
    mixes = [
        sorted(
            (row.doc_id, row.epoch, row.tokens_used)
            for row in mix_sources(
                input_df, MixConfig(tokens=4500, seed=seed)
            ).collect()
        )
        for input_df, seed in ((docs.repartition(7), 7), (docs, 8))
    ]
    assert mixes[0] == sorted(expected) != mixes[1]


def test_shared_documents_match_target_domain_weights(spark):
    tokens_by_domain = Counter()
    for row in training_mix(spark, data_dir("sf0.01")).collect():
        tokens_by_domain[row.domain] += row.tokens_used
    assert tokens_by_domain.total() == sum(
        len(split_words(text)) for text in read_shared_texts()
    )
    shares = {
        domain: count / tokens_by_domain.total()
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(TRAINING_MIX.weights["domain"], abs=1e-5)


@pytest.mark.parametrize(
    "options",
    [
        {"tokens": -1},
        {"max_epochs": 0},
        {"weights": {"lang": {"en": -1}}},
        {"weights": {"host": {}}},
    ],
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        MixConfig(**options)
