"""Contract tests for all document operators: nulls, duplicates, empty input and extra columns."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leadlake import llm
from leadlake.llm.decontamination import find_contamination
from leadlake.llm.host_rules import apply_host_rules
from leadlake.llm.language import identify_languages, train_language_dictionaries
from leadlake.llm.likelihood import score_likelihood
from leadlake.llm.minhash import group_near_duplicates
from leadlake.llm.mixing import MixConfig, mix_sources
from leadlake.llm.quality import train_quality_model, score_quality
from leadlake.llm.repeats import remove_repeats
from leadlake.llm.secrets import (
    generate_training_examples,
    find_secrets,
    train_secret_model,
)
from leadlake.sources import scratch
from tests.llm.support import SCHEMAS, junk, prose
from tests.support import make_df, get_physical_plan, collect_sorted_rows

OPERATORS = {
    "language": lambda docs: identify_languages(
        docs, train_language_dictionaries(docs)
    ),
    "decontamination": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", F.lit(1))
    ),
    "quality": lambda docs: score_quality(
        docs, train_quality_model(docs, docs.withColumn("quality", F.col("doc_id") % 2))
    ),
    "rules": apply_host_rules,
    "likelihood": score_likelihood,
    "mixing": lambda docs: mix_sources(docs, MixConfig(max_epochs=1)),
    "minhash": group_near_duplicates,
    "repeats": remove_repeats,
    "secrets": lambda docs: find_secrets(
        docs, train_secret_model(generate_training_examples(docs, examples=500))
    ),
}

ROWS = [
    (1, prose(1), "ka", "web", 1),
    (1, prose(1), "ka", "web", 1),
    (1, prose(1), "ka", "news", 2),
    (1, prose(2), "ka", "web", 3),
    (2, junk(3), None, None, 4),
    (None, prose(4), "ka", "web", 5),
    (None, prose(5), "ka", "web", 6),
    (3, "", "", "", 7),
    (3, None, "ka", "web", 8),
    (None, None, None, None, None),
]


def find_quoted_names() -> list[str]:
    """Return the names quoted in the operators' source, including all intermediate column names."""
    source = "".join(
        path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
    )
    return sorted(
        {*re.findall(r'"([a-z_]+)"', source), "_salt", "_salts", "_right_source", "a.b"}
    )


@pytest.fixture(scope="module")
def docs(spark):
    return scratch.stage(make_df(spark, ROWS, SCHEMAS["documents"]))


@pytest.fixture(scope="module", params=OPERATORS)
def results(request, docs):
    """Return an operator's name and its output for edge cases, colliding columns and empty input."""
    extra_columns = [
        F.lit("own").alias(name)
        for name in find_quoted_names()
        if name not in docs.columns
    ]
    inputs = [docs, docs.select("*", *extra_columns), scratch.stage(docs.limit(0))]
    with ThreadPoolExecutor(len(inputs)) as pool:
        return request.param, *pool.map(
            lambda df: OPERATORS[request.param](df).toArrow(), inputs
        )


def test_preserves_rows_and_gives_duplicates_identical_results(results, docs):
    name, baseline, _, _ = results
    expected = [row for row in ROWS if row[1] or name != "mixing"]
    assert Counter(collect_sorted_rows(baseline.select(docs.columns))) == Counter(
        expected
    )
    first, second = (row for row in baseline.to_pylist() if row["n_chars"] == 1)
    assert first == second


def test_extra_columns_pass_through_without_affecting_results(results):
    _, baseline, with_extra_columns, _ = results
    assert with_extra_columns.select(baseline.column_names).sort_by(
        "n_chars"
    ) == baseline.sort_by("n_chars")
    passthrough = with_extra_columns.drop_columns(baseline.column_names)
    assert set(passthrough.column_names) == set(find_quoted_names()) - set(
        baseline.column_names
    )
    assert {
        value for column in passthrough.columns for value in column.to_pylist()
    } == {"own"}


def test_empty_input_returns_empty_output(results):
    _, baseline, _, empty = results
    assert empty.num_rows == 0 and empty.column_names == baseline.column_names


@pytest.mark.parametrize("name", ["decontamination", "rules", "mixing", "secrets"])
def test_native_operators_avoid_python_udfs_and_cross_joins(docs, name, monkeypatch):
    plans, original_write = [], scratch._written
    monkeypatch.setattr(
        scratch,
        "_written",
        lambda df, path: plans.append(get_physical_plan(df))
        or original_write(df, path),
    )
    plans.append(get_physical_plan(OPERATORS[name](docs)))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans))


def test_result_join_does_not_shuffle_unused_text_column(docs, as_if_large):
    plan = get_physical_plan(apply_host_rules(docs).select("doc_id", "kept"))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
