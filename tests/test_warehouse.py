"""Check that column names and surrogate keys are stable once assigned. All people are fictional."""

import itertools

import pytest

from leadlake.operators.gold import LEAD_SCHEMA
from leadlake.operators.naming import FACT_COLUMNS
from leadlake.plans.etl import registry, warehouse
from leadlake.schemas import SILVER_ANSWERS, SILVER_QUESTIONS
from leadlake.sources import layered
from leadlake.statements import render_statement
from tests.odd_tables import RUN_DATES
from tests.support import (
    Stop,
    assert_same_rows,
    make_df,
    run_sql,
    stop,
    collect_sorted_rows,
)


def test_column_names_are_stable_across_title_changes_replays_and_crashes(
    spark, tmp_path, monkeypatch
):
    def register_questions(**titles):
        answers = [{"question_ref": ref} for ref in titles]
        questions = [
            {"question_ref": ref, "question_title_short": title}
            for ref, title in titles.items()
        ]
        batch_dfs = make_df(spark, answers, SILVER_ANSWERS), make_df(
            spark, questions, SILVER_QUESTIONS
        )
        return registry.register_batch(*batch_dfs, str(tmp_path))

    assert register_questions(b="Pet", c="pet", d="landing_id") == {
        "b": "Pet",
        "c": "pet_2",
        "d": "landing_id_2",
    }
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(layered, "publish_text", stop)
        register_questions(lost="pet")
    for _ in range(2):
        assert register_questions(a="PET", c="reworded", e="pet_2") == {
            "a": "PET_3",
            "c": "pet_2",
            "e": "pet_2_2",
        }
    registry_df = registry.registry_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(
        registry_df.select("question_ref", "first_batch")
    ) == list(zip("abcde", [2, 1, 1, 1, 2]))


def test_column_registry_matches_reference_across_all_layers(spark, odd_dir):
    cleaned_answers_cte = f"form_answers AS ({render_statement('silver_answers')})"
    daily_ctes = f"""
        form_definitions AS (FROM form_definitions WHERE run_date <= 'DAY'),
        bronze_questions AS (
            SELECT nullif(COLUMNS('question_.*'), '') FROM ({render_statement("extract_questions")})),
        bronze_responses AS (FROM ({render_statement("daily_slice")}) WHERE run_date = 'DAY'), {cleaned_answers_cte}"""
    with_clauses = [
        "",
        f"WITH {cleaned_answers_cte}",
        *(f"WITH {daily_ctes}".replace("'DAY'", f"'{day}'") for day in RUN_DATES),
    ]
    expected, used_names = {}, set(FACT_COLUMNS)
    for batch_id, with_clause in enumerate(with_clauses, 1):
        batch_columns = run_sql(
            f"{with_clause} FROM ({render_statement('gold_column_names')})", odd_dir
        )
        for ref, _, title, _ in collect_sorted_rows(batch_columns):
            if ref not in expected:
                candidates = itertools.chain(
                    [title or ref], (f"{title or ref}_{n}" for n in itertools.count(2))
                )
                name = next(
                    name for name in candidates if name.lower() not in used_names
                )
                used_names.add(name.lower())
                expected[ref] = (ref, batch_id, title or ref, name)
    assert collect_sorted_rows(registry.gold_column_registry(spark, odd_dir)) == sorted(
        expected.values()
    )


def test_star_schema_matches_upserted_leads_with_unique_surrogate_keys(
    spark, odd_dir, as_if_large
):
    star_table = warehouse.lead_star_schema(spark, odd_dir).toArrow()
    value_columns = [
        name for name in star_table.column_names if not name.endswith("_key")
    ]
    assert_same_rows(
        star_table.select(value_columns),
        run_sql(render_statement("gold_upsert"), odd_dir).select(value_columns),
    )
    for name, columns in warehouse.DIMENSIONS.items():
        members = set(collect_sorted_rows(star_table.select([f"{name}_key", *columns])))
        assert (
            len(members)
            == len({row[0] for row in members})
            == len({row[1:] for row in members})
        )
        assert min(row[0] for row in members) > 0


def test_surrogate_keys_are_stable_across_loads_and_crashes(
    spark, tmp_path, monkeypatch
):
    def load_leads(*cities):
        leads = [
            {"email": f"{i}@mail.example", "city": city}
            for i, city in enumerate(cities)
        ]
        warehouse.load_star(make_df(spark, leads, LEAD_SCHEMA), str(tmp_path))

    def get_place_keys():
        return dict(
            collect_sorted_rows(
                warehouse.read_star(spark, str(tmp_path)).select("city", "place_key")
            )
        )

    load_leads("Elm", None, "Oak")
    initial_keys = get_place_keys()
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(layered.LayeredTable, "replace", stop)
        load_leads("Ash", None)
    assert get_place_keys() == initial_keys
    load_leads("Ash", None)
    reloaded_keys = get_place_keys()
    assert (
        reloaded_keys.keys() == {"Ash", None}
        and reloaded_keys[None] == initial_keys[None]
    )
    assert reloaded_keys["Ash"] > max(initial_keys.values())
    assert warehouse.dimension_table(spark, str(tmp_path), "place").read().count() == 4
