"""Physical plans: no Python UDFs, pruned scans, pushed filters, partial
aggregation before shuffles."""

import contextlib
import io

import pytest

from larder.plans import catalogue


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_projection_prunes_the_scan(spark, root):
    plan = plan_of(catalogue.select_feature_columns(spark, root))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "product_name" not in read and "code" in read and "nutrition_score_fr_100g" in read


def test_incomplete_row_filter_reaches_the_scan(spark, root):
    plan = plan_of(catalogue.drop_incomplete_rows(spark, root))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "IsNotNull(code)" in pushed and "IsNotNull(energy_kcal_100g)" in pushed


@pytest.mark.parametrize(
    "job",
    [catalogue.ingredient_word_count, catalogue.rows_and_additives_by_creator, catalogue.missing_rate_by_creator,
     catalogue.latest_row_per_code, catalogue.code_number_collisions, catalogue.duplicate_code_report],
    ids=lambda j: j.__name__,
)
def test_grouping_is_partial_before_each_shuffle(spark, root, job):
    plan = plan_of(job(spark, root))
    shuffles = plan.count("Exchange hashpartitioning") + plan.count("Exchange (")
    assert "partial_" in plan
    assert shuffles >= 1


def test_head_broadcasts_only_the_file_offsets(spark, root):
    plan = plan_of(catalogue.head_rows_file_order(spark, root, 100))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_words_shuffle_sketches_only(spark, root):
    plan = plan_of(catalogue.approx_top_words(spark, root))
    assert "partial_approx_top_k" in plan and "hashpartitioning" not in plan
