"""Plan shape: Python only where cells hold Python literals, and no cartesian products or nested-loop joins."""

import inspect

import pytest

from reelclean.plans import catalog, metadata, ratings, ratings_approx, reconcile

MODULES = (catalog, metadata, ratings, ratings_approx, reconcile)
BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
# Metadata cells hold Python literals, whose quoting and escapes no built-in function reads.
LITERAL_JOBS = ("metadata.metadata_nested_values", "ratings.genre_yearly_ratings")


def _jobs():
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"] and name != "metadata_identity_components":
                    yield f"{mod.__name__.rsplit('.', 1)[-1]}.{name}", fn


JOBS = dict(_jobs())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_native(spark, data_dir, name):
    df = JOBS[name](spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in BANNED:
        if op == "ArrowEvalPython" and name in LITERAL_JOBS:
            continue
        assert op not in plan, (name, op)


def test_users_are_dealt_out_before_their_rows_multiply(spark, data_dir):
    """Distinct counts copy every row, so no task should do that to a whole file."""
    plan = ratings.user_activity(spark, f"{data_dir}/odd")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan.partition("Expand")[2]


def test_genre_counts_do_not_copy_ratings(spark, data_dir):
    plan = ratings.genre_yearly_ratings(spark, f"{data_dir}/odd")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Expand" not in plan
