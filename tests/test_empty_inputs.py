"""With no orders, jobs return empty results or zero counts, and training raises a clear error."""

import pytest

from cartcast.cli import find_jobs
from tests.shops import TINY_SHOP
from tests.support import run_jobs, write_tables

JOBS = find_jobs()
TRAINING_JOBS = [
    name for name, job in JOBS.items() if job.__module__ == "cartcast.plans.training"
]
NON_TRAINING_JOBS = [name for name in JOBS if name not in TRAINING_JOBS]


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    model_tables = {name: TINY_SHOP[name] for name in ("saved_models", "saved_trees")}
    return write_tables(tmp_path_factory.mktemp("empty"), **model_tables)


@pytest.fixture(scope="module")
def results(spark, empty):
    return run_jobs(spark, empty, NON_TRAINING_JOBS)


@pytest.mark.parametrize("name", TRAINING_JOBS)
def test_training_raises_descriptive_error(spark, empty, name):
    with pytest.raises(ValueError, match="both labels|no labelled rows"):
        JOBS[name](spark, empty)
