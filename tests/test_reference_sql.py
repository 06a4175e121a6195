"""Each job with reference SQL returns the same rows as that SQL run in DuckDB.

Runs over the smallest stored tables and over the table copies with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from seaboard.plans import capacity, details, feed_health, flag_history, positions, registry, stopping_areas, tanker_watch, vessel_info, voyages
from seaboard.streaming import jobs
from tests.oracle import assert_same

MODULES = [registry, details, capacity, feed_health, positions, vessel_info, voyages, tanker_watch, flag_history, stopping_areas, jobs]
CASES = sorted(
    (mod.__name__.rsplit(".", 1)[-1], name[:-4].lower())
    for mod in MODULES for name in dir(mod)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(mod, name[:-4].lower())
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", CASES)
def test_job_matches_reference_sql(spark, data_root, folder, module, job):
    mod = next(m for m in MODULES if m.__name__.endswith(module))
    root = os.path.join(data_root, folder)
    assert_same(getattr(mod, job)(spark, root), root, getattr(mod, f"{job.upper()}_SQL"))


def test_every_module_has_cases():
    assert {m for m, _ in CASES} == {"registry", "details", "capacity", "feed_health", "positions", "vessel_info", "voyages", "tanker_watch", "flag_history", "stopping_areas", "jobs"}
    assert len(CASES) >= 35
