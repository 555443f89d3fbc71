"""The daily entry point: the homicide refresh first, then the victim refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockwatch.plans import homicides as HP
from blockwatch.plans import victims as VP
from blockwatch.plans.courts import current_cases
from blockwatch.session import fresh_path
from blockwatch.sources.tables import Tables


def daily_update(spark: SparkSession, data_dir: str, homicides: bool = True, victims: bool = True,
                 checks: bool = True, out_dir: str | None = None, courts_dir: str | None = None) -> DataFrame:
    """Run the selected branches; a homicide failure stops the victim branch.

    Court flags come from the current case table of the weekly court update under `courts_dir`, or from
    the landed lookups where there is none. What the victim gates found is added to `out_dir`/victim_gates.
    Returns one status row per branch: (branch, status, rows, detail).
    """
    t = Tables(spark, data_dir)
    out_dir = out_dir or fresh_path(spark, "daily_update")
    status = []
    ok = True
    if homicides:
        try:
            h = HP.daily_homicide_update(t.stat_pages, t.homicide_ledger, f"{out_dir}/homicides")
            status.append(("homicides", "published", h.ledger.count(), f"{h.rejected.count()} pages rejected"))
        except Exception as failure:
            ok = False
            status.append(("homicides", "failed", 0, str(failure)))
    if victims:
        if not ok:
            status.append(("victims", "skipped", 0, "homicide refresh failed"))
        else:
            cases = current_cases(spark, courts_dir) if courts_dir else None
            inputs = VP.VictimInputs(t.shooting_victims, t.crime_incidents, t.city_limits, t.area_boundaries,
                                     t.street_centerlines, t.street_network, cases or t.court_lookups, t.published_victims)
            r = VP.daily_victims_update(inputs, f"{out_dir}/victims", checks)
            VP.record_outcome(r, f"{out_dir}/victim_gates")
            state = "published" if not r.failures else "gated"
            status.append(("victims", state, r.rows.count(), "; ".join(r.failures)))
    return spark.createDataFrame(status, "branch string, status string, rows bigint, detail string")
