"""Plan checks: scans read only the columns a job needs, filters reach the scan, and the core jobs run no Python."""

from __future__ import annotations

import pytest

from acerto.plans import audits, cleaning, erp, extracts, mail, notary


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(cleaning.tax_id_mask_job(spark, sf001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas and all("valor" not in line and "parcela" not in line for line in schemas)


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(extracts.open_agreements_job(spark, sf001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "EqualTo(status_mov,0)" in pushed[0]


@pytest.mark.parametrize("job", [mail.intake_job, mail.returns_job, mail.contacts_job, erp.intake_job,
                                 erp.settlement_job, notary.intake_job, notary.settlement_job,
                                 audits.divergence_report_job, audits.ledger_profile_job])
def test_core_jobs_run_no_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
