"""Reports hold every declared check, and failed runs reach whoever started them."""

import pytest

from shopmart.operators import quality
from shopmart.plans import checks, production
from shopmart.plans.sql import load
from tests.oracle import duck_rows


def expected_report(folder):
    """(model, check): (severity, failures), from the SQL of the single reports."""
    want = {}
    for model in ("orders", "order_items", "enriched_items", "mart"):
        name = {"mart": "orders_mart", "enriched_items": "enriched_items"}.get(model, f"staged_{model}")
        for check, severity, failures, _ in duck_rows(load(f"{model}_checks"), folder)[1]:
            want[name, check] = (severity, failures)
    for version, check, severity, failures, _ in duck_rows(load("products_checks"), folder)[1]:
        want[f"staged_products_v{version}", check] = (severity, failures)
    guests = duck_rows("SELECT count(*) FROM shop_orders WHERE user_id IS NULL", folder)[1][0][0]
    want["first_order", "user_id_not_null"] = ("warn", min(guests, 1))
    for check in ("row_count_2", "id_not_null", "id_unique"):
        want["new_centers_seed", check] = ("warn", 0)
    for check in ("event_id_not_null", "event_id_unique"):
        want["staged_events", check] = ("error", 0)
    unequal = len(duck_rows(load("order_line_count_reconciliation"), folder)[1])
    want["staged_orders", "order_line_count_reconciliation"] = ("warn", unequal)
    return want


def test_quality_report_holds_all_checks_and_gates(spark, sf001, monkeypatch):
    report = checks.quality_report(spark, sf001).persist()
    rows = report.collect()
    assert len(rows) == 77
    assert {(r["model"], r["check"]): (r["severity"], r["failures"]) for r in rows} == expected_report(sf001)
    assert all(r["status"] == (r["severity"] if r["failures"] else "pass") for r in rows)
    monkeypatch.setattr(checks, "quality_report", lambda *_: report)
    with pytest.raises(quality.QualityGateError):
        checks.checked_quality_report(spark, sf001)
    monkeypatch.setattr(checks, "quality_report", lambda *_: report.where("status <> 'error'"))
    assert checks.checked_quality_report(spark, sf001).where("status = 'warn'").count() > 0


def test_nightly_run_raises_after_recording_failures(spark, sf0001, tmp_path, monkeypatch):
    build = production.ProductionBuild(spark, sf0001, str(tmp_path))
    ran = []
    monkeypatch.setattr(build, "_run_step", lambda name: ran.append(name) or 0)
    assert {r["outcome"] for r in production.nightly_run(build)} == {production.SUCCESS}
    assert ran.index("staged_products_v2_build") < ran.index("staged_order_items_build")
    monkeypatch.setattr(build, "_run_step", lambda name: int(name == "staged_orders_build"))
    with pytest.raises(production.BuildError, match="orders_mart_build \\(skipped\\)"):
        production.nightly_run(build)
    assert build.log()["staged_orders_build"]["outcome"] == production.FAILED
