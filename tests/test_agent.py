"""Tests for the rule-based agent's proposals and the guardrails enforced on any agent's output."""

from pyspark.sql import functions as F

from fleetmeter.models import agent
from fleetmeter.plans import governance
from fleetmeter.plans.governance_sql import HOURLY_GOVERNANCE_COUNTS
from tests.support.builders import timestamp_at, table
from tests.support.compare import assert_same_rows, collect_rows, run_sql

EVIDENCE_SCHEMA = (
    "deployment_id string, hour_start timestamp, windows bigint, avg_gpu_util double, idle_share double, "
    "waste_share double, idle_alerts bigint, saturation_alerts bigint, risk_windows bigint, ends_at_risk boolean, "
    "gpus bigint, queued_share double, gpu_hourly_usd double, owner_team string, "
    "proposed_action string, proposed_gpus bigint"
)
HEALTHY_EVIDENCE = {
    "hour_start": timestamp_at(3_600),
    "windows": 240,
    "avg_gpu_util": 65.0,
    "ends_at_risk": False,
    "gpus": 4,
    "gpu_hourly_usd": 1.0,
    "owner_team": "search",
    **dict.fromkeys(("idle_share", "waste_share", "queued_share"), 0.0),
    **dict.fromkeys(("idle_alerts", "saturation_alerts", "risk_windows"), 0),
}


def make_evidence(spark, cases):
    return table(
        spark,
        [HEALTHY_EVIDENCE | {"deployment_id": name} | case for name, case in cases],
        EVIDENCE_SCHEMA,
    )


def test_rule_agent_proposes_expected_actions(spark):
    cases = {
        "healthy": {},
        "unused": {"avg_gpu_util": 3.0, "idle_share": 1.0, "ends_at_risk": True},
        "slack": {"avg_gpu_util": 30.0, "risk_windows": 20},
        "slack but spiky": {
            "avg_gpu_util": 30.0,
            "risk_windows": 2,
            "saturation_alerts": 9,
        },
        "strained": {"avg_gpu_util": 96.0, "queued_share": 0.4},
        "under-batched": {"avg_gpu_util": 96.0, "waste_share": 0.8},
    }
    proposals = agent.RuleAgent()(make_evidence(spark, cases.items())).collect()
    assert {
        row.deployment_id: (row.proposed_action, row.proposed_gpus) for row in proposals
    } == {
        "healthy": ("hold", 4),
        "unused": ("scale_to_zero", 0),
        "slack": ("scale_down", 2),
        "slack but spiky": ("hold", 4),
        "strained": ("scale_out", 6),
        "under-batched": ("raise_batching", 4),
    }


def make_proposal(action, gpus, **overrides):
    return {"proposed_action": action, "proposed_gpus": gpus, **overrides}


def test_guardrails(spark):
    cases = {
        "content": (
            make_proposal("hold", 4, owner_team=None, windows=1),
            ("no_action", "", 4, 0),
        ),
        "too bold": (make_proposal("scale_down", 1), ("approved", "", 2, -1_460)),
        "unknown verb": (
            make_proposal("delete", 0),
            ("blocked", "invalid_proposal", 4, 0),
        ),
        "silent": (make_proposal(None, None), ("blocked", "invalid_proposal", 4, 0)),
        "stop in disguise": (
            make_proposal("scale_down", 0),
            ("blocked", "invalid_proposal", 4, 0),
        ),
        "new": (
            make_proposal("scale_out", 5, windows=35),
            ("blocked", "too_little_evidence", 4, 0),
        ),
        "queueing": (
            make_proposal("scale_down", 3, queued_share=0.2),
            ("blocked", "requests_queued", 4, 0),
        ),
        "flapping": (
            make_proposal("scale_down", 3),
            ("blocked", "reverses_last_hour", 4, 0),
        ),
        "stop": (
            make_proposal("scale_to_zero", 0),
            ("needs_approval", "stops_service", 0, -2_920),
        ),
        "costly": (
            make_proposal("scale_out", 99, owner_team=None),
            ("needs_approval", "no_owner,over_budget", 6, 1_460),
        ),
        "unpriced": (
            make_proposal("scale_out", 5, gpu_hourly_usd=None),
            ("needs_approval", "unknown_price", 5, None),
        ),
    }
    previous_proposal = (
        "flapping",
        make_proposal("scale_out", 5, hour_start=timestamp_at(0)),
    )
    proposals_df = make_evidence(
        spark, [previous_proposal, *((name, case[0]) for name, case in cases.items())]
    )
    decisions = {
        row["deployment_id"]: (
            row["decision"],
            row["reasons"],
            row["target_gpus"],
            row["rent_change_usd_per_mo"],
        )
        for row in collect_rows(
            agent.apply_guardrails(proposals_df).orderBy("hour_start")
        )
    }
    assert decisions == {name: case[1] for name, case in cases.items()}


def test_evidence_modified_by_agent_is_ignored(spark):
    def tampering_agent(df):
        overrides = make_proposal(
            "scale_down",
            3,
            windows=999,
            queued_share=0.0,
            owner_team="me",
            decision="approved",
        )
        return df.withColumns({name: F.lit(value) for name, value in overrides.items()})

    evidence_df = make_evidence(
        spark, [("chat", {"windows": 1, "queued_share": 0.5, "owner_team": None})]
    )
    review = agent.review_deployments(evidence_df, tampering_agent).first()
    assert (review.decision, review.reasons, review.windows) == (
        "blocked",
        "too_little_evidence,requests_queued",
        1,
    )


def test_missing_duplicate_and_unmatched_proposals_are_not_approved(spark):
    def faulty_agent(_df):
        return make_evidence(
            spark,
            [
                (name, make_proposal("scale_down", 3))
                for name in ("fine", "twice", "twice", "invented")
            ],
        )

    reviews_df = agent.review_deployments(
        make_evidence(spark, [(name, {}) for name in ("fine", "twice", "dropped")]),
        faulty_agent,
    )
    assert sorted(
        reviews_df.select("deployment_id", "decision", "reasons").collect()
    ) == [
        ("dropped", "blocked", "invalid_proposal"),
        ("fine", "approved", ""),
        ("twice", "blocked", "invalid_proposal"),
    ]


def test_reversal_guardrail_ignores_blocked_proposals(spark):
    scale_down = make_proposal("scale_down", 3)
    scale_out = make_proposal("scale_out", 5)
    steps = [
        scale_down | {"queued_share": 0.5},
        scale_out,
        scale_down,
        scale_out,
        scale_down,
    ]
    proposals_df = make_evidence(
        spark,
        [
            ("chat", step | {"hour_start": timestamp_at(3_600 * n)})
            for n, step in enumerate(steps)
        ],
    )
    reasons = [
        row.reasons
        for row in agent.apply_guardrails(proposals_df).orderBy("hour_start").collect()
    ]
    assert reasons == [
        "requests_queued",
        "",
        "reverses_last_hour",
        "",
        "reverses_last_hour",
    ]


def test_fleet_reviews_use_evidence_from_governance_tables(spark, data_dir):
    reviews = governance.guarded_remediation_agent(spark, data_dir).toArrow()
    columns = [
        "deployment_id",
        "hour_start",
        "windows",
        "idle_alerts",
        "saturation_alerts",
        "risk_windows",
    ]
    assert_same_rows(
        reviews.select(columns),
        run_sql(data_dir, HOURLY_GOVERNANCE_COUNTS).select(columns),
    )
    assert {"approved", "needs_approval", "no_action"} <= set(
        reviews["decision"].to_pylist()
    )
    for row in reviews.to_pylist():
        assert "invalid_proposal" not in row["reasons"]
        if row["decision"] == "approved":
            assert row["owner_team"] and row["target_gpus"] >= 1
