"""Registry of the reports and monitors available from the CLI, keyed by name."""

from claimlake.fraud import billing, coding, identities, networks, rings, verdicts
from claimlake.history import claims as claim_history
from claimlake.history import members as member_history
from claimlake.models import forecast, predictions, unsupervised
from claimlake.plans import access, corrections, erasure, gold, layout, stages
from claimlake.quality import arrivals, keys, profiles, rejections
from claimlake.reports import compliance, costs, dashboards
from claimlake.streaming import backtests
from claimlake.streaming.activity import DailyQuality, MemberSessions, ProviderVelocity
from claimlake.streaming.claims import ProviderSummary, StalledClaims
from claimlake.streaming.events import EventDedup, FeedMatch, FraudAlerts, LateEvents

_REPORTS = (
    gold.claims_enriched,
    gold.provider_monthly_summary,
    gold.claims_with_fraud_score,
    gold.members_role_views,
    access.members_masked_sql,
    access.masks_callable_in_sql,
    gold.claims_unified,
    gold.claim_code_descriptions,
    stages.members_refresh,
    stages.claims_batch_conformed,
    stages.claims_batch_quarantine,
    stages.claims_stream_conformed,
    stages.claims_stream_quarantine,
    stages.members_conformed,
    stages.members_quarantine,
    stages.providers_flattened,
    stages.providers_quarantine,
    stages.diagnosis_quarantine,
    stages.required_columns_check,
    stages.claims_upsert_newer,
    stages.diagnosis_distinct_codes,
    corrections.quarantine_replay,
    corrections.claims_rollback,
    erasure.members_erasure,
    layout.claims_clustered_layout,
    keys.orphan_references,
    keys.duplicate_key_profile,
    keys.cross_feed_reconciliation,
    keys.orphan_id_matches,
    keys.claims_consolidated,
    rejections.quality_scorecard,
    rejections.file_lineage_audit,
    rejections.quarantine_backlog,
    arrivals.feed_freshness,
    arrivals.json_schema_drift,
    arrivals.delivery_volume_check,
    profiles.approx_feed_profile,
    profiles.approx_heavy_keys,
    claim_history.claims_as_of,
    claim_history.claim_version_history,
    claim_history.claim_status_transitions,
    member_history.member_snapshot_changes,
    member_history.member_plan_history,
    member_history.claims_plan_at_claim_date,
    dashboards.provider_status_pivot,
    dashboards.fraud_by_plan,
    dashboards.claims_by_provider,
    dashboards.amount_by_month,
    dashboards.approx_provider_members,
    dashboards.approx_amount_quantiles,
    costs.claim_lag_triangle,
    costs.top_diagnoses_by_region,
    costs.high_cost_members,
    costs.cost_per_member_month,
    compliance.masked_member_exposure,
    compliance.regulatory_report,
    compliance.claim_eligibility_exceptions,
    compliance.audit_sample,
    billing.duplicate_billing,
    billing.provider_risk_ranking,
    billing.claim_amount_outliers,
    billing.provider_billing_spikes,
    coding.diagnosis_procedure_pairs,
    coding.procedure_bundles,
    identities.member_duplicate_pairs,
    identities.member_identity_clusters,
    networks.provider_shared_members,
    networks.provider_networks,
    networks.fraud_proximity,
    networks.provider_referral_rank,
    rings.fraud_ring_communities,
    verdicts.fraud_rule_evaluation,
    predictions.fraud_model,
    predictions.rejection_model,
    predictions.expected_amount_model,
    unsupervised.claim_anomaly_scores,
    unsupervised.provider_segments,
    forecast.claim_volume_forecast,
    backtests.stream_fraud_alerts,
    backtests.stream_provider_summary,
    backtests.stream_late_events,
    backtests.stream_event_dedup,
    backtests.stream_daily_quality,
    backtests.stream_provider_velocity,
    backtests.stream_member_sessions,
    backtests.stream_feed_match,
    backtests.stream_stalled_claims,
)

_MONITORS = (
    DailyQuality,
    EventDedup,
    FeedMatch,
    FraudAlerts,
    LateEvents,
    MemberSessions,
    ProviderSummary,
    ProviderVelocity,
    StalledClaims,
)

REPORTS = {report.__name__: report for report in _REPORTS}
MONITORS = {monitor.NAME: monitor for monitor in _MONITORS}
