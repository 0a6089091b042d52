"""Every job that has reference SQL gives the same rows as that SQL on DuckDB."""

import pytest

from refsync.plans import accounts, checks, imports
from refsync.plans.sql import available, reference_sql
from tests.conftest import data_dir
from tests.sqlcheck import assert_same

JOBS = {
    "stage_meshblock_layer": imports.stage_meshblock_layer,
    "stage_concordance_delivery": imports.stage_concordance_delivery,
    "import_status_report": imports.import_status_report,
    "review_meshblock_changes": imports.review_meshblock_changes,
    "review_concordance_changes": imports.review_concordance_changes,
    "transfer_meshblocks": imports.transfer_meshblocks,
    "commit_concordance_revision": imports.commit_concordance_revision,
    "reject_import": imports.reject_import,
    "change_notice": imports.change_notice,
    "load_all_layers": imports.load_all_layers,
    "detect_changed_layers": imports.detect_changed_layers,
    "layer_symmetric_difference": imports.layer_symmetric_difference,
    "staging_quarantine": imports.staging_quarantine,
    "commit_meshblock_revision": imports.commit_meshblock_revision,
    "meshblock_history_as_of": imports.meshblock_history_as_of,
    "delivery_drift": imports.delivery_drift,
    "rebuild_history_from_deliveries": imports.rebuild_history_from_deliveries,
    "discover_deliveries": checks.discover_deliveries,
    "delivery_audit": checks.delivery_audit,
    "delivery_quality_report": checks.delivery_quality_report,
    "authority_name_variants": checks.authority_name_variants,
    "validation_rules": checks.validation_rules,
    "cross_layer_ta_mismatch": checks.cross_layer_ta_mismatch,
    "cross_layer_coverage": checks.cross_layer_coverage,
    "meshblock_key_violations": checks.meshblock_key_violations,
    "cast_failures": checks.cast_failures,
    "map_with_added_columns": checks.map_with_added_columns,
    "shift_meshblock_longitude": checks.shift_meshblock_longitude,
    "antimeridian_crossings": checks.antimeridian_crossings,
    "meshblock_bounds": checks.meshblock_bounds,
    "land_area_by_authority": checks.land_area_by_authority,
    "concordance_as_of_revision": checks.concordance_as_of_revision,
    "authority_conversion_shares": checks.authority_conversion_shares,
    "authority_membership_periods": checks.authority_membership_periods,
    "restore_concordance_revision": imports.restore_concordance_revision,
    "meshblock_revision_churn_by_ta": imports.meshblock_revision_churn_by_ta,
    "revision_diff": checks.revision_diff,
    "revision_churn_by_ta": checks.revision_churn_by_ta,
    "history_integrity_violations": checks.history_integrity_violations,
    "published_layer_coverage": checks.published_layer_coverage,
    "published_ta_mismatch": checks.published_ta_mismatch,
    "parse_login_roles": accounts.parse_login_roles,
    "account_listing": accounts.account_listing,
    "merge_role_sets": accounts.merge_role_sets,
    "password_digests": accounts.password_digests,
    "classify_account_edits": accounts.classify_account_edits,
    "login_account_update": accounts.login_account_update,
    "db_role_sets": accounts.db_role_sets,
    "db_role_text": accounts.db_role_text,
    "orphan_memberships": accounts.orphan_memberships,
    "upsert_db_accounts": accounts.upsert_db_accounts,
    "db_grant_plan": accounts.db_grant_plan,
    "db_grant_net_changes": accounts.db_grant_net_changes,
    "app_account_snapshot": accounts.app_account_snapshot,
    "canonical_organisations": accounts.canonical_organisations,
    "normalize_app_accounts": accounts.normalize_app_accounts,
    "email_domain_check": accounts.email_domain_check,
    "find_accounts_by_email": accounts.find_accounts_by_email,
    "app_account_changes": accounts.app_account_changes,
    "identity_audit": accounts.identity_audit,
    "latest_edit_per_account": accounts.latest_edit_per_account,
    "most_edited_accounts": accounts.most_edited_accounts,
    "edit_volume_by_month": accounts.edit_volume_by_month,
}

CASES = [(name, scale) for name in sorted(JOBS) if name in available() for scale in ("sf0.01", "odd")]


@pytest.mark.parametrize("name,scale", CASES)
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(JOBS[name](spark, folder), folder, reference_sql(name))
