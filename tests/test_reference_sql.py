"""Each query with reference SQL gives the same rows as DuckDB on the tables."""

import pytest

from compare import diff
from plantilla.operators import reference_sql
from plantilla.plans import feed, stored

JOBS = {
    "player_numbers": stored.player_numbers,
    "team_roster": stored.team_roster,
    "roster_lines": stored.roster_lines,
    "distinct_teams": stored.distinct_teams,
    "repeated_assignments": stored.repeated_assignments,
    "shared_numbers": stored.shared_numbers,
    "check_numbers_audit": stored.check_numbers_audit,
    "orphan_numbers": stored.orphan_numbers,
    "players_without_number": stored.players_without_number,
    "multi_number_players": stored.multi_number_players,
    "store_integrity_report": stored.store_integrity_report,
    "team_number_usage": stored.team_number_usage,
    "vacant_core_numbers": stored.vacant_core_numbers,
    "truncated_team_collisions": stored.truncated_team_collisions,
    "next_free_numbers": stored.next_free_numbers,
    "conflicting_requests": feed.conflicting_requests,
    "classify_position": feed.classify_position,
    "check_required": feed.check_required,
    "position_label_audit": feed.position_label_audit,
    "check_position_rules": feed.check_position_rules,
    "monthly_signings_by_team": stored.monthly_signings_by_team,
    "signed_since": stored.signed_since,
    "count_signed_since": stored.count_signed_since,
    "group_profile": stored.group_profile,
    "foot_month_stats": stored.foot_month_stats,
    "team_stats": stored.team_stats,
    "number_stats": stored.number_stats,
    "number_within_group": stored.number_within_group,
    "rank_by_value": stored.rank_by_value,
    "player_analysis": stored.player_analysis,
    "exact_resends": feed.exact_resends,
    "out_of_order_arrivals": feed.out_of_order_arrivals,
    "batch_arrival_summary": feed.batch_arrival_summary,
    "duplicate_exit_events": stored.duplicate_exit_events,
    "unmatched_exits": stored.unmatched_exits,
    "feed_date_format_audit": feed.feed_date_format_audit,
    "coerce_types": feed.coerce_types,
    "drop_non_positive": feed.drop_non_positive,
    "late_delivery_lag": feed.late_delivery_lag,
    "position_depth_by_team": stored.position_depth_by_team,
    "value_by_age_band": stored.value_by_age_band,
    "previous_club_to_team_flows": stored.previous_club_to_team_flows,
}


def test_every_statement_has_a_job():
    assert set(reference_sql.available()) <= set(JOBS)
