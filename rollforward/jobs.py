"""Registry of the jobs exposed by the CLI and the input tables that their parameter names map to."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from rollforward.plans import upkeep
from rollforward.plans.actors import loads as actor_loads
from rollforward.plans.actors import queries as actor_queries
from rollforward.plans.audit import queries as audit_queries
from rollforward.plans.games import careers
from rollforward.plans.games import loads as game_loads
from rollforward.plans.games import queries as game_queries
from rollforward.plans.matches import loads as match_loads
from rollforward.plans.matches import queries as match_queries
from rollforward.plans.matches import styles
from rollforward.plans.traffic import loads as traffic_loads
from rollforward.plans.traffic import locations
from rollforward.plans.traffic import queries as traffic_queries
from rollforward.plans.traffic import sessions as session_reports
from rollforward.plans.web import audience, devices, growth, hosts, users
from rollforward.plans.web import queries as web_queries
from rollforward.sources.raw import RAW_TABLES
from rollforward.streaming import activity, enrichment, leaderboards, sessions
from rollforward.streaming import queries as stream_queries

Job = Callable[..., object]


def _get_public_functions(*modules: ModuleType) -> tuple[Job, ...]:
    return tuple(
        value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    )


QUERIES = _get_public_functions(
    actor_queries,
    game_queries,
    web_queries,
    match_queries,
    traffic_queries,
    audit_queries,
    stream_queries,
)

LOADS = (
    actor_loads.rebuild_actors,
    actor_loads.seed_actors,
    actor_loads.load_actors_year,
    actor_loads.rebuild_history,
    actor_loads.seed_history,
    actor_loads.load_history_year,
    actor_loads.restate_history,
    actor_loads.catch_up_actors,
    game_loads.load_game_facts,
    game_loads.load_game_lines,
    game_loads.merge_game_lines,
    careers.rebuild_players,
    careers.load_players_season,
    careers.rebuild_player_history,
    careers.close_season,
    devices.backfill_datelists,
    devices.load_datelists_day,
    devices.load_bitmaps,
    devices.load_bitmaps_day,
    hosts.backfill_hit_maps,
    hosts.load_hit_maps_day,
    hosts.backfill_monthly_arrays,
    hosts.load_monthly_arrays_day,
    hosts.seed_hosts,
    hosts.catch_up_hosts,
    hosts.repair_hosts,
    growth.close_month,
    audience.load_visitor_sketches,
    match_loads.ingest_match_feeds,
    match_loads.build_final_result,
    match_loads.run_match_job,
    match_loads.load_matches_by_day,
    styles.cluster_play_styles,
    traffic_loads.validate_messages,
    traffic_loads.rebuild_processed_events,
    traffic_loads.rebuild_sessions,
    traffic_loads.merge_daily_sessions,
    traffic_loads.deliver_sessions,
    locations.refresh_locations,
    sessions.close_open_sessions,
    upkeep.compact_table,
)

REPORTS = (
    actor_loads.stored_history,
    careers.season_changes,
    traffic_loads.processed_event_days,
    session_reports.mean_events_per_host,
    session_reports.host_comparison,
    session_reports.session_metrics,
    session_reports.peak_concurrency,
    session_reports.duration_quantiles,
    session_reports.totals_by_place,
    hosts.snapshot_figures,
    hosts.site_days,
    hosts.forecast_hits,
    growth.closed_figures,
    audience.visitors_per_period,
    users.experiment_readout,
    match_loads.profile_match_tables,
    match_loads.match_headlines,
    match_loads.stored_leaderboards,
)

STREAMS = (
    enrichment.start_enrichment,
    enrichment.start_republishing,
    sessions.start_sessions,
    activity.start_host_activity,
    activity.start_country_hits,
    activity.start_device_datelists,
    leaderboards.start_playlist_leaders,
)

RAW_INPUTS = {table.name: table for table in RAW_TABLES}
STORED_INPUTS = {
    "sessions": session_reports.SESSION_EVENTS,
    "arrays": hosts.HOST_MONTHS,
    "sketches": audience.VISITOR_SKETCHES,
}


def get_job_name(job: Job) -> str:
    return job.__name__.removeprefix("start_")
