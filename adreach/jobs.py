"""Batch jobs: each takes a session and the folder holding the input tables.

Every job reads ``<base_dir>/<table>.parquet`` for the tables it needs and
returns a lazy DataFrame; nothing runs until the caller writes or collects
it.  The campaign defaults to 2021-09-06 .. 2021-09-13 with recency measured
on 2021-09-21; pass another ``Campaign`` to measure a different flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adreach.operators import exposure, graph, identity, purchases, quality, sketches, typed
from adreach.operators.sql import FLAG_TEXT_PROFILE_SQL, sql_over_dataframe as run_sql
from adreach.plans import audits, household, measurement, models, people, reports
from adreach.session import save, work_path
from adreach.settings import DEFAULT_CAMPAIGN, Campaign, DetailWindows
from adreach.streaming import activity as streams
from adreach.sources.tables import INPUT_FORMAT_CONF, INPUT_TABLES, load_inputs, read_table


# --- typing and tidying -------------------------------------------------------

def typed_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity with a DATE event date and an INT reach flag."""
    return typed.typed_activity(read_table(spark, base_dir, "activity"))


def typed_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases with a DATE purchase date and an exact ``decimal(18,2)`` amount."""
    return typed.typed_purchases(read_table(spark, base_dir, "purchases"))


def drop_unnamed_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop columns that came from blank header cells (``_c0``, ``_c12``...)."""
    return typed.drop_unnamed_columns(read_table(spark, base_dir, "demographics"))


def current_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per household: the last delivered row wins."""
    return typed.current_demographics(read_table(spark, base_dir, "demographics"))


# --- identity chain -----------------------------------------------------------

def household_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Household records expanded to their member links."""
    i = load_inputs(spark, base_dir)
    return identity.household_members(i.demographics, i.hh_ind)


def member_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member rows with each member's typed purchases attached."""
    i = load_inputs(spark, base_dir)
    return identity.member_purchases(i.demographics, i.hh_ind, i.purchases)


def resolved_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity credited to every person linked to its cookie."""
    i = load_inputs(spark, base_dir)
    return identity.resolved_activity(i.activity, i.cookie_ind)


def resolved_activity_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of resolved activity rows, as a one-row table."""
    i = load_inputs(spark, base_dir)
    return identity.resolved_activity_count(i.activity, i.cookie_ind)


def reached_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exposure rows: individual and parsed date of resolved rows whose flag is exactly 1."""
    i = load_inputs(spark, base_dir)
    return identity.reached_activity(i.activity, i.cookie_ind)


def identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's component with its size in people, households and cookies."""
    i = load_inputs(spark, base_dir)
    return graph.identity_clusters(i.hh_ind, i.cookie_ind)


# --- purchases ----------------------------------------------------------------

def purchases_before_campaign(spark: SparkSession, base_dir: str,
                              campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Typed purchases dated before the first campaign day."""
    return purchases.purchases_before_campaign(read_table(spark, base_dir, "purchases"), campaign)


def purchases_during_campaign(spark: SparkSession, base_dir: str,
                              campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Typed purchases dated within the campaign, both ends included."""
    return purchases.purchases_during_campaign(read_table(spark, base_dir, "purchases"), campaign)


def transaction_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated purchases per household over all time, through its member links."""
    i = load_inputs(spark, base_dir)
    return purchases.transaction_count(i.demographics, i.hh_ind, i.purchases)


def spend_before_campaign(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Spend per household on member purchases dated before the campaign start, rounded to cents."""
    i = load_inputs(spark, base_dir)
    return purchases.spend_before_campaign(i.demographics, i.hh_ind, i.purchases, campaign)


def spend_during_campaign(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Spend per household on member purchases dated within the campaign, rounded to cents."""
    i = load_inputs(spark, base_dir)
    return purchases.spend_during_campaign(i.demographics, i.hh_ind, i.purchases, campaign)


def daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase rows, distinct buyers and spend per parsed purchase date."""
    return purchases.daily_spend(read_table(spark, base_dir, "purchases"))


def weekly_household_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and spend per household and Monday-starting week, over all dates."""
    i = load_inputs(spark, base_dir)
    return purchases.weekly_household_spend(i.demographics, i.hh_ind, i.purchases)


# --- exposure -----------------------------------------------------------------

def exposure_count(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Campaign exposures per resolved individual."""
    i = load_inputs(spark, base_dir)
    return exposure.exposure_count(i.activity, i.cookie_ind, campaign)


def latest_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reached individual's most recent exposure date, over all dates."""
    i = load_inputs(spark, base_dir)
    return exposure.latest_reach(i.activity, i.cookie_ind)


def days_since_last_reached(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Whole calendar days from each individual's latest exposure to ``as_of``."""
    i = load_inputs(spark, base_dir)
    return exposure.days_since_last_reached(i.activity, i.cookie_ind, campaign.as_of)


def individual_exposure_features(spark: SparkSession, base_dir: str,
                                 campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Exposure sum over all dates paired with recency, for reached individuals."""
    i = load_inputs(spark, base_dir)
    return exposure.individual_exposure_features(i.activity, i.cookie_ind, campaign.as_of)


def individual_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per resolved individual: rows, flag-1 rows, active days, first/last date, cookies."""
    i = load_inputs(spark, base_dir)
    return reports.individual_activity_summary(i.activity, i.cookie_ind)


# --- whole-job feature tables -------------------------------------------------

def household_features(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """One row per household record with its campaign features."""
    return household.household_features(load_inputs(spark, base_dir), campaign)


def feature_detail(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Detail rows (household x member x purchase) with attached features."""
    return household.feature_detail(load_inputs(spark, base_dir), campaign)


def household_table(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """One row per household: the attributes of its latest delivery, and its features."""
    return household.household_table(load_inputs(spark, base_dir), campaign)


def attach_household_features(spark: SparkSession, base_dir: str,
                              campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Detail rows with their household's spend features attached, not yet zero-filled."""
    return household.attach_household_features(load_inputs(spark, base_dir), campaign)


def attach_individual_features(spark: SparkSession, base_dir: str,
                               campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Detail rows with household and individual features attached, before zero-filling."""
    return household.attach_individual_features(load_inputs(spark, base_dir), campaign)


def household_features_by_hhid(spark: SparkSession, base_dir: str,
                               campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """The household feature table in ascending ``hhid`` order."""
    return household.sort_by_key(household.household_features(load_inputs(spark, base_dir), campaign), "hhid")


def detail_purchases_before(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Typed purchases in the detail export's "before" window (through the first campaign day)."""
    windows = DetailWindows.for_campaign(campaign)
    return purchases.purchases_in_window(read_table(spark, base_dir, "purchases"), windows.before)


def detail_purchases_during(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Typed purchases in the detail export's "during" window (from the first campaign day on)."""
    windows = DetailWindows.for_campaign(campaign)
    return purchases.purchases_in_window(read_table(spark, base_dir, "purchases"), windows.during)


# --- data quality -------------------------------------------------------------

def missing_key_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with a missing join key, per checked key, next to the table's row count."""
    return quality.missing_key_count(load_inputs(spark, base_dir))


def missing_value_count(spark: SparkSession, base_dir: str, columns: dict[str, list[str]] | None = None) -> DataFrame:
    """Rows without a value in the named columns of the input tables (default: every column)."""
    names = columns or dict.fromkeys(INPUT_TABLES)
    return quality.missing_value_count({name: read_table(spark, base_dir, name) for name in names}, columns)


def repeated_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per input table: rows, distinct rows (NULL equals NULL) and exact repeats."""
    return quality.repeated_rows_report(load_inputs(spark, base_dir))


def demographics_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households delivered more than once, and whether the deliveries disagree."""
    return quality.demographics_conflicts(read_table(spark, base_dir, "demographics"))


def identity_link_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six counts describing how clean the two identity link tables are."""
    return quality.identity_link_audit(load_inputs(spark, base_dir))


def multi_household_individuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """People linked to two or more distinct households, with their link rows."""
    return quality.multi_household_individuals(read_table(spark, base_dir, "hh_ind"))


def shared_cookies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cookies linked to two or more people, with the activity they carry."""
    i = load_inputs(spark, base_dir)
    return quality.shared_cookies(i.cookie_ind, i.activity)


def orphan_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Membership links naming a household that has no household record."""
    i = load_inputs(spark, base_dir)
    return quality.orphan_members(i.hh_ind, i.demographics, i.purchases)


def orphan_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases no household can claim: NULL buyers or buyers in no membership link."""
    i = load_inputs(spark, base_dir)
    return quality.orphan_purchases(i.purchases, i.hh_ind)


def unlinked_activity_cookies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity whose cookie is NULL or links to no person, per cookie text."""
    i = load_inputs(spark, base_dir)
    return quality.unlinked_activity_cookies(i.activity, i.cookie_ind)


def top_active_cookies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``k`` cookies with the most activity rows, ties by cookie text."""
    i = load_inputs(spark, base_dir)
    return quality.top_active_cookies(i.activity, i.cookie_ind)


def late_activity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per parsed event date: rows, rows landing after the event day, worst lateness."""
    return quality.late_activity_report(read_table(spark, base_dir, "activity"))


def activity_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity rows that fail validation, as delivered, with the reason."""
    return quality.activity_quarantine(read_table(spark, base_dir, "activity"))


def purchases_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase rows that fail validation, as delivered, with the reason."""
    return quality.purchases_quarantine(read_table(spark, base_dir, "purchases"))


# --- campaign read-outs -------------------------------------------------------

def campaign_daily_reach(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Exposures, reached individuals and reached households for each campaign day."""
    return reports.campaign_daily_reach(load_inputs(spark, base_dir), campaign)


def exposure_overlap_by_state(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Reached households per state, and how many of their members were reached."""
    return reports.exposure_overlap_by_state(load_inputs(spark, base_dir), campaign)


def campaign_holdout_lift(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Campaign results of targeted against randomly held-out households."""
    holdout = read_table(spark, base_dir, "campaign_holdout")
    return reports.campaign_holdout_lift(load_inputs(spark, base_dir), holdout, campaign)


def campaign_spend_reconciliation(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Campaign spend from the raw purchases to the household features: what joins lose and count again."""
    return audits.campaign_spend_reconciliation(load_inputs(spark, base_dir), campaign)


def exposure_frequency_distribution(spark: SparkSession, base_dir: str,
                                    campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Histogram: how many households had each campaign exposure count (0 included)."""
    return reports.exposure_frequency_distribution(load_inputs(spark, base_dir), campaign)


def exposed_vs_unexposed_spend(spark: SparkSession, base_dir: str,
                               campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Spend before and during the campaign, exposed versus unexposed households."""
    return reports.exposed_vs_unexposed_spend(load_inputs(spark, base_dir), campaign)


def spend_lift_by_state(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Campaign spend of exposed versus unexposed households, per normalized state."""
    return reports.spend_lift_by_state(load_inputs(spark, base_dir), campaign)


def segment_rollup(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Campaign results by state and age band, with state subtotals and a grand total."""
    return reports.segment_rollup(load_inputs(spark, base_dir), campaign)


def campaign_conversions(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """First campaign exposure per household and the first member purchase within the horizon."""
    return reports.campaign_conversions(load_inputs(spark, base_dir), campaign)


def last_touch_attribution(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Each campaign-period member purchase with the household's latest exposure on or before it."""
    return reports.last_touch_attribution(load_inputs(spark, base_dir), campaign)


def household_adstock(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Decaying ad stock per exposed household and day, campaign start to as-of date."""
    return reports.household_adstock(load_inputs(spark, base_dir), campaign)


def campaign_reach_curve(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Reach build-up over the campaign days."""
    return reports.campaign_reach_curve(load_inputs(spark, base_dir), campaign)


def frequency_response(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Campaign spend and buying rate by household exposure-frequency band."""
    return reports.frequency_response(load_inputs(spark, base_dir), campaign)


def household_weekly_snapshots(spark: SparkSession, base_dir: str,
                               campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Per household and weekly snapshot: purchases, spend and exposures of the seven days before it."""
    return reports.household_weekly_snapshots(load_inputs(spark, base_dir), campaign)


def household_device_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct linked members and distinct cookies of those members, per household."""
    return reports.household_device_count(load_inputs(spark, base_dir))


# --- approximate answers and sampling -----------------------------------------

def approx_daily_unique_cookies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct cookie texts per parsed event date (HyperLogLog++)."""
    return sketches.approx_daily_unique_cookies(read_table(spark, base_dir, "activity"))


def approx_heavy_cookies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cookies carrying at least ``share`` of all activity rows, with estimated counts."""
    return sketches.approx_heavy_cookies(read_table(spark, base_dir, "activity"))


def approx_household_spend_quantiles(spark: SparkSession, base_dir: str,
                                     campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Approximate quantiles of household campaign spend, one row per quantile."""
    return sketches.approx_household_spend_quantiles(load_inputs(spark, base_dir), campaign)


def approx_reached_households_by_state(spark: SparkSession, base_dir: str,
                                       campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Exact households and approximate reached households per normalized state."""
    return sketches.approx_reached_households_by_state(load_inputs(spark, base_dir), campaign)


def stratified_household_sample(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    """Each (household, normalized state) pair drawn independently with probability ``fraction``."""
    return sketches.stratified_household_sample(read_table(spark, base_dir, "demographics"), 0.1, seed)


# --- models -------------------------------------------------------------------

def purchase_propensity_model(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Probability that a household buys during the campaign, from pre-campaign signals."""
    return models.purchase_propensity_model(load_inputs(spark, base_dir), campaign)


def spend_forecast_model(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Campaign spend per household predicted from pre-campaign signals."""
    return models.spend_forecast_model(load_inputs(spark, base_dir), campaign)


def uplift_model(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Per-household effect of exposure on campaign spend (two-model estimate)."""
    return models.uplift_model(load_inputs(spark, base_dir), campaign)


def propensity_matched_lift(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Campaign spend lift of exposed over unexposed households within propensity strata."""
    return models.propensity_matched_lift(load_inputs(spark, base_dir), campaign)


def household_segments(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Behavioural segments of households (k-means on standardized features)."""
    return models.household_segments(load_inputs(spark, base_dir), campaign)


# --- SQL ----------------------------------------------------------------------

def sql_over_dataframe(spark: SparkSession, base_dir: str, statement: str = FLAG_TEXT_PROFILE_SQL,
                       args: dict | None = None, table: str = "activity") -> DataFrame:
    """Run a SQL statement over one input table (activity by default) bound as ``{df_name}``."""
    params = {"since": DEFAULT_CAMPAIGN.start} if args is None and statement is FLAG_TEXT_PROFILE_SQL else args
    return run_sql(spark, read_table(spark, base_dir, table), statement, args=params)


# --- measurement ----------------------------------------------------------------

def reach_overlap_sketches(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Approximate reach per state over any span of campaign days and on any two days, from stored daily sketches."""
    summaries = save(measurement.reach_summaries(load_inputs(spark, base_dir), campaign), "reach")
    return measurement.reach_over_spans(summaries, campaign)


def time_to_purchase_curve(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """The share of reached households without a purchase yet, by days since their first exposure."""
    return measurement.time_to_purchase_curve(load_inputs(spark, base_dir), campaign)


def exposure_purchase_patterns(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Orders of visits, exposures and purchases that many households share."""
    return measurement.exposure_purchase_patterns(load_inputs(spark, base_dir), campaign)


def holdout_lift_intervals(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """95% intervals of the relative lift and of the extra spend per household reached."""
    return measurement.holdout_lift_intervals(load_inputs(spark, base_dir), read_table(spark, base_dir, "campaign_holdout"), campaign)


def activity_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a state's activity moves to a lasting new level."""
    return measurement.activity_change_points(load_inputs(spark, base_dir))


def link_trust_scores(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """How far each owner of a cookie stands behind it, with exposures credited once in total."""
    i = load_inputs(spark, base_dir)
    return people.link_trust_scores(i.activity, i.cookie_ind, campaign)


def exposure_spell_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days that a household's spells of exposure and spells of buying have in common."""
    return measurement.exposure_spell_overlap(load_inputs(spark, base_dir))


def unlinked_cookie_matches(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Owners of unlinked cookies that are a linked cookie in another writing."""
    i = load_inputs(spark, base_dir)
    return people.unlinked_cookie_matches(i.activity, i.cookie_ind, campaign)


def next_campaign_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """A random holdout group for the next campaign that keeps linked households together."""
    i = load_inputs(spark, base_dir)
    return people.next_campaign_holdout(i.demographics, i.hh_ind, i.cookie_ind)


# --- streaming ----------------------------------------------------------------
# Each job streams the activity file(s) of ``base_dir`` to completion into a
# fresh output folder under the checkpoint root and returns the final table.
# For a long-running deployment call the ``adreach.streaming`` functions with
# ``StreamRun(output_dir, checkpoint_dir, available_now=False)``.


def _fresh_run(spark: SparkSession, name: str) -> streams.StreamRun:
    root = work_path(spark, name)
    return streams.StreamRun(f"{root}/output", f"{root}/checkpoint")


def _activity_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The activity table, a file or a folder of part files; only a pattern lets a stream start from a single file."""
    file_format = spark.conf.get(INPUT_FORMAT_CONF, "parquet")
    return streams.read_activity_stream(spark, f"{base_dir.rstrip('/')}/activity[.]{file_format}", file_format=file_format)


def exposure_stream(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Per individual: rows seen, campaign exposures and latest reach, kept current by a stream."""
    run = _fresh_run(spark, "exposure_stream")
    streams.exposure_stream(_activity_stream(spark, base_dir), campaign, run)
    return streams.individual_exposures(spark, run.output_dir, read_table(spark, base_dir, "cookie_ind"))


def first_exposure_stream(spark: SparkSession, base_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> DataFrame:
    """Per individual: first campaign exposure and exposure rows, kept current by a stream."""
    run = _fresh_run(spark, "first_exposure_stream")
    streams.first_exposure_stream(_activity_stream(spark, base_dir), campaign, run)
    return streams.first_exposures(spark, run.output_dir, read_table(spark, base_dir, "cookie_ind"))


def frequency_cap_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cookies exposed too often in one day, raised by a stream."""
    run = _fresh_run(spark, "frequency_cap_alerts_stream")
    streams.frequency_cap_alerts_stream(_activity_stream(spark, base_dir), run)
    return streams.frequency_cap_alerts(spark, run.output_dir)


def arrival_volume_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows landed per hour with unusable and late rows, counted by a stream."""
    run = _fresh_run(spark, "arrival_volume_stream")
    streams.arrival_volume_stream(_activity_stream(spark, base_dir), run)
    return streams.arrival_volumes(spark, run.output_dir)


def daily_reach_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily reach by event date over activity streamed in, counting rows that land within three days."""
    run = _fresh_run(spark, "daily_reach_stream")
    streams.daily_reach_stream(_activity_stream(spark, base_dir), run)
    return streams.daily_reach(spark, run.output_dir)


def activity_dedup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct activity row once, written by a streaming deduplication."""
    run = _fresh_run(spark, "activity_dedup_stream")
    streams.activity_dedup_stream(_activity_stream(spark, base_dir), run)
    return streams.distinct_activity(spark, run.output_dir)


def cookie_sessions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cookie's visits, written by a stream as they end, and those still open."""
    run = _fresh_run(spark, "cookie_sessions_stream")
    streams.cookie_sessions_stream(_activity_stream(spark, base_dir), run)
    return streams.cookie_sessions(spark, run)
