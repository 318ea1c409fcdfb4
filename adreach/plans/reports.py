"""Campaign read-outs built on the household and exposure features.

Every read-out starts from tables already reduced to one row per cookie, per
person or per household, so the large activity and purchase tables are each
aggregated once with map-side partial aggregation before anything is joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adreach.functions.parse import in_range, normalize_state
from adreach.operators.skew import hot_keys, salted_join
from adreach.operators.typed import TYPED_INPUTS_CTE_SQL, summable_purchases, typed_activity, typed_purchases
from adreach.plans.household import HOUSEHOLD_FEATURES_SQL, features_by_household
from adreach.settings import Campaign
from adreach.sources.tables import Inputs


def _total(money: str) -> Column:
    """The sum of household amounts, exact in any order."""
    return F.sum(F.col(money).cast("decimal(28,2)")).cast("double")


def _campaign_calendar(spark: SparkSession, campaign: Campaign, last=None) -> DataFrame:
    """One row per day from the campaign start through ``last`` (default: its end)."""
    end = last or campaign.end
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(campaign.start), F.lit(end))).alias("date"))


def _campaign_exposures_per_cookie_day(activity: DataFrame, campaign: Campaign) -> DataFrame:
    """Flag-1 activity rows per (cookie, day) within the campaign."""
    return (
        typed_activity(activity)
        .where(F.col("cookie_id").isNotNull() & (F.col("is_reached") == 1)
               & in_range("date", campaign.start, campaign.end))
        .groupBy("cookie_id", "date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def campaign_daily_reach(inputs: Inputs, campaign: Campaign) -> DataFrame:
    """Exposures, reached individuals and reached households for each campaign day.

    ``exposure_rows`` counts each linked flag-1 activity row once, however
    many people share its cookie.  Days without exposures show zeros.
    """
    per_cookie_day = _campaign_exposures_per_cookie_day(inputs.activity, campaign)
    links = inputs.cookie_ind.select("cookie_id", "individual_id").distinct()
    first = F.row_number().over(Window.partitionBy("cookie_id").orderBy("individual_id")) == 1
    people_days = (
        per_cookie_day.join(links.withColumn("first", first), "cookie_id")
        .groupBy("date", "individual_id").agg(F.sum(F.when(F.col("first"), F.col("rows"))).alias("rows"))
    )
    individuals = people_days.groupBy("date").agg(
        F.sum("rows").alias("exposure_rows"), F.count(F.lit(1)).alias("reached_individuals"))
    households = (
        people_days.join(inputs.hh_ind.select("individual_id", "hhid"), "individual_id")
        .select("date", "hhid").distinct()
        .groupBy("date").agg(F.count(F.lit(1)).alias("reached_households"))
    )
    calendar = _campaign_calendar(inputs.activity.sparkSession, campaign)
    zero = F.lit(0)
    return (
        calendar.join(individuals, "date", "left")
        .join(households, "date", "left")
        .select(
            "date",
            F.coalesce("exposure_rows", zero).cast("long").alias("exposure_rows"),
            F.coalesce("reached_individuals", zero).cast("long").alias("reached_individuals"),
            F.coalesce("reached_households", zero).cast("long").alias("reached_households"),
        )
    )


def exposure_overlap_by_state(inputs: Inputs, campaign: Campaign) -> DataFrame:
    """Per normalized state: reached households, their reached members, and households with two or more of these."""
    people = (
        _campaign_exposures_per_cookie_day(inputs.activity, campaign).select("cookie_id").distinct()
        .join(inputs.cookie_ind.select("cookie_id", "individual_id"), "cookie_id")
        .select("individual_id").distinct()
    )
    households = (
        inputs.hh_ind.select("hhid", "individual_id").distinct().join(people, "individual_id")
        .groupBy("hhid").agg(F.count(F.lit(1)).alias("members"))
    )
    states = inputs.demographics.select("hhid", normalize_state("state").alias("state")).distinct()
    return states.join(households, "hhid", "left").groupBy("state").agg(
        F.count("members").alias("reached_households"),
        F.coalesce(F.sum("members"), F.lit(0)).cast("long").alias("reached_members"),
        F.count_if(F.col("members") >= 2).alias("overlap_households"))


def holdout_outcomes(inputs: Inputs, holdout: DataFrame, campaign: Campaign) -> DataFrame:
    """``(hhid, held, spend, buyers, reached)`` of the households drawn to be targeted (``N``) or held out (``Y``)."""
    drawn = F.upper(F.trim("holdout"))
    groups = holdout.select("hhid", drawn.alias("held")).where(F.col("held").isin("Y", "N")).distinct()
    return features_by_household(inputs, campaign).join(groups, "hhid").select(
        "hhid", "held", F.col("transaction_amt_during_campaign").alias("spend"),
        F.col("buyers_during").cast("double").alias("buyers"), (F.col("no_of_reaches") > 0).cast("double").alias("reached"))


def campaign_holdout_lift(inputs: Inputs, holdout: DataFrame, campaign: Campaign) -> DataFrame:
    """Spend, buying rate and reach of targeted against held-out households, with standard errors.

    ``holdout (hhid, holdout)`` is the campaign's random draw.  A household stays
    in its group whether or not it saw the ad, so the difference is the
    effect of being targeted.
    """
    rows = holdout_outcomes(inputs, holdout, campaign)
    metrics = {m: F.col(m) for m in ("spend", "buyers", "reached")}
    of = lambda group, value: F.when(F.col("held") == group, value)
    sums = rows.agg(F.count(of("N", 1)).alias("n"), F.count(of("Y", 1)).alias("y"), *(
        f(of(group, value)).alias(f"{metric}_{name}_{group}") for metric, value in metrics.items()
        for name, f in (("mean", F.avg), ("var", F.var_samp)) for group in "NY"))
    stats = F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), *(
        F.col(f"{m}_{name}_{group}").alias(f"{name}_{group}") for name in ("mean", "var") for group in "NY")) for m in metrics)))
    lift = F.col("s.mean_N") - F.col("s.mean_Y")
    return sums.select("n", "y", stats.alias("s")).select(
        "s.metric", F.col("n").alias("targeted_households"), F.col("y").alias("holdout_households"),
        F.col("s.mean_N").alias("targeted_mean"), F.col("s.mean_Y").alias("holdout_mean"), lift.alias("lift"),
        F.try_divide(lift, F.col("s.mean_Y")).alias("relative_lift"),
        F.sqrt(F.try_divide("s.var_N", "n") + F.try_divide("s.var_Y", "y")).alias("std_error"))


def exposure_frequency_distribution(inputs: Inputs, campaign: Campaign) -> DataFrame:
    """Histogram: how many households had each campaign exposure count (0 included)."""
    return (
        features_by_household(inputs, campaign)
        .groupBy("no_of_reaches")
        .agg(F.count(F.lit(1)).alias("households"))
    )


def exposed_vs_unexposed_spend(inputs: Inputs, campaign: Campaign) -> DataFrame:
    """Spend before and during the campaign, exposed versus unexposed households.

    Always two rows; a group without households has a zero count and NULL means.
    """
    feats = features_by_household(inputs, campaign).withColumn("exposed", F.col("no_of_reaches") > 0)
    groups = feats.groupBy("exposed").agg(
        F.count(F.lit(1)).alias("households"),
        F.avg("transaction_amt_before_campaign").alias("avg_spend_before"),
        F.avg("transaction_amt_during_campaign").alias("avg_spend_during"),
        F.count_if("buyers_during").alias("buyers_during"),
    )
    both = inputs.demographics.sparkSession.range(2).select((F.col("id") == 1).alias("exposed"))
    zero = F.lit(0)
    return both.join(groups, "exposed", "left").select(
        "exposed",
        F.coalesce("households", zero).cast("long").alias("households"),
        "avg_spend_before",
        "avg_spend_during",
        F.coalesce("buyers_during", zero).cast("long").alias("buyers_during"),
    )


def _households_with_state(inputs: Inputs, campaign: Campaign, *extra: str) -> DataFrame:
    """Distinct (hhid, normalized state, extra attributes) joined to household features."""
    base = inputs.demographics.select(
        "hhid", normalize_state("state").alias("state"), *extra).distinct()
    return base.join(features_by_household(inputs, campaign), "hhid", "inner")


def spend_lift_by_state(inputs: Inputs, campaign: Campaign) -> DataFrame:
    """Campaign spend of exposed versus unexposed households, per normalized state."""
    rows = _households_with_state(inputs, campaign).withColumn("exposed", F.col("no_of_reaches") > 0)
    return rows.groupBy("state", "exposed").agg(
        F.count(F.lit(1)).alias("households"),
        F.avg("transaction_amt_during_campaign").alias("avg_spend_during"),
        _total("transaction_amt_during_campaign").alias("total_spend_during"),
    )


def segment_rollup(inputs: Inputs, campaign: Campaign) -> DataFrame:
    """Campaign results by state and age band, with state subtotals and a grand total.

    ``level`` is ``state_age``, ``state`` or ``all``; grouping ids tell a
    subtotal apart from a real NULL state or age band.
    """
    rows = _households_with_state(inputs, campaign, "age_band")
    level = (F.when(F.grouping_id() == 0, F.lit("state_age"))
             .when(F.grouping_id() == 1, F.lit("state")).otherwise(F.lit("all")))
    return rows.rollup("state", "age_band").agg(
        level.alias("level"),
        F.count_distinct("hhid").alias("households"),
        F.count_distinct(F.when(F.col("no_of_reaches") > 0, F.col("hhid"))).alias("reached_households"),
        _total("transaction_amt_during_campaign").alias("spend_during"),
    ).select("level", "state", "age_band", "households", "reached_households", "spend_during")


def _household_links(inputs: Inputs) -> DataFrame:
    """Membership links of households that have a household record."""
    known = inputs.demographics.select("hhid").distinct()
    return inputs.hh_ind.select("hhid", "individual_id").join(known, "hhid", "left_semi")


def campaign_conversions(inputs: Inputs, campaign: Campaign, horizon_days: int = 7) -> DataFrame:
    """First campaign exposure per household and the first member purchase within the horizon."""
    first_by_cookie = (
        _campaign_exposures_per_cookie_day(inputs.activity, campaign)
        .groupBy("cookie_id").agg(F.min("date").alias("first_exposure_date"))
    )
    links = _household_links(inputs)
    first_by_household = (
        first_by_cookie.join(inputs.cookie_ind.select("cookie_id", "individual_id"), "cookie_id")
        .join(links, "individual_id")
        .groupBy("hhid").agg(F.min("first_exposure_date").alias("first_exposure_date"))
    )
    last_possible = F.date_add(F.lit(campaign.end), horizon_days)
    purchase_days = (
        typed_purchases(inputs.purchases)
        .where(F.col("individual_id").isNotNull()
               & (F.col("date") >= F.lit(campaign.start)) & (F.col("date") <= last_possible))
        .select("individual_id", "date").distinct()
        .join(links, "individual_id")
        .select("hhid", "date").distinct()
    )
    fe = F.col("first_exposure_date")
    converted = (
        first_by_household.join(purchase_days, "hhid")
        .where((F.col("date") >= fe) & (F.col("date") <= F.date_add(fe, horizon_days)))
        .groupBy("hhid").agg(F.min("date").alias("first_purchase_date"))
    )
    return first_by_household.join(converted, "hhid", "left").select(
        "hhid", "first_exposure_date", "first_purchase_date",
        F.datediff("first_purchase_date", "first_exposure_date").cast("int").alias("days_to_purchase"),
        F.col("first_purchase_date").isNotNull().alias("converted"),
    )


def last_touch_attribution(inputs: Inputs, campaign: Campaign) -> DataFrame:
    """Each campaign-period member purchase with the household's latest exposure on or before it.

    An as-of join without pairing rows: per household only the latest
    exposure day before the campaign and the exposure days inside it can be
    the answer, so each household contributes at most a few exposure days
    and campaign purchase days.  A running maximum over those, ordered by
    day (exposures before purchases on the same day), gives the last touch
    for every purchase day, which is then equi-joined to the purchases by buyer
    and day, with the rows of heavy buyers split.
    """
    links = _household_links(inputs)
    exposures = (
        typed_activity(inputs.activity)
        .where(F.col("cookie_id").isNotNull() & (F.col("is_reached") == 1)
               & F.col("date").isNotNull() & (F.col("date") <= F.lit(campaign.end)))
        .groupBy("cookie_id")
        .agg(F.max(F.when(F.col("date") < F.lit(campaign.start), F.col("date"))).alias("before"),
             F.collect_set(F.when(F.col("date") >= F.lit(campaign.start), F.col("date"))).alias("days"))
        .join(inputs.cookie_ind.select("cookie_id", "individual_id"), "cookie_id")
        .join(links, "individual_id")
        .select("hhid", F.explode(F.array_union(F.array("before"), F.col("days"))).alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
        .withColumn("is_purchase", F.lit(False))
    )
    purchases = (
        typed_purchases(inputs.purchases)
        .where(F.col("individual_id").isNotNull() & in_range("date", campaign.start, campaign.end))
        .select(F.struct("individual_id", "date").alias("buyer_day"), "transaction_amount")
    )
    purchase_days = (
        purchases.select("buyer_day.*").distinct().join(links, "individual_id")
        .select("hhid", "date").distinct().withColumn("is_purchase", F.lit(True))
    )
    w = (Window.partitionBy("hhid").orderBy("date", "is_purchase")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    touch = (
        exposures.unionByName(purchase_days)
        .withColumn("last_exposure_date", F.max(F.when(~F.col("is_purchase"), F.col("date"))).over(w))
        .where("is_purchase")
        .select("hhid", "date", "last_exposure_date")
    )
    buyer_days = links.join(touch, "hhid").select(
        F.struct("individual_id", "date").alias("buyer_day"), "hhid", "last_exposure_date")
    return salted_join(purchases, buyer_days, "buyer_day", hot_keys(purchases, "buyer_day")).select(
        "hhid", "buyer_day.*", "transaction_amount", "last_exposure_date",
        F.datediff("date", "last_exposure_date").cast("int").alias("days_since_exposure"),
    )


def household_adstock(inputs: Inputs, campaign: Campaign, carry_over: float = 0.5) -> DataFrame:
    """Decaying ad stock per exposed household and day, campaign start to as-of date.

    ``adstock(d) = x(d) + carry_over * adstock(d - 1)`` with ``x(d)`` the
    household's flag sum on day ``d`` (campaign days only).  Written in closed
    form as ``carry_over^i * sum_{j<=i} x_j / carry_over^j``, a running sum
    over a fixed 16-day window per household.
    """
    flags = (
        typed_activity(inputs.activity)
        .where(F.col("cookie_id").isNotNull() & F.col("is_reached").isNotNull()
               & in_range("date", campaign.start, campaign.end))
        .groupBy("cookie_id", "date").agg(F.sum("is_reached").alias("x"))
    )
    links = _household_links(inputs)
    daily = (
        flags.join(inputs.cookie_ind.select("cookie_id", "individual_id"), "cookie_id")
        .join(links, "individual_id")
        .groupBy("hhid", "date").agg(F.sum("x").alias("x"))
    )
    exposed = daily.groupBy("hhid").agg(F.sum("x").alias("total")).where(F.col("total") > 0).select("hhid")
    days = exposed.select("hhid", F.explode(F.sequence(F.lit(campaign.start), F.lit(campaign.as_of))).alias("date"))
    i = F.datediff("date", F.lit(campaign.start))
    w = Window.partitionBy("hhid").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.coalesce(F.col("x"), F.lit(0)).cast("long")
    scaled = x.cast("double") / F.pow(F.lit(carry_over), i)
    return (
        days.join(daily, ["hhid", "date"], "left")
        .select("hhid", "date", x.alias("exposures"), scaled.alias("scaled"), i.alias("i"))
        .select("hhid", "date", "exposures",
                (F.sum("scaled").over(w) * F.pow(F.lit(carry_over), F.col("i"))).alias("adstock"))
    )


def household_device_count(inputs: Inputs) -> DataFrame:
    """Distinct linked members and distinct cookies of those members, per household."""
    ids = inputs.demographics.select("hhid").distinct()
    member_pairs = inputs.hh_ind.select("hhid", "individual_id").distinct()
    members = member_pairs.groupBy("hhid").agg(F.count(F.lit(1)).alias("members"))
    cookies = (
        member_pairs.join(inputs.cookie_ind.select("individual_id", "cookie_id").distinct(), "individual_id")
        .select("hhid", "cookie_id").distinct()
        .groupBy("hhid").agg(F.count(F.lit(1)).alias("cookies"))
    )
    zero = F.lit(0)
    return ids.join(members, "hhid", "left").join(cookies, "hhid", "left").select(
        "hhid",
        F.coalesce("members", zero).cast("long").alias("members"),
        F.coalesce("cookies", zero).cast("long").alias("cookies"),
    )


def individual_activity_summary(activity: DataFrame, cookie_ind: DataFrame) -> DataFrame:
    """Per resolved individual: rows, flag-1 rows, active days, first/last date, cookies.

    Activity is reduced to one row per (cookie, day) before resolution, which
    collapses a busy cookie to at most one row per calendar day.
    """
    per_cookie_day = (
        typed_activity(activity).where(F.col("cookie_id").isNotNull())
        .groupBy("cookie_id", "date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_reached") == 1).alias("reached_rows"))
    )
    return (
        per_cookie_day.join(cookie_ind.select("cookie_id", "individual_id"), "cookie_id")
        .groupBy("individual_id")
        .agg(
            F.sum("rows").cast("long").alias("rows"),
            F.sum("reached_rows").cast("long").alias("reached_rows"),
            F.count_distinct("date").alias("active_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("cookie_id").alias("cookies"),
        )
    )



def campaign_reach_curve(inputs: Inputs, campaign: Campaign) -> DataFrame:
    """Reach build-up over the campaign days.

    For each campaign day: households and individuals first reached that day
    (a flag-1 resolved row dated that day, none earlier in the campaign) and
    the running totals of distinct reached households and individuals.  Only
    households with a household record count.  The running totals are sums
    over the eight-row calendar, never over households.
    """
    first_by_cookie = (
        _campaign_exposures_per_cookie_day(inputs.activity, campaign)
        .groupBy("cookie_id").agg(F.min("date").alias("first_day"))
    )
    people = (
        first_by_cookie.join(inputs.cookie_ind.select("cookie_id", "individual_id"), "cookie_id")
        .groupBy("individual_id").agg(F.min("first_day").alias("first_day"))
    )
    households = (
        people.join(_household_links(inputs), "individual_id")
        .groupBy("hhid").agg(F.min("first_day").alias("first_day"))
    )
    new_people = people.groupBy(F.col("first_day").alias("date")).agg(F.count(F.lit(1)).alias("new_individuals"))
    new_households = households.groupBy(F.col("first_day").alias("date")).agg(
        F.count(F.lit(1)).alias("new_households"))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0)
    daily = (
        _campaign_calendar(inputs.activity.sparkSession, campaign)
        .join(new_households, "date", "left").join(new_people, "date", "left")
        .select("date", F.coalesce("new_households", zero).cast("long").alias("new_households"),
                F.coalesce("new_individuals", zero).cast("long").alias("new_individuals"))
    )
    return daily.select(
        "date", "new_households",
        F.sum("new_households").over(running).cast("long").alias("reached_households"),
        "new_individuals",
        F.sum("new_individuals").over(running).cast("long").alias("reached_individuals"),
    )


# Exposure-frequency bands of the response curve: (label, lowest count, highest count).
FREQUENCY_BANDS = (("0", 0, 0), ("1", 1, 1), ("2", 2, 2), ("3-4", 3, 4), ("5-9", 5, 9), ("10+", 10, None))


def frequency_response(inputs: Inputs, campaign: Campaign) -> DataFrame:
    """Campaign spend and buying rate by household exposure-frequency band.

    Each household id counts once.  A band with no households still has a
    row with a zero count and NULL averages.
    """
    reaches = F.col("no_of_reaches")
    band = None
    for label, low, high in FREQUENCY_BANDS:
        cond = reaches >= low if high is None else reaches.between(low, high)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    feats = features_by_household(inputs, campaign).withColumn("band", band)
    groups = feats.groupBy("band").agg(
        F.count(F.lit(1)).alias("households"),
        F.avg("transaction_amt_during_campaign").alias("avg_spend_during"),
        F.avg("transaction_amt_before_campaign").alias("avg_spend_before"),
        F.avg(F.col("buyers_during").cast("double")).alias("buyer_rate"),
    )
    spark = inputs.demographics.sparkSession
    bands = spark.createDataFrame([(label, low) for label, low, _ in FREQUENCY_BANDS], "band string, min_reaches int")
    return bands.join(groups, "band", "left").select(
        "band", "min_reaches", F.coalesce("households", F.lit(0)).cast("long").alias("households"),
        "avg_spend_during", "avg_spend_before", "buyer_rate")


def household_weekly_snapshots(inputs: Inputs, campaign: Campaign, weeks_before: int = 4) -> DataFrame:
    """Per household and weekly snapshot: purchases, spend and exposures of the seven days before it.

    Snapshots fall every seven days from ``weeks_before`` weeks before the
    campaign start through the as-of date; each covers the seven days before
    its date, so consecutive snapshots tile the calendar.  Every household id
    gets every snapshot, zeros included.  Purchases and activity are reduced
    to one row per person and day first (rows without a parsed date form a
    group that maps to no snapshot and drops out); each day belongs to
    exactly one snapshot, so no row is repeated across windows.
    """
    first = campaign.start - dt.timedelta(days=7 * weeks_before)
    count = (campaign.as_of - first).days // 7 + 1
    window_start = first - dt.timedelta(days=7)

    def snapshot_of(day: F.Column) -> F.Column:
        i = F.floor(F.datediff(day, F.lit(window_start)) / 7)
        return F.when((i >= 0) & (i < count), F.date_add(F.lit(first), (i * 7).cast("int")))

    buys = (
        summable_purchases(inputs.purchases)
        .where(F.col("individual_id").isNotNull())
        .groupBy("individual_id", "date")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("transaction_amount").alias("spend"))
    )
    seen = (
        typed_activity(inputs.activity)
        .where(F.col("cookie_id").isNotNull())
        .groupBy("cookie_id", "date").agg(F.sum("is_reached").alias("exposures"))
        .join(inputs.cookie_ind.select("cookie_id", "individual_id"), "cookie_id")
        .drop("cookie_id")
    )
    per_day = (
        buys.unionByName(seen, allowMissingColumns=True)
        .join(_household_links(inputs), "individual_id")
        .withColumn("snapshot_date", snapshot_of(F.col("date")))
        .where(F.col("snapshot_date").isNotNull())
        .groupBy("hhid", "snapshot_date")
        .agg(F.sum("purchases").alias("purchases"), F.sum("spend").alias("spend"),
             F.sum("exposures").alias("exposures"))
    )
    last = first + dt.timedelta(days=7 * (count - 1))
    grid = inputs.demographics.select("hhid").distinct().select(
        "hhid", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("snapshot_date"))
    zero = F.lit(0)
    return grid.join(per_day, ["hhid", "snapshot_date"], "left").select(
        "hhid", "snapshot_date",
        F.coalesce("purchases", zero).cast("long").alias("purchases"),
        F.coalesce(F.round("spend", 2).cast("double"), F.lit(0.0)).alias("spend"),
        F.coalesce("exposures", zero).cast("long").alias("exposures"),
    )

# Independent SQL statements (DuckDB dialect) of the read-outs.  ``hf`` is the
# household feature table; ``hh`` takes each household id of it once.
_PER_HOUSEHOLD_CTE_SQL = "hf AS (" + HOUSEHOLD_FEATURES_SQL + """),
hh AS (
  SELECT DISTINCT hhid, no_of_reaches, transaction_amt_before_campaign, transaction_amt_during_campaign
  FROM hf
)"""

CAMPAIGN_DAILY_REACH_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """,
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2021-09-06', DATE '2021-09-14', INTERVAL 1 DAY) t(d)),
ex AS (
  SELECT date, count(*) AS n FROM typed_activity
  WHERE is_reached = 1 AND cookie_id IN (SELECT cookie_id FROM cookie_ind) GROUP BY date
),
ri AS (SELECT date, count(DISTINCT individual_id) AS n FROM resolved WHERE is_reached = 1 GROUP BY date),
rh AS (
  SELECT r.date, count(DISTINCT h.hhid) AS n
  FROM resolved r JOIN hh_ind h ON r.individual_id = h.individual_id
  WHERE r.is_reached = 1 GROUP BY r.date
)
SELECT days.date, CAST(coalesce(ex.n, 0) AS BIGINT) AS exposure_rows,
       CAST(coalesce(ri.n, 0) AS BIGINT) AS reached_individuals,
       CAST(coalesce(rh.n, 0) AS BIGINT) AS reached_households
FROM days LEFT JOIN ex ON days.date = ex.date LEFT JOIN ri ON days.date = ri.date LEFT JOIN rh ON days.date = rh.date
"""

EXPOSURE_FREQUENCY_DISTRIBUTION_SQL = "WITH " + _PER_HOUSEHOLD_CTE_SQL + """
SELECT no_of_reaches, CAST(count(*) AS BIGINT) AS households FROM hh GROUP BY no_of_reaches
"""

EXPOSED_VS_UNEXPOSED_SPEND_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + ", " + _PER_HOUSEHOLD_CTE_SQL + """,
buy AS (
  SELECT DISTINCT h.hhid FROM hh_ind h JOIN typed_purchases p ON h.individual_id = p.individual_id
  WHERE p.date BETWEEN DATE '2021-09-06' AND DATE '2021-09-13'
),
g AS (
  SELECT hh.no_of_reaches > 0 AS exposed, count(*) AS households,
         avg(transaction_amt_before_campaign) AS avg_spend_before,
         avg(transaction_amt_during_campaign) AS avg_spend_during,
         count(buy.hhid) AS buyers_during
  FROM hh LEFT JOIN buy ON hh.hhid = buy.hhid GROUP BY 1
)
SELECT e.exposed, CAST(coalesce(g.households, 0) AS BIGINT) AS households, g.avg_spend_before, g.avg_spend_during,
       CAST(coalesce(g.buyers_during, 0) AS BIGINT) AS buyers_during
FROM (VALUES (true), (false)) e(exposed) LEFT JOIN g ON e.exposed = g.exposed
"""

SPEND_LIFT_BY_STATE_SQL = "WITH " + _PER_HOUSEHOLD_CTE_SQL + """,
b AS (SELECT DISTINCT hhid, upper(trim(state)) AS state FROM demographics)
SELECT b.state, hh.no_of_reaches > 0 AS exposed, CAST(count(*) AS BIGINT) AS households,
       avg(hh.transaction_amt_during_campaign) AS avg_spend_during,
       sum(hh.transaction_amt_during_campaign) AS total_spend_during
FROM b JOIN hh ON b.hhid = hh.hhid GROUP BY 1, 2
"""

SEGMENT_ROLLUP_SQL = "WITH " + _PER_HOUSEHOLD_CTE_SQL + """,
b AS (SELECT DISTINCT hhid, upper(trim(state)) AS state, age_band FROM demographics),
r AS (SELECT b.*, hh.no_of_reaches, hh.transaction_amt_during_campaign FROM b JOIN hh ON b.hhid = hh.hhid)
SELECT CASE grouping(state, age_band) WHEN 0 THEN 'state_age' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, age_band, CAST(count(DISTINCT hhid) AS BIGINT) AS households,
       CAST(count(DISTINCT CASE WHEN no_of_reaches > 0 THEN hhid END) AS BIGINT) AS reached_households,
       sum(transaction_amt_during_campaign) AS spend_during
FROM r GROUP BY ROLLUP (state, age_band)
"""

CAMPAIGN_CONVERSIONS_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """,
fe AS (
  SELECT h.hhid, min(r.date) AS first_exposure_date
  FROM resolved r JOIN hh_ind h ON r.individual_id = h.individual_id
  WHERE r.is_reached = 1 AND r.date BETWEEN DATE '2021-09-06' AND DATE '2021-09-13'
    AND h.hhid IN (SELECT hhid FROM demographics)
  GROUP BY h.hhid
),
fp AS (
  SELECT fe.hhid, min(p.date) AS first_purchase_date
  FROM fe JOIN hh_ind h ON fe.hhid = h.hhid JOIN typed_purchases p ON h.individual_id = p.individual_id
  WHERE p.date BETWEEN fe.first_exposure_date AND fe.first_exposure_date + 7
  GROUP BY fe.hhid
)
SELECT fe.hhid, fe.first_exposure_date, fp.first_purchase_date,
       CAST(fp.first_purchase_date - fe.first_exposure_date AS INTEGER) AS days_to_purchase,
       fp.first_purchase_date IS NOT NULL AS converted
FROM fe LEFT JOIN fp ON fe.hhid = fp.hhid
"""

LAST_TOUCH_ATTRIBUTION_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """,
links AS (SELECT hhid, individual_id FROM hh_ind WHERE hhid IN (SELECT hhid FROM demographics)),
buys AS (
  SELECT l.hhid, p.individual_id, p.date, p.transaction_amount
  FROM links l JOIN typed_purchases p ON l.individual_id = p.individual_id
  WHERE p.date BETWEEN DATE '2021-09-06' AND DATE '2021-09-13'
),
touch AS (
  SELECT DISTINCT l.hhid, r.date FROM links l JOIN resolved r ON l.individual_id = r.individual_id
  WHERE r.is_reached = 1 AND r.date IS NOT NULL
)
SELECT b.hhid, b.individual_id, b.date, b.transaction_amount,
       (SELECT max(t.date) FROM touch t WHERE t.hhid = b.hhid AND t.date <= b.date) AS last_exposure_date,
       CAST(b.date - (SELECT max(t.date) FROM touch t WHERE t.hhid = b.hhid AND t.date <= b.date) AS INTEGER)
         AS days_since_exposure
FROM buys b
"""

HOUSEHOLD_ADSTOCK_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + ", " + _PER_HOUSEHOLD_CTE_SQL + """,
x AS (
  SELECT h.hhid, r.date, sum(r.is_reached) AS x
  FROM resolved r JOIN hh_ind h ON r.individual_id = h.individual_id
  WHERE r.date BETWEEN DATE '2021-09-06' AND DATE '2021-09-13' GROUP BY 1, 2
),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2021-09-06', DATE '2021-09-22', INTERVAL 1 DAY) t(d)),
grid AS (SELECT hh.hhid, days.date FROM hh, days WHERE hh.no_of_reaches > 0)
SELECT g.hhid, g.date, CAST(coalesce(max(CASE WHEN x.date = g.date THEN x.x END), 0) AS BIGINT) AS exposures,
       coalesce(sum(CASE WHEN x.date <= g.date THEN x.x * pow(0.5, g.date - x.date) END), 0.0) AS adstock
FROM grid g LEFT JOIN x ON g.hhid = x.hhid GROUP BY g.hhid, g.date
"""

HOUSEHOLD_DEVICE_COUNT_SQL = """
WITH m AS (SELECT hhid, count(DISTINCT individual_id) AS n FROM hh_ind GROUP BY hhid),
c AS (
  SELECT h.hhid, count(DISTINCT c.cookie_id) AS n
  FROM hh_ind h JOIN cookie_ind c ON h.individual_id = c.individual_id GROUP BY h.hhid
)
SELECT d.hhid, CAST(coalesce(m.n, 0) AS BIGINT) AS members, CAST(coalesce(c.n, 0) AS BIGINT) AS cookies
FROM (SELECT DISTINCT hhid FROM demographics) d LEFT JOIN m ON d.hhid = m.hhid LEFT JOIN c ON d.hhid = c.hhid
"""

INDIVIDUAL_ACTIVITY_SUMMARY_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """
SELECT individual_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(CASE WHEN is_reached = 1 THEN 1 END) AS BIGINT) AS reached_rows,
       CAST(count(DISTINCT date) AS BIGINT) AS active_days, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT cookie_id) AS BIGINT) AS cookies
FROM resolved GROUP BY individual_id
"""

CAMPAIGN_REACH_CURVE_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """,
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2021-09-06', DATE '2021-09-14', INTERVAL 1 DAY) t(d)),
reach AS (
  SELECT individual_id, date FROM resolved
  WHERE is_reached = 1 AND date BETWEEN DATE '2021-09-06' AND DATE '2021-09-13'
),
ind AS (SELECT individual_id, min(date) AS first_day FROM reach GROUP BY individual_id),
hh AS (
  SELECT h.hhid, min(r.date) AS first_day FROM reach r JOIN hh_ind h ON r.individual_id = h.individual_id
  WHERE h.hhid IN (SELECT hhid FROM demographics) GROUP BY h.hhid
)
SELECT days.date,
       CAST((SELECT count(*) FROM hh WHERE first_day = days.date) AS BIGINT) AS new_households,
       CAST((SELECT count(*) FROM hh WHERE first_day <= days.date) AS BIGINT) AS reached_households,
       CAST((SELECT count(*) FROM ind WHERE first_day = days.date) AS BIGINT) AS new_individuals,
       CAST((SELECT count(*) FROM ind WHERE first_day <= days.date) AS BIGINT) AS reached_individuals
FROM days
"""

FREQUENCY_RESPONSE_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + ", " + _PER_HOUSEHOLD_CTE_SQL + """,
buy AS (
  SELECT DISTINCT h.hhid FROM hh_ind h JOIN typed_purchases p ON h.individual_id = p.individual_id
  WHERE p.date BETWEEN DATE '2021-09-06' AND DATE '2021-09-13'
),
bands(band, min_reaches, max_reaches) AS (
  VALUES ('0', 0, 0), ('1', 1, 1), ('2', 2, 2), ('3-4', 3, 4), ('5-9', 5, 9), ('10+', 10, 1000000000)
),
g AS (
  SELECT b.band, count(hh.hhid) AS households, avg(hh.transaction_amt_during_campaign) AS avg_spend_during,
         avg(hh.transaction_amt_before_campaign) AS avg_spend_before,
         avg(CASE WHEN hh.hhid IS NULL THEN NULL WHEN buy.hhid IS NULL THEN 0.0 ELSE 1.0 END) AS buyer_rate
  FROM bands b
  LEFT JOIN hh ON hh.no_of_reaches BETWEEN b.min_reaches AND b.max_reaches
  LEFT JOIN buy ON hh.hhid = buy.hhid
  GROUP BY b.band
)
SELECT b.band, CAST(b.min_reaches AS INTEGER) AS min_reaches, CAST(g.households AS BIGINT) AS households,
       g.avg_spend_during, g.avg_spend_before, g.buyer_rate
FROM bands b JOIN g ON b.band = g.band
"""

HOUSEHOLD_WEEKLY_SNAPSHOTS_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """,
snaps AS (SELECT CAST(d AS DATE) AS snapshot_date
          FROM range(DATE '2021-08-09', DATE '2021-09-22', INTERVAL 7 DAY) t(d)),
ids AS (SELECT DISTINCT hhid FROM demographics),
links AS (SELECT hhid, individual_id FROM hh_ind WHERE hhid IN (SELECT hhid FROM demographics)),
b AS (
  SELECT s.snapshot_date, l.hhid, count(*) AS purchases, sum(p.unrounded_amount) AS spend
  FROM links l JOIN typed_purchases p ON l.individual_id = p.individual_id
  JOIN snaps s ON p.date >= s.snapshot_date - 7 AND p.date < s.snapshot_date
  GROUP BY 1, 2
),
e AS (
  SELECT s.snapshot_date, l.hhid, sum(r.is_reached) AS exposures
  FROM links l JOIN resolved r ON l.individual_id = r.individual_id
  JOIN snaps s ON r.date >= s.snapshot_date - 7 AND r.date < s.snapshot_date
  GROUP BY 1, 2
)
SELECT ids.hhid, snaps.snapshot_date, CAST(coalesce(b.purchases, 0) AS BIGINT) AS purchases,
       CAST(coalesce(round(b.spend, 2), 0) AS DOUBLE) AS spend, CAST(coalesce(e.exposures, 0) AS BIGINT) AS exposures
FROM ids CROSS JOIN snaps
LEFT JOIN b ON b.hhid = ids.hhid AND b.snapshot_date = snaps.snapshot_date
LEFT JOIN e ON e.hhid = ids.hhid AND e.snapshot_date = snaps.snapshot_date
"""

EXPOSURE_OVERLAP_BY_STATE_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """,
members AS (
  SELECT DISTINCT h.hhid, h.individual_id FROM hh_ind h JOIN resolved r ON h.individual_id = r.individual_id
  WHERE r.is_reached = 1 AND r.date BETWEEN DATE '2021-09-06' AND DATE '2021-09-13'
),
states AS (
  SELECT s.hhid, s.state, count(m.individual_id) AS n
  FROM (SELECT DISTINCT hhid, upper(trim(state)) AS state FROM demographics) s LEFT JOIN members m ON s.hhid = m.hhid
  GROUP BY s.hhid, s.state
)
SELECT state, CAST(count(CASE WHEN n > 0 THEN 1 END) AS BIGINT) AS reached_households, CAST(sum(n) AS BIGINT) AS reached_members,
       CAST(count(CASE WHEN n > 1 THEN 1 END) AS BIGINT) AS overlap_households
FROM states GROUP BY state
"""

CAMPAIGN_HOLDOUT_LIFT_SQL = "WITH hf AS (" + HOUSEHOLD_FEATURES_SQL + "), " + TYPED_INPUTS_CTE_SQL + """,
buyers AS (
  SELECT DISTINCT h.hhid FROM hh_ind h JOIN typed_purchases p ON h.individual_id = p.individual_id
  WHERE p.date BETWEEN DATE '2021-09-06' AND DATE '2021-09-13'
),
households AS (
  SELECT DISTINCT hf.hhid, upper(trim(c.holdout)) AS held, transaction_amt_during_campaign AS spend,
         CASE WHEN hf.hhid IN (SELECT hhid FROM buyers) THEN 1 ELSE 0 END AS buyers,
         CASE WHEN no_of_reaches > 0 THEN 1 ELSE 0 END AS reached
  FROM hf JOIN campaign_holdout c ON hf.hhid = c.hhid WHERE upper(trim(c.holdout)) IN ('Y', 'N')
),
long AS (
  SELECT 'spend' AS metric, held, CAST(spend AS DOUBLE) AS v FROM households
  UNION ALL SELECT 'buyers', held, buyers FROM households UNION ALL SELECT 'reached', held, reached FROM households
),
stats AS (
  SELECT metric, count(*) FILTER (held = 'N') AS n, count(*) FILTER (held = 'Y') AS y, avg(v) FILTER (held = 'N') AS mn,
         avg(v) FILTER (held = 'Y') AS my, var_samp(v) FILTER (held = 'N') AS vn, var_samp(v) FILTER (held = 'Y') AS vy
  FROM long GROUP BY metric
)
SELECT metric, n AS targeted_households, y AS holdout_households, mn AS targeted_mean, my AS holdout_mean, mn - my AS lift,
       (mn - my) / nullif(my, 0) AS relative_lift, sqrt(vn / n + vy / y) AS std_error
FROM stats
"""
