"""Jobs about the people behind the links: whom a cookie stands for, fair holdout draws, and erasure on request."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.functions.parse import in_range
from adreach.operators.graph import person_components
from adreach.operators.typed import TYPED_INPUTS_CTE_SQL, typed_activity
from adreach.session import save
from adreach.settings import Campaign


def link_trust_scores(activity: DataFrame, cookie_ind: DataFrame, campaign: Campaign, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """How far each owner of a cookie is the one behind it, and the campaign exposures credited to them.

    Trust starts evenly divided.  In each round an owner's weight is the activity that their trust gives
    them over all their cookies, and a cookie's trust is divided anew by the owners' weights.  Only
    shared cookies change, so only their links go through the rounds; what people have from cookies of their own is added up once.
    """
    exposed = (F.col("is_reached") == 1) & in_range("date", campaign.start, campaign.end)
    volume = typed_activity(activity).where("cookie_id is not null").groupBy("cookie_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(exposed).alias("exposures"))
    links = cookie_ind.select("cookie_id", "individual_id").distinct()
    owners = links.groupBy("cookie_id").agg(F.count(F.lit(1)).alias("owners"))
    held = save(links.join(owners, "cookie_id").join(volume, "cookie_id", "left").fillna(0, ["rows", "exposures"]), "trust")
    own = held.where("owners = 1").groupBy("individual_id").agg(F.sum("rows").alias("own"))
    even = F.lit(1.0) / F.col("owners")
    shared = save(held.where("owners > 1").join(own, "individual_id", "left").select(
        "cookie_id", "individual_id", "owners", "rows", F.coalesce("own", F.lit(0)).alias("own"), even.alias("trust")), "trust")
    for _ in range(rounds):
        weights = shared.groupBy("individual_id").agg((F.max("own") + F.sum(F.col("trust") * F.col("rows"))).alias("weight"))
        weighed = shared.join(weights, "individual_id")
        totals = weighed.groupBy("cookie_id").agg(F.sum("weight").alias("total"))
        trust = F.when(F.col("total") > 0, (1 - damping) * even + damping * F.col("weight") / F.col("total")).otherwise(even)
        shared = save(weighed.join(totals, "cookie_id").withColumn("trust", trust).select(*shared.columns), "trust")
    trusted = held.join(shared.select("cookie_id", "individual_id", "trust"), ["cookie_id", "individual_id"], "left")
    trust = F.coalesce("trust", F.lit(1.0))
    return trusted.select("cookie_id", "individual_id", trust.alias("trust"), (trust * F.col("exposures")).alias("credited_exposures"))


def next_campaign_holdout(demographics: DataFrame, hh_ind: DataFrame, cookie_ind: DataFrame, share: float = 0.1, seed: int = 1) -> DataFrame:
    """A holdout draw that never divides households tied by shared people or cookies.

    A cluster is held out if a hash of its smallest household id and the seed falls below ``share``.
    """
    people = person_components(hh_ind, cookie_ind).withColumnRenamed("cluster_id", "component")
    homes = hh_ind.join(people, "individual_id").groupBy("hhid").agg(F.min("component").alias("component"))
    households = save(demographics.select("hhid").distinct().join(homes, "hhid", "left"), "holdout")
    clusters = households.where("component is not null").groupBy("component").agg(F.min("hhid").alias("cluster_id"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("cluster_id").cast("string")))), F.lit(1 << 40)) < int(share * (1 << 40))
    return (households.join(clusters, "component", "left").select("hhid", F.coalesce("cluster_id", "hhid").alias("cluster_id"))
            .withColumn("holdout", F.when(drawn, "Y").otherwise("N")))


@dataclass(frozen=True)
class PersonalTables:
    """The inputs that hold or lead to personal data."""

    demographics: DataFrame
    hh_ind: DataFrame
    purchases: DataFrame
    cookie_ind: DataFrame
    activity: DataFrame
    campaign_holdout: DataFrame


def device_key(cookie: Column) -> Column:
    """The cookie text without outer spaces and the case of A to Z, so that variants name the same device."""
    return F.translate(F.trim(cookie), ascii_uppercase, ascii_lowercase)


def unlinked_cookie_matches(activity: DataFrame, cookie_ind: DataFrame, campaign: Campaign) -> DataFrame:
    """Owners of cookies that have no link themselves but name a linked device in another writing.

    Such cookies differ from a linked one in outer spaces or in the case of A to Z, which exact resolution
    loses.  One row for each owner, with the activity and campaign exposures that accepting the match would credit.
    """
    exposed = (F.col("is_reached") == 1) & in_range("date", campaign.start, campaign.end)
    unlinked = (typed_activity(activity).where("cookie_id is not null").groupBy("cookie_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(exposed).alias("exposures")).join(cookie_ind.select("cookie_id"), "cookie_id", "left_anti"))
    owners = cookie_ind.where("individual_id is not null").select(
        device_key(F.col("cookie_id")).alias("device"), F.col("cookie_id").alias("linked_cookie_id"), "individual_id").distinct()
    return unlinked.withColumn("device", device_key(F.col("cookie_id"))).join(owners, "device").select(
        "cookie_id", "linked_cookie_id", "individual_id", "rows", "exposures")


def erase_people(tables: PersonalTables, listed: DataFrame, path: str) -> DataFrame:
    """Write all tables without the people of ``listed (individual_id)`` as ``<path>/<table>.parquet``, and count what went.

    Their links and purchases go, the activity of devices that are linked to listed people only, and
    households whose members are all listed.  Everything is decided from the tables given, which stay as they
    are, so a run that broke off is simply started again; it replaces what the first one wrote.
    """
    spark = listed.sparkSession
    listed = save(listed.where("individual_id is not null").select("individual_id").distinct(), "erasure")

    def only_listed(links: DataFrame, key: str) -> DataFrame:
        """The keys that have links, all of them to listed people."""
        marked = links.join(listed.withColumn("gone", F.lit(True)), "individual_id", "left")
        return save(marked.groupBy(key).agg(F.bool_and(F.coalesce("gone", F.lit(False))).alias("gone")).where(F.col("gone") & F.col(key).isNotNull()).select(key), "erasure")

    devices = only_listed(tables.cookie_ind.select(device_key(F.col("cookie_id")).alias("device"), "individual_id"), "device")
    households = only_listed(tables.hh_ind, "hhid")
    without = lambda table, gone, key: table.join(gone, key, "left_anti").select(*table.columns)
    kept = {
        "demographics": without(tables.demographics, households, "hhid"),
        "hh_ind": without(tables.hh_ind, listed, "individual_id"),
        "purchases": without(tables.purchases, listed, "individual_id"),
        "cookie_ind": without(tables.cookie_ind, listed, "individual_id"),
        "activity": tables.activity.join(devices, device_key(F.col("cookie_id")) == F.col("device"), "left_anti"),
        "campaign_holdout": without(tables.campaign_holdout, households, "hhid"),
    }
    report = []
    for name, rows in kept.items():
        rows.write.mode("overwrite").parquet(f"{path}/{name}.parquet")
        total = getattr(tables, name).count()
        report.append((name, total, total - spark.read.schema(rows.schema).parquet(f"{path}/{name}.parquet").count()))
    return spark.createDataFrame(report, "table_name string, total_rows bigint, erased_rows bigint")


# The same matches row by row (DuckDB dialect).
UNLINKED_COOKIE_MATCHES_SQL = "WITH " + TYPED_INPUTS_CTE_SQL + """,
owners AS (SELECT DISTINCT cookie_id, individual_id FROM cookie_ind WHERE individual_id IS NOT NULL)
SELECT a.cookie_id, o.cookie_id AS linked_cookie_id, o.individual_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (a.is_reached = 1 AND a.date BETWEEN DATE '2021-09-06' AND DATE '2021-09-13') AS BIGINT) AS exposures
FROM typed_activity a JOIN owners o
  ON translate(trim(a.cookie_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(trim(o.cookie_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE NOT EXISTS (SELECT 1 FROM cookie_ind c WHERE c.cookie_id = a.cookie_id)
GROUP BY a.cookie_id, o.cookie_id, o.individual_id
"""
