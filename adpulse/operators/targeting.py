"""Whom ads reach: fit with their targets, and how likely a click is."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.config import new_work_dir
from adpulse.functions.metrics import ctr_percent, event_kind
from adpulse.functions.rows import one_row_per_key, sized_key_set
from adpulse.functions.text import group_key
from adpulse.functions.time import ntz_literal
from adpulse.operators.performance import ad_campaign_pairs, ad_event_counts


def gender_name(column: str) -> Column:
    """The gender ignoring spaces and case, with m and f spelt out."""
    short = group_key(column)
    return F.when(short == "m", "male").when(short == "f", "female").otherwise(short)


def topics(column: str) -> Column:
    """The distinct non-empty topics of a comma-separated list, in order."""
    parts = F.transform(F.split(F.lower(F.col(column)), ","), lambda topic: F.trim(topic))
    return F.array_sort(F.array_distinct(F.filter(parts, lambda topic: topic != "")))


def open_target(column: str) -> Column:
    """Whether the target leaves everyone in: missing, empty or 'All'."""
    return F.coalesce(group_key(column).isin("", "all"), F.lit(True))


def ad_targeting_match(ads: DataFrame, users: DataFrame, events: DataFrame) -> DataFrame:
    """Per ad, how many impressions went to people who fit its targets.

    Impressions count when their person is stored.  Where an ad or a person has
    differing rows, any pair of them may fit; ``on_target`` needs one pair that
    fits all three targets.  Impressions are combined per ad and person before any
    join, and what is joined to them is one row per ad and per person, with the
    distinct profiles it has.
    """
    shown = events.where((event_kind() == "impression") & F.col("ad_id").isNotNull() & F.col("user_id").isNotNull())
    shown = shown.groupBy("ad_id", "user_id").agg(F.count(F.lit(1)).alias("shown"))
    people = users.groupBy("user_id").agg(F.collect_set(F.struct(
        gender_name("user_gender").alias("gender"), group_key("age_group").alias("age"), topics("interests").alias("topics"))).alias("people"))
    targets = ads.groupBy("ad_id").agg(F.collect_set(F.struct(
        F.when(~open_target("target_gender"), gender_name("target_gender")).alias("gender"),
        F.when(~open_target("target_age_group"), group_key("target_age_group")).alias("age"),
        F.when(~open_target("target_interests"), topics("target_interests")).alias("topics"))).alias("targets"))
    targets, _ = sized_key_set(targets)

    def any_pair(fits) -> Column:
        return F.exists("targets", lambda target: F.exists("people", lambda person: F.coalesce(fits(target, person), F.lit(False))))

    def gender(target: Column, person: Column) -> Column:
        return target["gender"].isNull() | F.coalesce(target["gender"] == person["gender"], F.lit(False))

    def age(target: Column, person: Column) -> Column:
        return target["age"].isNull() | F.coalesce(target["age"] == person["age"], F.lit(False))

    def interests(target: Column, person: Column) -> Column:
        return target["topics"].isNull() | F.coalesce(F.arrays_overlap(target["topics"], person["topics"]), F.lit(False))

    matches = {
        "gender_matches": gender, "age_matches": age, "interest_matches": interests,
        "on_target": lambda target, person: gender(target, person) & age(target, person) & interests(target, person),
    }
    reached = shown.join(targets, "ad_id").join(people, "user_id").select(
        "ad_id", "shown", *[any_pair(fits).alias(name) for name, fits in matches.items()])
    counted = reached.groupBy("ad_id").agg(
        F.sum("shown").alias("impressions"), *[F.sum(F.when(F.col(name), F.col("shown")).otherwise(0)).alias(name) for name in matches])
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("impressions", *matches)]
    return targets.select("ad_id").join(counted, "ad_id", "left").select("ad_id", *counts).withColumn(
        "on_target_percent", ctr_percent(F.col("on_target"), F.col("impressions")))


def compare_campaign_ads(campaigns: DataFrame, ads: DataFrame, events: DataFrame) -> DataFrame:
    """Per ad of a campaign, whether it is clicked more or less often than the
    campaign's ads together, beyond chance.

    ``expected_clicks`` are those the ad would have if all the campaign's ads were
    clicked equally often.  The ``verdict`` needs at least five of them and a
    ``z_score`` beyond 1.96, the two-sided five-per-cent bound.
    """
    pairs = ad_campaign_pairs(ads).join(campaigns.select("campaign_id").distinct(), "campaign_id", "left_semi")
    counted = pairs.join(ad_event_counts(events), "ad_id", "left").select(
        "campaign_id", "ad_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("impressions", "clicks")])
    totals = counted.groupBy("campaign_id").agg(F.sum("impressions").alias("_shown"), F.sum("clicks").alias("_clicked"))
    share = F.expr("impressions / nullif(_shown, 0)")
    expected = F.expr("cast(_clicked as double) * impressions / nullif(_shown, 0)")
    spread = F.sqrt(F.col("expected_clicks") * (1 - share))
    enough = F.expr("cast(_clicked as decimal(38, 0)) * impressions >= 5 * cast(_shown as decimal(38, 0))")
    judged = counted.join(totals, "campaign_id").withColumn("expected_clicks", expected).withColumn(
        "z_score", F.round((F.col("clicks") - F.col("expected_clicks")) / F.when(spread > 0, spread), 4))
    verdict = F.when(enough & (F.col("z_score") > 1.96), "better").when(enough & (F.col("z_score") < -1.96), "worse").otherwise("unclear")
    return judged.select("campaign_id", "ad_id", "impressions", "clicks", "expected_clicks", "z_score", verdict.alias("verdict"))


# Columns that predict a click; each value is a feature of its own.
CLICK_FEATURES = ("ad_id", "campaign_id", "ad_platform", "ad_type", "gender", "age_group", "gender_fits", "age_fits", "hour")
HASHED_FEATURES = 1 << 18
PENALTY = 1e-4


def click_examples(users: DataFrame, events: DataFrame) -> DataFrame:
    """Dated impressions and clicks with their hour and the profile of their person;
    where a person has differing rows, the smallest one counts."""
    person = one_row_per_key(users.select("user_id", "user_gender", "age_group"), "user_id").select(
        "user_id", gender_name("user_gender").alias("gender"), group_key("age_group").alias("age_group"))
    return (
        events.where(event_kind().isin("impression", "click") & F.col("timestamp").isNotNull())
        .select("event_id", "ad_id", "user_id", "timestamp", (event_kind() == "click").alias("clicked"), F.hour("timestamp").alias("hour"))
        .join(person, "user_id", "left")
    )


def ad_profiles(ads: DataFrame) -> DataFrame:
    """What is known of each ad before it is shown; where an ad has differing rows, the smallest one counts."""
    return sized_key_set(one_row_per_key(ads, "ad_id").select(
        "ad_id", F.col("campaign_id").cast("string"), group_key("ad_platform").alias("ad_platform"), group_key("ad_type").alias("ad_type"),
        F.when(~open_target("target_gender"), gender_name("target_gender")).alias("_gender"),
        F.when(~open_target("target_age_group"), group_key("target_age_group")).alias("_age")).where("ad_id is not null"))[0]


def click_features(examples: DataFrame, profiles: DataFrame) -> DataFrame:
    """``examples`` plus a column ``_<feature>`` of text for each of ``CLICK_FEATURES``.

    Values are padded with spaces until the hashed ``name=value`` takes a multiple of
    four bytes: for those, Spark's ``hash`` function and ``FeatureHasher`` agree.
    """
    fits = {"gender_fits": F.col("_gender") == F.col("gender"), "age_fits": F.col("_age") == F.col("age_group")}
    known = examples.join(profiles, "ad_id", "left").withColumns(fits)

    def padded(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.concat(value, F.repeat(F.lit(" "), F.pmod(-(F.octet_length(value) + len(name) + 2), F.lit(4)).cast("int")))

    return known.select(*examples.columns, *[padded(name).alias(f"_{name}") for name in CLICK_FEATURES])


def feature_index(name: str) -> Column:
    """Where ``FeatureHasher`` puts the value of a column that ``click_features`` made; NULL without a value."""
    return F.when(F.col(name).isNotNull(), F.pmod(F.hash(F.concat(F.lit(f"{name}="), F.col(name))), F.lit(HASHED_FEATURES)))


def predict_clicks(users: DataFrame, ads: DataFrame, events: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """The chance of a click for every impression and click from ``cutoff`` on,
    learnt from those before.

    A logistic regression over hashed features.  Examples of one ad, audience and hour are
    combined into weighted ones before the ad's features join them, so what is learnt from grows with the
    number of different ads and audiences, not with events.  The learnt weights are joined to
    the features of later events, so the result is a plain query.  What an event from ``cutoff`` on
    turned out to be takes no part in its prediction.  Without both a
    click and an impression to learn from, every chance is the smoothed share of clicks.
    """
    examples, profiles = click_examples(users, events), ad_profiles(ads)
    before = F.col("timestamp") < ntz_literal(cutoff)
    features = [f"_{name}" for name in CLICK_FEATURES]
    combined = examples.where(before).groupBy("ad_id", "gender", "age_group", "hour", F.col("clicked").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    # Stored without their features, which would take many times the space and are quickly added again.
    folder = new_work_dir(events.sparkSession, "click_examples")
    combined.write.option("compression", "zstd").parquet(folder)
    combined = events.sparkSession.read.parquet(folder)
    learning = click_features(combined, profiles).select(*features, "label", "weight")
    totals = {row.label: row.n for row in combined.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    scored = examples.where(~before)
    shown = ["event_id", "ad_id", "user_id", "timestamp", "clicked"]
    if len(totals) < 2:
        share = (totals.get(1.0, 0) + 1) / (sum(totals.values()) + 2)
        return scored.select(*shown, F.lit(share).alias("click_probability"))
    hasher = FeatureHasher(inputCols=features, outputCol="features", numFeatures=HASHED_FEATURES)
    model = LogisticRegression(weightCol="weight", regParam=PENALTY, standardization=False, maxIter=50).fit(hasher.transform(learning))
    weights = learning.sparkSession.createDataFrame(
        [(i, float(w)) for i, w in enumerate(model.coefficients.toArray()) if w], "_index int, _weight double")
    rows, margin = click_features(scored, profiles), F.lit(float(model.intercept))
    for name in features:
        rows = rows.withColumn("_index", feature_index(name)).join(F.broadcast(weights), "_index", "left").withColumnRenamed(
            "_weight", f"_weight{name}").drop("_index")
        margin = margin + F.coalesce(f"_weight{name}", F.lit(0.0))
    chance = 1 / (1 + F.exp(-margin))
    return rows.select(*shown, F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), chance)).alias("click_probability"))
