"""Corporate health campaigns and member missions.

A campaign is created for every client with active collaborators, and each collaborator
joins it with a fixed probability decided by a seeded hash of (user, client), so the
enrolment is repeatable and independent of partitioning. Participation and mission
completions are counted per name with zeros kept.

Campaigns and missions are rows of `challenges`; what members did is in `achievements`. An
achievement that was sent again under a new id counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.operators.relational import one_per_id
from pulseboard.operators.tables import index_by_key
from pulseboard.plans.common import for_entity
from pulseboard.plans.lifecycle import active_collaborators

# Name given to the campaign created for each client.
CAMPAIGN_NAME = "Campanha de Saúde Trimestral"


def missions(challenges: DataFrame) -> DataFrame:
    """(id, name) of the missions that are open to all members."""
    return challenges.where(F.col("kind") == "MISSION").select("id", "name")


def client_campaigns(challenges: DataFrame) -> DataFrame:
    """(id, client_id, name) of the campaigns that belong to a client."""
    return (challenges.where((F.col("kind") == "CAMPAIGN") & F.col("client_id").isNotNull())
            .select("id", "client_id", "name"))


def _achieved(achievements: DataFrame, challenge: str) -> DataFrame:
    return (achievements.where(F.col("user_id").isNotNull() & F.col("challenge_id").isNotNull())
            .select("user_id", F.col("challenge_id").alias(challenge)).distinct())


def completions(achievements: DataFrame) -> DataFrame:
    """(user_id, mission_id): each member's completed challenges."""
    return _achieved(achievements, "mission_id")


def participants(achievements: DataFrame) -> DataFrame:
    """(user_id, campaign_id): each member's joined challenges."""
    return _achieved(achievements, "campaign_id")


def stamps(achievements: DataFrame) -> DataFrame:
    """(user_id), one row per stamp earned."""
    return (achievements.where(F.col("user_id").isNotNull() & F.col("stamp_id").isNotNull())
            .select("user_id", "stamp_id", "achieved_at").distinct().select("user_id"))


def ranks(achievements: DataFrame) -> DataFrame:
    """(user_id, points) of the highest level each member reached; levels are never lost."""
    return (achievements.where(F.col("user_id").isNotNull() & F.col("level").isNotNull())
            .groupBy("user_id").agg(F.max("level_points").alias("points")))


def measurements(health_readings: DataFrame) -> DataFrame:
    """(user_id, name, value, recorded_at) of every health reading, each id once."""
    return one_per_id(health_readings.select("id", "user_id", "health_point", "value", "recorded_at"),
                      "health_readings").select(
        "user_id", F.col("health_point").alias("name"), "value", "recorded_at")


def _uniform(seed: int, *cols: str):
    """A value in [0, 1) from a seeded 64-bit hash of `cols` (uniform over the keys)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def enrol_in_campaigns(company_staff: DataFrame, members: DataFrame, rate: float = 0.7,
                       seed: int = 7, name: str = CAMPAIGN_NAME) -> tuple[DataFrame, DataFrame]:
    """Create one campaign per client with active collaborators and enrol each of them
    with probability `rate`. Returns (campaigns, participation):
    campaigns(id, client_id, name) and participation(user_id, campaign_id, client_id)."""
    pairs = active_collaborators(company_staff, members)
    clients = pairs.select("client_id").distinct()
    campaigns = (index_by_key(clients, "client_id")
                 .select((F.col("idx") + 1).alias("id"), "client_id", F.lit(name).alias("name")))
    chosen = pairs.where(_uniform(seed, "user_id", "client_id") < F.lit(rate))
    participation = chosen.join(
        campaigns.select(F.col("id").alias("campaign_id"), "client_id"), "client_id"
    ).select("user_id", "campaign_id", "client_id").distinct()
    return campaigns, participation


def campaign_participation(campaigns: DataFrame, participation: DataFrame, client_id: int | None = None) -> DataFrame:
    """Per client, or for one client, participants per campaign name; campaigns without any
    show 0.

    Campaigns of one client sharing a name are merged, as the name is what is shown.
    """
    campaigns = for_entity(campaigns, "client_id", client_id)
    counts = participation.groupBy("campaign_id").agg(F.count("user_id").alias("_n"))
    return (campaigns.join(counts, campaigns["id"] == counts["campaign_id"], "left")
            .groupBy("client_id", "name")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_participantes"))
            .orderBy("client_id", F.desc("total_participantes"), "name"))


def mission_completions(missions: DataFrame, completions: DataFrame) -> DataFrame:
    """Completions per mission name, missions without completions kept as 0, descending.

    `missions` has (id, name); `completions` has (user_id, mission_id). Missions sharing
    a name are merged.
    """
    counts = completions.groupBy("mission_id").agg(F.count("user_id").alias("_n"))
    return (missions.join(counts, missions["id"] == counts["mission_id"], "left")
            .groupBy("name")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_completions"))
            .orderBy(F.desc("total_completions"), "name"))
