"""Groups of stations with the same daily rhythm, such as empty in the morning
or in the evening, to schedule rebalancing for each group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.plans import analytics
from dockwise.session import prepare

SEARCHES = 24  # starting points; all are refined in the same passes over the stations
START_SAMPLE = 2000  # distinct rhythms that starting points are chosen from
STILL = 4e-7  # a profile that moved less than this has settled
MOST_PASSES = 1000


def station_rhythms(profile: DataFrame) -> DataFrame:
    """Each station's course over the day: 24 numbers, its mean rate by local
    hour less its plain mean, 0 for an hour without a rate.  A rate whose local
    hour is unknown counts for the mean alone.

    Rounded to nine decimals, so that stations with equal rates are equal in
    whatever order these were added up.
    """
    known = profile.where("mean_rate IS NOT NULL").groupBy("station_id").agg(
        F.avg("mean_rate").alias("level"),
        F.map_from_entries(F.collect_list(F.when(F.col("local_hour").isNotNull(), F.struct("local_hour", "mean_rate")))).alias("rates"),
    )
    course = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda hour: F.coalesce(
        F.round(F.try_element_at("rates", hour) - F.col("level"), 9) + F.lit(0.0), F.lit(0.0)))
    return known.select("station_id", course.alias("rhythm"))


def _distances(rhythms: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Squared distance of every rhythm to every profile, one profile at a time to save memory."""
    return np.stack([((rhythms - p) ** 2).sum(axis=1) for p in profiles], axis=1)


def starting_profiles(sample: np.ndarray, groups: int, searches: int = SEARCHES) -> np.ndarray:
    """Sets of rhythms far from each other: each next one is drawn with a
    chance that grows with its squared distance from those chosen."""
    rng, starts = np.random.default_rng(0), []
    for _ in range(searches):
        chosen = sample[[rng.integers(len(sample))]]
        while len(chosen) < groups:
            away = _distances(sample, chosen).min(axis=1)
            chance = away / away.sum() if away.sum() > 0 else None
            chosen = np.vstack([chosen, sample[rng.choice(len(sample), p=chance)]])
        starts.append(chosen)
    return np.stack(starts)


def _refined(rhythms: DataFrame, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One pass over all stations: the mean rhythm of the stations nearest to
    each profile, and each search's sum of squared distances before that.

    A task sends one row per profile, whatever the number of stations.
    """
    searches, groups, hours = starts.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((searches * groups, hours + 2))
        for batch in batches:
            points, weight = np.stack(batch["rhythm"]), batch["stations"].to_numpy(float)
            rows = np.column_stack([points * weight[:, None], weight])
            for s, profiles in enumerate(starts):
                distances = _distances(points, profiles)
                nearest = distances.argmin(axis=1)
                for g in range(groups):
                    mine = nearest == g
                    total[s * groups + g, :-1] += rows[mine].sum(axis=0)
                    total[s * groups + g, -1] += distances[mine, g] @ weight[mine]
        yield pd.DataFrame({"profile": range(len(total)), "sums": list(total)})

    parts = rhythms.mapInPandas(sums, "profile int, sums array<double>")
    added = parts.groupBy("profile").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(hours + 2))).alias("sums"))
    total = np.array([r.sums for r in added.orderBy("profile").collect()]).reshape(searches, groups, hours + 2)
    members = total[:, :, hours, None]
    means = np.where(members > 0, total[:, :, :hours] / np.maximum(members, 1), starts)  # an empty group stays where it is
    return means, total[:, :, -1].sum(axis=1)


def rhythm_profiles(rhythms: DataFrame, groups: int = 5) -> np.ndarray:
    """The profiles of the best grouping found (``rhythms``: distinct ones with their number of ``stations``).

    All searches advance together until none gains a thousandth in a pass;
    the best goes on until its profiles stand still.  Only the starting points
    come from a sample (the rhythms with the smallest hashes, so the order of
    the input doesn't matter).
    """
    sample = rhythms.orderBy(F.xxhash64("rhythm"), "rhythm").limit(START_SAMPLE).collect()
    if not sample:
        return np.zeros((0, 24))
    profiles = starting_profiles(np.array([r.rhythm for r in sample]), groups)
    before = np.full(len(profiles), np.inf)
    for _ in range(MOST_PASSES):
        moved, cost = _refined(rhythms, profiles)
        if len(profiles) > 1 and (cost >= before * 0.999).all():
            best = int(cost.argmin())
            profiles, moved, cost = profiles[[best]], moved[[best]], cost[[best]]
        if len(profiles) == 1 and np.sqrt(((moved - profiles) ** 2).sum(axis=2)).max() <= STILL:
            return profiles[0]
        profiles, before = moved, cost
    raise RuntimeError(f"the groups did not settle in {MOST_PASSES} passes")


def station_rhythm_groups(profile: DataFrame, groups: int = 5) -> DataFrame:
    """Put each station into the group whose mean rhythm is nearest to its own.

    Groups are numbered from 1; fewer are used when there are fewer different
    rhythms.  Stations with equal rhythms share a group.
    """
    stations = station_rhythms(profile).checkpoint(eager=True)
    distinct = stations.groupBy("rhythm").agg(F.count(F.lit(1)).alias("stations")).checkpoint(eager=True)
    profiles = rhythm_profiles(distinct, groups)

    @F.pandas_udf("int")
    def nearest(rhythms: pd.Series) -> pd.Series:
        return pd.Series(_distances(np.stack(rhythms), profiles).argmin(axis=1) + 1)

    return stations.select("station_id", nearest("rhythm").alias("group_id"))


def run_station_rhythm_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rhythm groups of all stations, by each system's local time."""
    prepare(spark)
    return station_rhythm_groups(analytics.run_hour_of_day_profile(spark, source_dir))
