"""Rhythm groups: planted ones are found, and no random search does much better."""

import numpy as np

from dockwise.plans import analytics, rhythms


def rhythm_table(spark, source):
    profile = analytics.run_hour_of_day_profile(spark, source)
    rows = profile.where("mean_rate IS NOT NULL").toPandas()
    table = rows.pivot(index="station_id", columns="local_hour", values="mean_rate").reindex(columns=range(24))
    return profile, table.sub(table.mean(axis=1), axis=0).fillna(0.0)


def spread(points, group):
    """Sum of squared distances to the group means, and how much nearer another mean is at most."""
    means = np.stack([points[group == g].mean(axis=0) for g in np.unique(group)])
    distance = np.sqrt(((points[:, None] - means) ** 2).sum(axis=2))
    own = distance[np.arange(len(points)), np.searchsorted(np.unique(group), group)]
    return (own ** 2).sum(), (own - distance.min(axis=1)).max()


def random_search(points, rng, groups=5):
    means = points[rng.choice(len(points), groups, replace=False)]
    for _ in range(300):
        group = ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
        moved = np.stack([points[group == g].mean(axis=0) if (group == g).any() else means[g] for g in range(groups)])
        if np.allclose(moved, means, atol=1e-12):
            break
        means = moved
    return spread(points, group)[0]


def test_no_random_search_is_much_better(spark, data_root):
    profile, table = rhythm_table(spark, f"{data_root}/sf0.01")
    found = rhythms.station_rhythm_groups(profile).toPandas().set_index("station_id")["group_id"]
    assert found.index.is_unique and set(found.index) == set(table.index) and set(found) <= set(range(1, 6))
    points = table.to_numpy()
    cost, nearer = spread(points, found[table.index].to_numpy())
    assert nearer <= 1e-6
    rng = np.random.default_rng(5)
    assert cost <= 1.05 * min(random_search(points, rng) for _ in range(20))


def profile_of(spark, courses):
    rows = [(s, h, rate) for s, course in courses for h, rate in enumerate(course)]
    return spark.createDataFrame(rows, "station_id string, local_hour int, mean_rate double")


def test_planted_groups_are_found_at_any_level_and_order(spark):
    # Made-up stations: five rhythms, each at another level and with a little noise.
    rng = np.random.default_rng(2)
    kinds = [[40.0 * (h // 5 == k) for h in range(24)] for k in range(5)]
    courses = [(f"s{i:03}", [float(v + i / 10 + e) for v, e in zip(kinds[i % 5], rng.normal(size=24))]) for i in range(100)]
    courses += [("equal a", courses[0][1]), ("equal b", courses[0][1])]
    groupings = []
    for rows in (courses, courses[::-1]):
        found = {r.station_id: r.group_id for r in rhythms.station_rhythm_groups(profile_of(spark, rows)).collect()}
        assert found["equal a"] == found["equal b"] == found["s000"]
        groupings.append({frozenset(s for s in found if found[s] == g) for g in set(found.values())})
        assert len(groupings[-1]) == 5 and all(len({int(s[1:]) % 5 for s in group if s[1:].isdigit()}) == 1 for group in groupings[-1])
    assert groupings[0] == groupings[1]


def test_few_or_no_stations(spark):
    few = profile_of(spark, [("a", [1.0, 5.0]), ("b", [1.0, 5.0]), ("c", [None, None]), ("d", [5.0, 1.0])])
    few = few.unionAll(spark.sql("SELECT 'd', CAST(NULL AS INT), 3.0D"))  # a station of an unknown zone
    found = {r.station_id: r.group_id for r in rhythms.station_rhythm_groups(few).collect()}
    assert set(found) == {"a", "b", "d"} and found["a"] == found["b"] != found["d"]
    assert rhythms.station_rhythm_groups(few.limit(0)).isEmpty()
