"""Jobs without a SQL statement, checked against exact values, brute force and their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck
from touchline.plans import reports
from touchline.sql import statement_sql


@pytest.fixture(scope="module")
def base(data_root):
    return str(data_root / "sf0.001")


def test_approx_distinct_teams_within_five_percent(spark, base):
    got = {r.Country: r.approx_teams for r in reports.approx_distinct_teams(spark, base).collect()}
    sql = (f"WITH c AS ({statement_sql('current_matches')}) SELECT Country, count(DISTINCT t) "
           "FROM (SELECT Country, HomeTeam AS t FROM c UNION ALL SELECT Country, AwayTeam FROM c) "
           "GROUP BY Country")
    exact = dict(duck(base).execute(sql).fetchall())
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n


def test_approx_goal_quantiles_within_rank_tolerance(spark, base):
    got = {r.league_id: (r.q50, r.q90) for r in reports.approx_goal_quantiles(spark, base).collect()}
    sql = (f"WITH c AS ({statement_sql('current_matches')}) SELECT league_id, list(FTHG + FTAG) "
           "FROM c WHERE FTHG IS NOT NULL AND FTAG IS NOT NULL GROUP BY league_id")
    for league, goals in duck(base).execute(sql).fetchall():
        g = np.sort(np.array(goals))
        n = len(g)
        for q, value in zip((0.5, 0.9), got[league]):
            lo, hi = np.searchsorted(g, value, "left"), np.searchsorted(g, value, "right")
            # Some rank of the value lies within 0.01·n of the exact rank.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n


def _assert_fixed_point(rows, group=None):
    by_group = {}
    for r in rows:
        by_group.setdefault(r[group] if group else 0, []).append(r)
    for members in by_group.values():
        x = np.array([m["features"] for m in members])
        lab = np.array([m["prediction"] for m in members])
        means = {c: x[lab == c].mean(0) for c in set(lab)}
        for i, c in enumerate(lab):
            own = ((x[i] - means[c]) ** 2).sum()
            for other, m in means.items():
                assert own <= ((x[i] - m) ** 2).sum() * (1 + 1e-9) + 1e-12
        firsts = sorted((min(m["team"] for m, l in zip(members, lab) if l == c), c) for c in means)
        assert [c for _, c in firsts] == list(range(len(means)))


@pytest.mark.parametrize("job", ["cluster_teams_minmax", "cluster_teams_l1"])
def test_clustering_is_a_fixed_point(spark, base, job):
    rows = getattr(reports, job)(spark, base).collect()
    assert len({r.prediction for r in rows}) == 3
    _assert_fixed_point(rows)


def test_per_league_clustering_is_a_fixed_point(spark, base):
    _assert_fixed_point(reports.cluster_teams_per_league(spark, base).collect(), "league_id")


def test_centres_are_member_means(spark, base):
    assigned, _ = reports.cluster_teams(spark, base, "l1")
    centres = reports.cl.cluster_centers(assigned).collect()
    rows = assigned.collect()
    for c in {r.cluster for r in centres}:
        x = np.array([r.features for r in rows if r.prediction == c])
        got = [r.value for r in sorted((r for r in centres if r.cluster == c),
                                       key=lambda r: r.feature_no)]
        assert np.allclose(got, x.mean(0), rtol=1e-9, atol=1e-12)


def test_similar_teams_match_brute_force(spark, base):
    vec = {r.team: np.array(r.features) for r in reports.l1_team_features(spark, base).collect()}
    got = {}
    for r in reports.similar_teams(spark, base).collect():
        got.setdefault(r.team, []).append((r.rank, r.neighbour))
    names = sorted(vec)
    x = np.array([vec[n] for n in names])
    for i, n in enumerate(names):
        d = np.round(((x - x[i]) ** 2).sum(1), 9)
        order = [j for j in sorted(range(len(names)), key=lambda j: (d[j], names[j])) if j != i][:3]
        assert [nb for _, nb in sorted(got[n])] == [names[j] for j in order]


def test_laws(spark, base):
    totals = reports.team_totals(spark, base).agg(F.sum("goals_for"), F.sum("goals_against")).first()
    assert totals[0] == totals[1]
    points = reports.match_points(spark, base).select((F.col("home_points") + F.col("away_points"))
                                                      .alias("p")).distinct().collect()
    assert {r.p for r in points} <= {2, 3}
    hot = reports.one_hot_form(spark, base)
    for g in ("HM1", "AM1", "HM2", "AM2", "HM3", "AM3"):
        cols = [c for c in hot.columns if c.startswith(g + "_")]
        total = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
        assert hot.where(total != 1).count() == 0
    z = reports.zscore_features(spark, base).agg(*[F.avg(c) for c in ("HTGD", "ATGD", "HTP", "ATP")])
    assert all(abs(v) < 1e-9 for v in z.first())
    keys = reports.all_matches(spark, base).groupBy("league_id", "season", "row_no").count()
    assert keys.where("count > 1").count() == 0


def _plain_silhouette(rows, group):
    """Mean silhouette with squared distances, from all pairs."""
    x = np.array([r.features for r in rows])
    lab = np.array([r[group] for r in rows])
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    scores = []
    for i, own in enumerate(lab):
        same = lab == own
        if same.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i][same].sum() / (same.sum() - 1)
        b = min(d[i][lab == other].mean() for other in set(lab) - {own})
        scores.append((b - a) / max(a, b))
    return np.mean(scores)


def test_reported_silhouettes_match_all_pairs(spark, base):
    for row in reports.kmeans_silhouette(spark, base).collect():
        teams = getattr(reports, f"cluster_teams_{row.scaling}")(spark, base).collect()
        assert (row.k, row.n_clusters) == (3, 3)
        assert row.silhouette == pytest.approx(_plain_silhouette(teams, "prediction"), abs=1e-6)


def test_radius_neighbours_of_the_design_rows_match_brute_force(spark, base):
    rows, names = reports.model_inputs(spark, base)
    rows = rows.select("league_id", "season", "row_no", "split", "label", *names).toPandas().dropna()
    points = rows[names].to_numpy(float)
    train = (rows.split == "train").to_numpy()
    labels = rows.label.to_numpy()[train]
    want = {}
    for key, point in zip(zip(rows.league_id, rows.season, rows.row_no), points):
        inside = np.sqrt(((points[train] - point) ** 2).sum(axis=1)) <= 2.3
        n = int(inside.sum())
        want[key] = (n, int(2 * labels[inside].sum() > n) if n else None)
    got = {(r.league_id, r.season, r.row_no): (r.n_neighbours, r.prediction)
           for r in reports.radius_neighbors(spark, base).collect()}
    assert got == want
