"""Ready-to-run jobs over a folder of feed tables.

Every function here takes a session and the folder holding the feed tables
(``leagues``, ``season_files``, ``match_results``, ``legacy_lines``) and
returns a DataFrame. They compose the operators in ``touchline.operators``
and ``touchline.sources``; nothing is collected unless a job is a report of
a few summary rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import classify as cf
from touchline.operators import clustering as cl
from touchline.operators import correlation as corr
from touchline.operators import features as feat
from touchline.operators import fixtures as fx
from touchline.operators import neighbors as nb
from touchline.operators import preprocess as pp
from touchline.operators import seasons as ss
from touchline.operators import team_games as tg
from touchline.operators import backtest, deliveries, forecast
from touchline.operators import team_names as names_of
from touchline.operators.ratings import team_ratings
from touchline.session import checkpoint_root, scratch_path, stored
from touchline.sources import legacy_csv as lc
from touchline.sources.tables import (FIXTURE_COLUMNS, RESULT_COLUMNS, FeedTables,
                                      current_matches as build_current,
                                      season_file_catalog as build_catalog, with_week_block)


def _tables(spark: SparkSession, base_dir: str) -> FeedTables:
    return FeedTables.load(spark, base_dir)


def _current(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    return build_current(t.match_results, t.season_files, columns)


def season_file_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return build_catalog(t.season_files, t.leagues)


def current_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return _current(spark, base_dir)


def complete_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.complete_seasons(_current(spark, base_dir), _tables(spark, base_dir).leagues)


def season_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.season_shapes(_current(spark, base_dir, []), _tables(spark, base_dir).season_files)


def duplicate_pairings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.duplicate_pairings(_current(spark, base_dir, RESULT_COLUMNS))


def distinct_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.distinct_teams(_current(spark, base_dir, RESULT_COLUMNS))


def result_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.result_quarantine(_current(spark, base_dir))


def _complete(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _current(spark, base_dir, ["FTR"])
    return ss.complete_seasons_with_block(rows, _tables(spark, base_dir).leagues)


def home_win_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.win_baseline(_complete(spark, base_dir), "H")


def away_win_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.win_baseline(_complete(spark, base_dir), "A")


def mean_home_win_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.mean_baseline(home_win_baseline(spark, base_dir))


def team_home_goals(spark: SparkSession, base_dir: str, div_code: str | None = None,
                    season: str | None = None, team: str | None = None) -> DataFrame:
    """Home goals of one team in one league-season.

    Without arguments it reports the home team of the first current match
    (smallest league, season and row), so the job always has a real subject.
    """
    t = _tables(spark, base_dir)
    current = build_current(t.match_results, t.season_files)
    if div_code is None or season is None or team is None:
        first = (current.join(t.leagues.select("league_id", "div_code"), "league_id")
                 .orderBy("league_id", "season", "row_no")
                 .select("div_code", "season", "HomeTeam").first())
        if first is not None:
            div_code = div_code or first["div_code"]
            season = season or first["season"]
            team = team if team is not None else first["HomeTeam"]
    return ss.team_home_goals(current, t.leagues, div_code or "", season or "", team or "")


def home_goals_by_team(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.home_goals_by_team(_current(spark, base_dir, RESULT_COLUMNS))


def league_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.league_table(_current(spark, base_dir, RESULT_COLUMNS))


def season_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.season_summary(_current(spark, base_dir, RESULT_COLUMNS))


def latest_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.latest_results(_current(spark, base_dir, RESULT_COLUMNS))


def head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.head_to_head(_current(spark, base_dir, RESULT_COLUMNS))


def home_away_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.home_away_split(_current(spark, base_dir, RESULT_COLUMNS))


def current_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.current_form(_current(spark, base_dir, RESULT_COLUMNS))


def late_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.late_results(_current(spark, base_dir, ["Date", "ingested_at"]))


def approx_distinct_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.approx_distinct_teams(_current(spark, base_dir, ["Country", "HomeTeam", "AwayTeam"]))


def approx_goal_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return ss.approx_goal_quantiles(_current(spark, base_dir, ["FTHG", "FTAG"]))


def team_fixtures(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.team_fixtures(_current(spark, base_dir, FIXTURE_COLUMNS))


def match_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.match_points(_current(spark, base_dir, RESULT_COLUMNS))


def team_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.team_totals(fx.team_fixtures(_current(spark, base_dir, FIXTURE_COLUMNS)))


def team_game_number(spark: SparkSession, base_dir: str) -> DataFrame:
    return tg.team_game_number(_current(spark, base_dir, RESULT_COLUMNS))


def team_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return tg.team_results(_current(spark, base_dir, RESULT_COLUMNS))


def form_string(spark: SparkSession, base_dir: str) -> DataFrame:
    return tg.form_string(_current(spark, base_dir, RESULT_COLUMNS))


def team_week_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return tg.team_week_matrix(_current(spark, base_dir, RESULT_COLUMNS))


def _state(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    current = build_current(t.match_results, t.season_files, RESULT_COLUMNS)
    return tg.running_state(with_week_block(current, t.leagues))


def running_goal_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return _state(spark, base_dir).select("league_id", "season", "row_no", "HTGD", "ATGD")


def running_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return _state(spark, base_dir).select("league_id", "season", "row_no", "HTP", "ATP")


def recent_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return _state(spark, base_dir).select("league_id", "season", "row_no", *feat.FORM_COLUMNS)


def match_features(spark: SparkSession, base_dir: str, rule: str = "week_block") -> DataFrame:
    t = _tables(spark, base_dir)
    current = build_current(t.match_results, t.season_files, RESULT_COLUMNS)
    return feat.match_features(current, t.leagues, rule=rule)


def match_features_leak_free(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_features(spark, base_dir, rule="leak_free")


def alignment_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.alignment_differences(_current(spark, base_dir, RESULT_COLUMNS), _tables(spark, base_dir).leagues)


def team_elo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings of both teams before and after every current match."""
    return team_ratings(_current(spark, base_dir, RESULT_COLUMNS))


def delivery_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches that each feed file adds, removes or corrects against the delivery before it."""
    t = _tables(spark, base_dir)
    return deliveries.delivery_changes(t.match_results, t.season_files)


def team_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spelling of a team name among the current matches, with the team it stands for."""
    return names_of.team_names(_current(spark, base_dir, ["HomeTeam", "AwayTeam"]))


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.dataset_summary(match_features(spark, base_dir))


# --- Preprocessing and correlation -------------------------------------------------------

def _features_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The match features, stored once so every fit reads them back."""
    return stored(match_features(spark, base_dir), "match-features")


def zscore_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return pp.zscore_features(_features_table(spark, base_dir))


def minmax_htgd(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = _features_table(spark, base_dir)
    return pp.minmax_column(feats, "HTGD", "HTGD_scaled").select(
        "league_id", "season", "row_no", "HTGD_scaled")


def one_hot_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return pp.one_hot_form(_features_table(spark, base_dir))


def design_table(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    """The design matrix, a projection of the stored features, and its feature names in order."""
    return pp.design_matrix(_features_table(spark, base_dir))


def design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return design_table(spark, base_dir)[0]


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return pp.stratified_split(design_matrix(spark, base_dir))


def _correlations(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    design, names = design_table(spark, base_dir)
    columns = names + ["label"]
    checkpoint_root(spark)
    return corr.correlation_matrix(design, columns).checkpoint(eager=True), columns


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return _correlations(spark, base_dir)[0]


def top_correlated(spark: SparkSession, base_dir: str) -> DataFrame:
    matrix, columns = _correlations(spark, base_dir)
    return corr.top_correlated(matrix, columns)


def top_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    matrix, columns = _correlations(spark, base_dir)
    return corr.top_correlation_matrix(matrix, corr.top_correlated(matrix, columns))


def collinear_features(spark: SparkSession, base_dir: str) -> DataFrame:
    matrix, columns = _correlations(spark, base_dir)
    return corr.collinear_features(matrix, columns)


# --- Team clustering --------------------------------------------------------------------

def _team_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    totals = fx.team_totals(fx.team_fixtures(_current(spark, base_dir, FIXTURE_COLUMNS)))
    checkpoint_root(spark)
    return cl.team_feature_vectors(totals).checkpoint(eager=True)


def team_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return _team_vectors(spark, base_dir)


def minmax_team_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.scale_vectors(_team_vectors(spark, base_dir), "minmax")


def l1_team_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.scale_vectors(_team_vectors(spark, base_dir), "l1")


def unit_std_team_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.scale_vectors(_team_vectors(spark, base_dir), "unit_std")


def _clustered(spark: SparkSession, base_dir: str, scaling: str, k: int = 3, seed: int = 1) -> DataFrame:
    checkpoint_root(spark)
    fixtures = fx.team_fixtures(_current(spark, base_dir, FIXTURE_COLUMNS), by_league=False)
    return cl.cluster_fixtures(fixtures, scaling, k=k, seed=seed).checkpoint(eager=True)


def cluster_teams(spark: SparkSession, base_dir: str, scaling: str = "minmax", k: int = 3,
                  seed: int = 1) -> tuple[DataFrame, float | None]:
    """The whole clustering job: totals, scaling, k-means refined to a fixed point; with its silhouette."""
    assigned = _clustered(spark, base_dir, scaling, k, seed)
    return assigned, cl.silhouette(assigned)


def cluster_teams_minmax(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clustered(spark, base_dir, "minmax")


def cluster_teams_l1(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clustered(spark, base_dir, "l1")


def kmeans_centers(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.cluster_centers(_clustered(spark, base_dir, "l1"))


def kmeans_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette of the k = 3 team clustering under both scalings."""
    rows = []
    for scaling in ("minmax", "l1"):
        assigned, score = cluster_teams(spark, base_dir, scaling)
        found = assigned.select("prediction").distinct().count()
        rows.append((scaling, 3, found, score))
    return spark.createDataFrame(rows, "scaling string, k int, n_clusters int, silhouette double")


def kmeans_k_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette and within-cluster squared error for k = 2..8 (min-max vectors)."""
    scaled = cl.scale_vectors(_team_vectors(spark, base_dir), "minmax").checkpoint(eager=True)
    rows = cl.k_sweep(scaled, range(2, 9))
    return spark.createDataFrame(rows, "k int, n_clusters int, silhouette double, wssse double")


def silhouette_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette of the min-max team vectors grouped by their league tier."""
    tiers = cl.team_tiers(_current(spark, base_dir, ["HomeTeam", "AwayTeam"]), _tables(spark, base_dir).leagues)
    scaled = cl.scale_vectors(_team_vectors(spark, base_dir), "minmax")
    grouped = scaled.join(tiers, "team").checkpoint(eager=True)
    n_groups = grouped.select("tier").distinct().count()
    score = cl.silhouette(grouped, prediction="tier")
    return spark.createDataFrame([(score, n_groups)], "silhouette double, n_groups bigint")


def cluster_teams_per_league(spark: SparkSession, base_dir: str) -> DataFrame:
    fixtures = fx.team_fixtures(_current(spark, base_dir, FIXTURE_COLUMNS))
    totals = fx.team_totals(fixtures, group=("league_id", "team"))
    vectors = cl.team_feature_vectors(totals, keys=("league_id", "team"))
    scaled = cl.scale_vectors(vectors, "l1", keys=("league_id", "team"))
    return cl.per_group_kmeans(scaled, "league_id", k=3, seed=1)


# --- Home-win classifiers ---------------------------------------------------------------

def model_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    """Design rows with their split (stored) and the feature names."""
    design, names = design_table(spark, base_dir)
    split = pp.stratified_split(design, keep=names)
    return stored(split, "model-inputs"), names


def logistic_weights(spark: SparkSession, base_dir: str) -> tuple[list[tuple[str, float]], DataFrame, list[str]]:
    rows, names = model_inputs(spark, base_dir)
    weights = cf.fit_logistic(rows.where(F.col("split") == "train"), names)
    return weights, rows, names


def logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    weights, _, _ = logistic_weights(spark, base_dir)
    return spark.createDataFrame(weights, "feature string, weight double")


def _logistic_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    weights, rows, _ = logistic_weights(spark, base_dir)
    return cf.binary_scores(cf.predict_logistic(rows, weights), ["split"])


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _logistic_scores(spark, base_dir)


def _radius_predictions(rows: DataFrame, names: list[str], radius: float = 2.3) -> DataFrame:
    numeric = [c for c in names if c in feat.NUMERIC_COLUMNS]
    return nb.radius_vote(rows, rows.where(F.col("split") == "train"), numeric,
                          [c for c in names if c not in numeric], radius)


def radius_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, names = model_inputs(spark, base_dir)
    return _radius_predictions(cf.complete_rows(rows, names), names).select(
        "league_id", "season", "row_no", "split", "n_neighbours", "prediction")


def _knn_predictions(rows: DataFrame, names: list[str], k: int = 3) -> DataFrame:
    complete = cf.complete_rows(rows, names)
    numeric = [c for c in names if c in feat.NUMERIC_COLUMNS]
    key = ["league_id", "season", "row_no"]
    near = nb.k_nearest(complete, complete.where(F.col("split") == "train"), numeric,
                        [c for c in names if c not in numeric], key, k=k, listed=True)
    positive = F.aggregate("neighbours", F.lit(0), lambda n, r: n + r["neighbour_label"])
    pred = F.when(2 * positive > F.size("neighbours"), 1).otherwise(0).cast("int")
    return near.select(*key, "split", "label", F.when(F.col("neighbours").isNotNull(), pred).alias("prediction"))


def knn(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, names = model_inputs(spark, base_dir)
    return _knn_predictions(rows, names).select("league_id", "season", "row_no", "split",
                                                "prediction")


def _boosted_predictions(rows: DataFrame, names: list[str]) -> DataFrame:
    model = cf.fit_boosted_trees(rows.where(F.col("split") == "train"), names)
    return cf.predict_boosted_trees(model, rows, names)


def boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, names = model_inputs(spark, base_dir)
    return _boosted_predictions(rows, names).select(
        "league_id", "season", "row_no", "split", "label", "prediction", "probability")


def compare_classifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit logistic regression, radius neighbours and boosted trees on one split;
    F1 of the home-win class and accuracy of each on train and test rows.

    Every design row counts; a row a model cannot score (a missing input)
    counts as a wrong answer.
    """
    weights, rows, names = logistic_weights(spark, base_dir)
    scored = [
        ("logistic_regression", cf.predict_logistic(rows, weights)),
        ("radius_neighbors", _radius_predictions(rows, names)),
        ("boosted_trees", _boosted_predictions(rows, names)),
    ]
    out = None
    for model, predicted in scored:
        scores = cf.binary_scores(predicted.select("split", "label", "prediction"), ["split"])
        scores = scores.withColumn("model", F.lit(model))
        out = scores if out is None else out.unionByName(scores)
    return out.select("model", "split", "f1", "accuracy")


def season_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of predicting every season from all seasons before it."""
    return backtest.season_backtest(match_features_leak_free(spark, base_dir))


def _forecast_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current matches with one name per team, and missing goals as 0."""
    current = _current(spark, base_dir, RESULT_COLUMNS)
    return names_of.with_team_names(current, names_of.team_names(current)).fillna(0, ["FTHG", "FTAG"])


def fit_forecast(spark: SparkSession, base_dir: str, path: str) -> None:
    """Learn home wins from all complete seasons and write the model to ``path``."""
    features = feat.match_features(_forecast_matches(spark, base_dir), _tables(spark, base_dir).leagues, rule="leak_free")
    forecast.fit_home_wins(features).save(spark, path)


def score_forecast(spark: SparkSession, base_dir: str, path: str, season: str = "2026") -> DataFrame:
    """Home-win chance of every match still to be played in a season, by the model at ``path``."""
    ahead = forecast.remaining_matches(_forecast_matches(spark, base_dir), _tables(spark, base_dir).leagues, season)
    return ahead.select("league_id", "home", "away", forecast.HomeWinModel.load(spark, path).probability().alias("home_win_prob"))


def predict_remaining_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, save and apply the forecast in one go; the model stays in the checkpoint folder."""
    path = scratch_path(spark, "home-win-model")
    fit_forecast(spark, base_dir, path)
    return score_forecast(spark, base_dir, path)


def similar_teams(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """For each team, the ``k`` teams with the closest L1 playing profile."""
    scaled = cl.scale_vectors(_team_vectors(spark, base_dir), "l1")
    dims = [f"f{i}" for i in range(8)]
    points = scaled.select("team", *[F.col("features")[i].alias(d) for i, d in enumerate(dims)])
    points = points.withColumn("label", F.lit(0)).checkpoint(eager=True)
    near = nb.k_nearest(points, points, dims, [], ["team"], k=k, exclude_self=True)
    return near.select("team", "rank", F.col("neighbour_team").alias("neighbour"), "distance")


# --- Archived CSV files and the unified match table ---------------------------------------

def legacy_csv_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return lc.lenient_parse(t.legacy_lines, t.season_files)


def legacy_csv_positional(spark: SparkSession, base_dir: str, div_code: str | None = None,
                          strict: bool = False) -> DataFrame:
    t = _tables(spark, base_dir)
    return lc.positional_read(t.legacy_lines, t.season_files, t.leagues, div_code, strict)


def legacy_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return lc.header_check(t.legacy_lines, t.season_files)


ALL_MATCH_COLUMNS = ["league_id", "season", "row_no", "source", "Country", "Div", "Date", "Time",
                     "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR", "HTHG", "HTAG", "HTR", "Referee",
                     "HS", "AS", "HST", "AST", "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR"]


def all_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current feed matches and the latest archived files in one table, by name."""
    t = _tables(spark, base_dir)
    feed = build_current(t.match_results, t.season_files).withColumn("source", F.lit("feed"))
    catalog = build_catalog(t.season_files, t.leagues)
    archived = lc.archived_matches(t.legacy_lines, t.season_files, t.leagues, catalog).withColumn(
        "source", F.lit("csv"))
    stacked = feed.select(*[c for c in ALL_MATCH_COLUMNS if c in feed.columns]).unionByName(
        archived.select(*[c for c in ALL_MATCH_COLUMNS if c in archived.columns]),
        allowMissingColumns=True)
    return stacked.select(*ALL_MATCH_COLUMNS)
