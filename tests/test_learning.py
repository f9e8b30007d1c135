"""Evaluate the models against simple baselines on held-out bars."""

from __future__ import annotations

import math
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from spreadloom.learning import (
    direction,
    drift,
    policy,
    queries,
    regimes,
    regression,
    retraining,
    search,
)
from spreadloom.learning.features import HOLDOUT_START
from spreadloom.learning.registry import get_latest_version, load_pipeline, new_version
from spreadloom.operators.blocks import bar_series, separate_skewed_blocks
from spreadloom.sources.landing import LandingZone
from spreadloom.streaming.queries import stream_direction_scoring
from tests.support import (
    BARS_SCHEMA,
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_sorted_rows,
)

MINUTE = pd.Timedelta(minutes=1)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def log_loss(labels, prob_up) -> float:
    return -np.log(np.where(labels == 1, prob_up, 1 - prob_up)).mean()


def compute_baseline_probability(
    history: pd.DataFrame, examples: pd.DataFrame
) -> np.ndarray:
    """Return the Laplace-smoothed historical rate of up labels, conditioned on whether each example's bar rose."""
    up_rates = [
        (group.up.sum() + 1) / (len(group) + 2)
        for group in (history[history.rose], history[~history.rose])
    ]
    return np.where(examples.rose, *up_rates)


def make_trending_bars(
    minutes: int, seed: int = 0, autocorrelation: float = 0.6
) -> list[tuple]:
    """Generate bars for one symbol with autocorrelated returns and a gap every 500 minutes."""
    rng = random.Random(seed)
    price = 100.0
    log_return = 0.0
    bars = []
    for minute in range(minutes):
        log_return = autocorrelation * log_return + rng.gauss(0, 0.001)
        close = price * math.exp(log_return)
        if minute % 500:
            bars.append(
                (
                    "A",
                    timestamp_at(minute),
                    price,
                    max(price, close) + 0.01,
                    min(price, close) - 0.01,
                    close,
                    1,
                )
            )
        price = close
    return bars


@pytest.fixture(scope="module")
def bars(spark, sample_dir) -> pd.DataFrame:
    pdf = to_pandas(LandingZone(spark, sample_dir).bars()).sort_values(
        ["symbol", "minute"], ignore_index=True
    )
    pdf["rose"], pdf["range"] = pdf.close > pdf.open, 10_000 * np.log(
        pdf.high / pdf.low
    )
    next_bars = pdf.groupby("symbol").shift(-1)
    has_next = next_bars.minute == pdf.minute + MINUTE
    return pdf.assign(
        up=(next_bars.close > pdf.close).astype(float).where(has_next),
        next_range=next_bars.range.where(has_next),
    )


def test_direction_classifier_beats_baseline_and_can_be_reloaded(
    spark, sample_dir, bars, tmp_path
):
    result = queries.direction_classifier(spark, sample_dir, str(tmp_path))
    examples = bars.dropna(subset="up")
    scored = to_pandas(result).merge(examples, on=["symbol", "minute", "up"])
    assert len(scored) == result.count() == (examples.minute >= HOLDOUT_START).sum()

    loss = log_loss(scored.up, scored.prob_up)
    assert loss < log_loss(
        scored.up,
        compute_baseline_probability(
            examples[examples.minute < HOLDOUT_START - MINUTE], scored
        ),
    )
    assert spark.read.parquet(
        f"{tmp_path}/reports/holdout"
    ).first().log_loss == pytest.approx(loss)
    holdout_df = direction.build_direction_examples(
        LandingZone(spark, sample_dir).bars()
    ).where(col("minute") >= HOLDOUT_START)
    assert_same_rows(
        direction.with_prob_up(
            load_pipeline(spark, f"{tmp_path}/model"), holdout_df
        ).select(*result.columns),
        result,
    )


def test_classifier_without_training_data_predicts_equal_probabilities(spark, tmp_path):
    scored = direction.train_and_score(
        make_df(spark, make_trending_bars(10), BARS_SCHEMA),
        str(tmp_path),
        holdout_start=timestamp_at(),
    )
    assert [row[-1] for row in collect_sorted_rows(scored)] == pytest.approx([0.5] * 8)


def test_classifier_scores_after_skew_detection_in_same_session(spark, tmp_path):
    history = make_df(spark.newSession(), make_trending_bars(200), BARS_SCHEMA)
    separate_skewed_blocks(history, bar_series())
    scored = to_pandas(
        direction.train_and_score(
            history, str(tmp_path), holdout_start=timestamp_at(150)
        )
    )
    assert len(scored) == 49 and scored.prob_up.between(0, 1, inclusive="neither").all()
    examples = direction.build_direction_examples(history)
    assert (
        len(
            direction.fit_classifier(examples, direction.BAR_INPUTS)
            .transform(examples)
            .collect()
        )
        == 198
    )


@pytest.mark.parametrize(
    ("inputs", "label"),
    [(search.search_inputs, "up"), (regression.range_examples, "next_range")],
)
def test_features_have_no_lookahead_bias(spark, inputs, label):
    truncated_df, full_df = (
        inputs(make_df(spark, make_trending_bars(minutes), BARS_SCHEMA)).drop(label)
        for minutes in (520, 700)
    )
    assert_same_rows(full_df.where(col("minute") < timestamp_at(520)), truncated_df)


def test_weekly_models_are_trained_once_on_previous_four_weeks(
    spark, sample_dir, bars, tmp_path
):
    bars_df = LandingZone(spark, sample_dir).bars()
    retraining.retrain_weekly(
        bars_df.where(col("minute") < HOLDOUT_START), str(tmp_path)
    )
    first_run_files = set(Path(tmp_path, "models").rglob("*.parquet"))
    scored = to_pandas(retraining.retrain_weekly(bars_df, str(tmp_path)))

    examples = bars.dropna(subset="up")
    label_dates = (examples.minute + MINUTE).dt.date
    examples = examples.assign(
        week_start=[day - pd.Timedelta(days=day.weekday()) for day in label_dates]
    )
    weeks = sorted(set(examples.week_start))
    expected = []
    for index, week in enumerate(weeks[1:], 1):
        history = examples[examples.week_start.isin(weeks[max(index - 4, 0) : index])]
        week_examples = examples[examples.week_start == week]
        expected.append(
            week_examples.assign(
                train_examples=len(history),
                rival=compute_baseline_probability(history, week_examples),
            )
        )
    joined = scored.merge(
        pd.concat(expected),
        on=["symbol", "minute", "week_start", "train_examples", "up"],
    )

    assert len(joined) == len(scored) == sum(map(len, expected))
    assert log_loss(joined.up, joined.prob_up) < log_loss(joined.up, joined.rival)
    assert (
        retraining.get_weekly_models_table(spark, str(tmp_path)).read().count()
        == len(weeks) - 1
    )
    assert first_run_files < set(Path(tmp_path, "models").rglob("*.parquet"))
    losses = spark.read.parquet(f"{tmp_path}/reports/weekly_loss")
    assert losses.select("week_start").distinct().count() == len(weeks) - 1


def test_streaming_predictions_beat_random_baseline(spark, sample_dir):
    scored = to_pandas(stream_direction_scoring(spark, sample_dir)).sort_values("seq")
    latest = scored.drop_duplicates(["symbol", "time"], keep="last")
    labelled = scored.merge(
        latest.assign(time=latest.time - MINUTE),
        on=["symbol", "time"],
        suffixes=("", "_next"),
    )
    assert log_loss(labelled.close_next > labelled.close, labelled.prob_up) < math.log(
        2
    )


def test_model_search_selects_lowest_validation_loss(spark, tmp_path):
    history = make_df(spark, make_trending_bars(3000), BARS_SCHEMA)
    leaderboard = to_pandas(
        search.search_models(history, str(tmp_path), holdout_start=timestamp_at(2400))
    ).sort_values("place")
    assert (
        leaderboard.log_loss.is_monotonic_increasing
        and (leaderboard.log_loss < math.log(2)).all()
    )
    assert leaderboard.kept.to_list() == [True] + [False] * (len(search.CANDIDATES) - 1)

    holdout_df = (
        search.search_inputs(history)
        .where(col("minute") >= timestamp_at(2400))
        .where("up IS NOT NULL")
    )
    scored = to_pandas(
        direction.with_prob_up(load_pipeline(spark, f"{tmp_path}/model"), holdout_df)
    )
    assert log_loss(scored.up, scored.prob_up) == pytest.approx(
        leaderboard.holdout_log_loss.iloc[0]
    )
    assert leaderboard.holdout_log_loss.iloc[0] < 0.62


def test_candidates_converge_and_best_model_beats_random_baseline_on_holdout(
    spark, sample_dir
):
    leaderboard = to_pandas(queries.direction_model_search(spark, sample_dir))
    assert leaderboard.converged.all()
    assert leaderboard[leaderboard.kept].holdout_log_loss.item() < math.log(2)


def test_model_search_runs_in_session_with_observed_metrics(spark, tmp_path):
    history = make_df(spark.newSession(), make_trending_bars(300), BARS_SCHEMA)
    history.observe(Observation(), count("*")).collect()
    leaderboard = to_pandas(
        search.search_models(
            history, str(tmp_path), timestamp_at(250), search.CANDIDATES[1:3], folds=1
        )
    )
    assert (
        sorted(leaderboard.family) == ["forest", "logistic"]
        and leaderboard.log_loss.notna().all()
    )
    assert leaderboard[leaderboard.kept].holdout_examples.item() == 49


def test_fit_warns_when_max_iterations_is_reached(spark):
    examples = direction.build_direction_examples(
        make_df(spark, make_trending_bars(200), BARS_SCHEMA)
    )
    with pytest.warns(UserWarning, match="iteration cap"):
        direction.fit_classifier(
            examples, direction.BAR_INPUTS, LogisticRegression(maxIter=1)
        )


def test_policy_beats_no_trade_and_momentum_baselines_on_holdout(spark, sample_dir):
    decisions = to_pandas(queries.trade_decision_policy(spark, sample_dir))
    landing = LandingZone(spark, sample_dir)
    states = policy.compute_market_states(landing.spread_bars(), landing.instruments())
    joined = (
        decisions.merge(to_pandas(states))
        .merge(to_pandas(landing.spread_bars()))
        .sort_values(["symbol", "minute"])
    )
    side = np.sign(joined.close - joined.open)
    baseline_pnl = (side * joined.gain).fillna(0) - joined.fee * (
        side - side.shift().mask(joined.follows_break, 0)
    ).abs()
    assert len(joined) == len(decisions) > 0 and decisions.minute.min() >= HOLDOUT_START
    # Normalise P&L by each bar's volatility so it can be summed across symbols of any price and contract size.
    volatility_scale = joined.toll / joined.fee
    assert (joined.net * volatility_scale).sum() > max(
        (baseline_pnl * volatility_scale).sum(), 0
    )


@pytest.mark.parametrize("market", ["sample_dir", "awkward_dir"])
def test_drift_approximates_exact_ks_statistic(spark, request, market):
    data_dir = request.getfixturevalue(market)
    features = to_pandas(queries.direction_features(spark, data_dir))
    weeks = list(
        features.groupby(
            (features.minute - pd.to_timedelta(features.minute.dt.weekday, "D")).dt.date
        )
    )
    report = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.feature_drift_report(spark, data_dir))
    }
    assert len(report) == (len(weeks) - 1) * len(drift.MONITORED_FEATURES)
    for index, (week_start, week) in list(enumerate(weeks))[1:]:
        history = pd.concat(
            prior_week for _, prior_week in weeks[max(index - 4, 0) : index]
        )
        for feature in drift.MONITORED_FEATURES:
            samples = [np.sort(period[feature].dropna()) for period in (week, history)]
            cdfs = [
                np.searchsorted(sample, np.concatenate(samples), "right") / len(sample)
                for sample in samples
                if len(sample)
            ]
            expected_ks = (
                pytest.approx(np.abs(cdfs[0] - cdfs[1]).max(), abs=0.002)
                if len(cdfs) == 2
                else None
            )
            assert report[week_start, feature] == (*map(len, samples), expected_ks)


def test_folds_place_validation_after_training(spark):
    examples = make_df(
        spark, [(timestamp_at(minute),) for minute in range(400)], "minute timestamp"
    )
    folds = [
        [[row[0] for row in collect_sorted_rows(split)] for split in fold]
        for fold in search.build_time_series_folds(examples, 3)
    ]
    assert all(
        training[-1] + MINUTE < validation[0] and 95 < len(validation) < 105
        for training, validation in folds
    )
    assert len(folds) == 3


def test_spread_estimator_beats_per_symbol_mean_baseline(
    spark, sample_dir, bars, tmp_path
):
    landing = LandingZone(spark, sample_dir)
    result = queries.spread_estimator(spark, sample_dir, str(tmp_path))
    quotes = to_pandas(landing.quotes()).drop_duplicates("seq")
    spreads = (
        (quotes.ask - quotes.bid)
        .groupby([quotes.symbol, quotes.time.dt.floor("min").rename("minute")])
        .mean()
    )
    examples = bars.merge(to_pandas(landing.instruments())).join(
        spreads.rename("width"), on=["symbol", "minute"]
    )
    examples["level"] = np.log(
        examples.width.where(examples.width > 0) / examples.close
    )
    history = examples[examples.minute < HOLDOUT_START]
    holdout = examples.merge(to_pandas(result))

    assert len(holdout) == len(examples) - len(history) and (holdout.estimate > 0).all()
    assert np.allclose(
        holdout.tick_spread, holdout.contract * holdout.width, equal_nan=True
    )
    baseline = holdout.symbol.map(history.groupby("symbol")["level"].mean()).fillna(
        history.level.mean()
    )
    predicted = np.log(holdout.estimate / holdout.contract / holdout.close)
    assert ((predicted - holdout.level) ** 2).mean() < (
        (baseline - holdout.level) ** 2
    ).mean()
    errors = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/reports/holdout").select(
                "method", "mean_relative_error"
            )
        )
    )
    assert errors["model"] < errors["high_minus_low"]

    bars_without_ticks = (
        landing.bars()
        .where(col("minute") >= HOLDOUT_START)
        .join(landing.instruments(), "symbol")
    )
    reloaded_estimates = regression.SpreadModel.load(
        spark, f"{tmp_path}/model"
    ).with_estimate(bars_without_ticks)
    assert_same_rows(
        reloaded_estimates.select("symbol", "minute", "estimate"),
        result.drop("tick_spread"),
    )


def test_range_forecast_beats_moving_average_baseline(
    spark, sample_dir, bars, tmp_path
):
    expected = bars.assign(
        mean=bars.groupby("symbol").range.transform(
            lambda ranges: ranges.rolling(10, min_periods=1).mean()
        )
    )
    expected = expected[expected.minute >= HOLDOUT_START].dropna(subset="next_range")
    result = to_pandas(
        queries.volatility_forecast(spark, sample_dir, str(tmp_path))
    ).sort_values(["symbol", "minute"])

    assert np.allclose(result.next_range, expected.next_range) and np.allclose(
        result.baseline, expected["mean"]
    )
    assert (result.forecast >= 0).all()
    assert ((result.forecast - result.next_range) ** 2).mean() < (
        (result.baseline - result.next_range) ** 2
    ).mean()
    assert load_pipeline(spark, f"{tmp_path}/model").stages


def test_regimes_are_compact_clusters_ordered_by_volatility(
    spark, sample_dir, bars, tmp_path
):
    result = queries.market_regimes(spark, sample_dir, str(tmp_path))
    hourly_regimes = to_pandas(result).sort_values(
        ["symbol", "hour_start"], ignore_index=True
    )
    returns_by_hour = (10_000 * np.log(bars.close / bars.open)).groupby(
        [bars.symbol, bars.minute.dt.floor("h")]
    )
    expected = [
        (
            math.sqrt((returns**2).mean()),
            abs(returns.sum()) / (returns.abs().sum() or 1),
        )
        for _, returns in returns_by_hour
        if len(returns) >= 5
    ]
    features = hourly_regimes[list(regimes.REGIME_FEATURES)]
    assert np.allclose(features, expected)

    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(hourly_regimes.regime).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        centroids.index.to_list() == [0, 1, 2, 3]
        and centroids.volatility.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == hourly_regimes.regime).mean() >= 0.98
    assert (
        squared_distances[hourly_regimes.index, hourly_regimes.regime].sum()
        <= 0.4 * (scaled_features**2).to_numpy().sum()
    )
    assert_same_rows(
        regimes.RegimeModel.load(spark, f"{tmp_path}/model").with_regime(
            result.drop("regime")
        ),
        result,
    )


@pytest.mark.parametrize(("minutes", "expected"), [(0, []), (120, [0, 0])])
def test_constant_prices_produce_at_most_one_regime(spark, tmp_path, minutes, expected):
    constant_bars = make_df(
        spark,
        [
            ("A", timestamp_at(minute), 1.0, 1.0, 1.0, 1.0, 1)
            for minute in range(minutes)
        ],
        BARS_SCHEMA,
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            regimes.cluster_market_regimes(constant_bars, str(tmp_path))
        )
    ] == expected


def test_policy_trades_trend_only_when_profitable_after_spread(spark, tmp_path):
    rows = [
        (symbol, *bar[1:], spread)
        for seed, (symbol, spread) in enumerate([("cheap", 0.02), ("dear", 2.0)])
        for bar in make_trending_bars(6000, seed)
    ]
    spread_bars = make_df(spark, rows, f"{BARS_SCHEMA}, spread double")
    instruments = make_df(
        spark, [("cheap", 1.0), ("dear", 1.0)], "symbol string, contract double"
    )
    decisions = to_pandas(
        policy.train_and_backtest_policy(
            spread_bars, instruments, str(tmp_path), holdout_start=timestamp_at(4500)
        )
    )
    low_spread_decisions = decisions[decisions.symbol == "cheap"].sort_values("minute")

    assert set(decisions[decisions.symbol == "dear"].action) == {"stay_out"}
    assert {"buy", "sell"} <= set(
        low_spread_decisions.action
    ) and low_spread_decisions.net.sum() > low_spread_decisions.cost.sum() > 0

    position_bounds = {
        state: bounds
        for symbol, state, *bounds in collect_sorted_rows(
            policy.load_policy(spark, f"{tmp_path}/model")
        )
        if symbol == "cheap"
    }
    states = dict(
        collect_sorted_rows(
            policy.compute_market_states(spread_bars, instruments)
            .where("symbol = 'cheap'")
            .select("minute", "state")
        )
    )
    closes = {
        row[1]: row[5]
        for row in rows
        if row[0] == "cheap" and row[1] >= timestamp_at(4500)
    }
    position, cash, positions = 0, 0.0, []
    for minute, close in closes.items():
        min_position, max_position = position_bounds.get(states[minute], (0, 0))
        positions.append(max(min_position, min(max_position, position)))
        for target in positions[-1:] + [0] * (minute + MINUTE not in closes):
            cash = cash - (target - position) * close - abs(target - position) * 0.01
            position = target
    assert (
        low_spread_decisions.position.to_list() == positions
        and low_spread_decisions.net.sum() == pytest.approx(cash)
    )


def test_latest_version_ignores_interrupted_save(spark, tmp_path):
    with new_version(spark, str(tmp_path)) as version:
        version.write_text("model.txt", "good")
    with pytest.raises(InterruptedError), new_version(spark, str(tmp_path)) as version:
        version.write_text("model.txt", "half")
        raise InterruptedError
    assert get_latest_version(spark, str(tmp_path)).read_text("model.txt") == "good"
