"""Naive reference implementations used to verify the distributed statistical methods."""

import math
from statistics import NormalDist

import numpy as np

from tests.helpers import n_train


def least_squares(
    design: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, float, bool]:
    """Return the coefficients, residual sum of squares, and whether the design has full rank."""
    coefficients, _, rank, _ = np.linalg.lstsq(design, target, rcond=1e-11)
    residuals = target - design @ coefficients
    return coefficients, residuals @ residuals, rank == design.shape[1]


def dickey_fuller(x: np.ndarray, max_lag: int | None = None) -> tuple | None:
    """Run the augmented Dickey-Fuller test, selecting the lag by AIC.

    Return the statistic, p-value, lag, observation count and 1%, 5% and 10% critical values.
    All seven are None for a short or constant series. Return None if a fit is degenerate.
    """
    n = len(x)
    if n < 8 or np.ptp(x) == 0:
        return (None,) * 7
    lag_limit = min(
        math.ceil(12 * (n / 100) ** 0.25) if max_lag is None else max_lag, n // 2 - 2
    )
    diffs = np.diff(x)

    def build_regression_inputs(lags: int, start: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(start, n - 1)
        columns = [x[rows] - x.mean(), np.ones(len(rows))]
        columns += [diffs[rows - k] for k in range(1, lags + 1)]
        return np.column_stack(columns), diffs[rows]

    aic_scores = []
    for lags in range(lag_limit + 1):
        design, target = build_regression_inputs(lags, lag_limit)
        _, rss, is_full_rank = least_squares(design, target)
        if not is_full_rank or rss <= 1e-11 * (target @ target):
            return None
        aic_scores.append(len(target) * math.log(rss) + 2 * lags)
    lag = int(np.argmin(aic_scores))
    design, target = build_regression_inputs(lag, lag)
    coefficients, rss, _ = least_squares(design, target)
    n_obs = len(target)
    variance = rss / (n_obs - lag - 2) * np.sum(np.linalg.pinv(design)[0] ** 2)
    t = float(coefficients[0] / math.sqrt(variance))
    if t <= -1.61:
        z = 2.1659 + 1.4412 * t + 0.038269 * t**2
    else:
        z = 1.7339 + 0.93202 * t - 0.12745 * t**2 - 0.010368 * t**3
    p_value = 0.0 if t < -18.83 else 1.0 if t > 2.74 else NormalDist().cdf(z)
    crit_1 = -3.43035 - 6.5393 / n_obs - 16.786 / n_obs**2 - 79.433 / n_obs**3
    crit_5 = -2.86154 - 2.8903 / n_obs - 4.234 / n_obs**2 - 40.04 / n_obs**3
    crit_10 = -2.56677 - 1.5384 / n_obs - 2.809 / n_obs**2
    return t, p_value, lag, n_obs, crit_1, crit_5, crit_10


def moving_average(x: np.ndarray) -> list[float]:
    """Forecast each of the m validation steps recursively as the mean of the previous m values."""
    history = list(x[: n_train(x)])
    m = len(x) - n_train(x)
    for _ in range(m):
        history.append(math.fsum(history[-m:]) / m)
    return history[n_train(x) :]


def autoregression(x: np.ndarray) -> tuple[int, np.ndarray]:
    """Fit ARIMA(p,1,0) by least squares and return the order and validation forecasts."""
    diffs = np.diff(x[: n_train(x)])
    rows, fits = np.arange(5, len(diffs)), []
    for p in range(6):
        design = np.column_stack(
            [np.ones(len(rows)), *(diffs[rows - k - 1] for k in range(p))]
        )
        coefficients, rss, is_full_rank = least_squares(design, diffs[rows])
        if is_full_rank:
            is_perfect_fit = rss <= 1e-12 * np.sum(diffs[rows] ** 2)
            aic = -math.inf if is_perfect_fit else len(rows) * math.log(rss) + 2 * p
            fits.append((aic, p, coefficients))
    _, p, coefficients = min(fits)
    history = list(diffs)
    for _ in range(len(x) - n_train(x)):
        history.append(coefficients @ [1, *history[::-1][:p]])
    return p, x[n_train(x) - 1] + np.cumsum(history[len(diffs) :])


def arma_11_errors(diffs: np.ndarray, phi, theta) -> tuple:
    """Return the sum of squared one-step ARMA(1,1) errors and the last error."""
    error = rss = 0.0
    for previous, current in zip(diffs, diffs[1:]):
        error = current - phi * previous - theta * error
        rss = rss + error**2
    return rss, error


def arma_covariance(ar: np.ndarray, ma: np.ndarray, size: int) -> np.ndarray:
    """Compute the covariance matrix of ar(B) y = ma(B) error from its impulse response.

    Assumes unit error variance.
    """
    response = np.zeros(6000)
    response[: len(ma)] = ma
    for i in range(1, len(response)):
        lagged = response[max(0, i - len(ar) + 1) : i][::-1]
        response[i] -= ar[1 : len(lagged) + 1] @ lagged
    autocov = np.array(
        [response[lag:] @ response[: len(response) - lag] for lag in range(size)]
    )
    return autocov[np.abs(np.subtract.outer(np.arange(size), np.arange(size)))]


def span(x: np.ndarray) -> float:
    return float(np.ptp(x)) or 1.0


def windows(x: np.ndarray, start: int, end: int, lags: int = 40) -> np.ndarray:
    """Return a min-max scaled sliding window per target in x[start:end], with the target last."""
    scaled = (x - x.min()) / span(x)
    return np.array([scaled[i - lags : i + 1] for i in range(start, end)]).reshape(
        -1, lags + 1
    )


def pooled_regression(series: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Fit one linear model on all sufficiently long series and predict their validation values."""
    eligible_series = {name: x for name, x in series.items() if n_train(x) > 40}
    if not eligible_series:
        return {}
    rows = np.vstack([windows(x, 40, n_train(x)) for x in eligible_series.values()])
    weights = least_squares(np.insert(rows[:, :-1], 0, 1, axis=1), rows[:, -1])[0]
    predictions = {}
    for name, x in eligible_series.items():
        outputs = weights[0] + windows(x, n_train(x), len(x))[:, :-1] @ weights[1:]
        predictions[name] = x.min() + span(x) * outputs
    return predictions


def lstm_output(tensors: dict[str, np.ndarray], window: np.ndarray) -> float:
    """Run a step-by-step forward pass through two LSTM layers and a linear output layer."""

    def sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-z))

    sequence = [np.array([value]) for value in window]
    for layer in (1, 2):
        kernel = tensors[f"kernel_{layer}"]
        recurrent = tensors[f"recurrent_{layer}"]
        hidden = cell = np.zeros(len(recurrent))
        for step, x in enumerate(sequence):
            i, f, g, o = np.split(
                x @ kernel + hidden @ recurrent + tensors[f"bias_{layer}"][0], 4
            )
            cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
            sequence[step] = hidden = sigmoid(o) * np.tanh(cell)
    return (sequence[-1] @ tensors["kernel_3"] + tensors["bias_3"]).item()
