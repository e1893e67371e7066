"""Thresholds and model settings. Every job takes them as arguments and defaults to these values."""

from dataclasses import dataclass
from statistics import NormalDist

MODEL_METHODS = ("running", "stl")


@dataclass(frozen=True)
class Policy:
    """Windowing settings for live telemetry, and thresholds for flagging idle or wasteful windows.

    Attributes:
        window_ms: Length of the tumbling, epoch-aligned windows.
        lateness_ms: Allowed lateness after a window ends, measured against each deployment's own poll timestamps.
        idle_util: A window is idle if its mean utilisation is strictly below this threshold.
        risk_util: A forecast strictly below this utilisation is a capacity risk.
        busy_util: A window is busy if its mean utilisation is at or above this threshold.
        max_useful_tokens: A busy window is wasteful if it has at most this many prompt plus generated tokens.
        min_generated_share: Windows whose ratio of generated to useful tokens is below this threshold are
            processing long prompts. That is useful work, so they are never flagged as wasteful.
        ttft_goal_s: Time to first token (TTFT) target, in seconds.
        monthly_usd: Monthly cost of one GPU, used for estimates when the GPU type is unknown.
    """

    window_ms: int = 15_000
    lateness_ms: int = 5_000
    idle_util: float = 25.0
    risk_util: float = 20.0
    busy_util: float = 90.0
    max_useful_tokens: int = 1_000
    min_generated_share: float = 0.3
    ttft_goal_s: float = 1.0
    monthly_usd: float = 621.0

    def __post_init__(self) -> None:
        if self.window_ms <= 0 or self.lateness_ms < 0:
            raise ValueError(
                "window_ms must be positive and lateness_ms must not be negative"
            )

    @property
    def window_s(self) -> float:
        """The window length in seconds."""
        return self.window_ms / 1000


@dataclass(frozen=True)
class SeasonalModel:
    """Settings for the per-series anomaly detection and forecasting model.

    Attributes:
        period: Length of one seasonal load cycle, in windows.
        seasonal: Whether to remove seasonality before fitting the autoregression.
        confidence_pct: Nominal coverage of the prediction intervals.
        anomaly_training: Number of preceding windows required before anomaly scoring starts.
        forecast_training: Number of windows required for the first forecast, including the current one.
        horizon: Forecast horizon, in windows.
        method: ``running`` maintains one autoregression over the full history. ``stl`` refits STL and ARMA once per
            cycle, adapts to changing seasonality, and forecasts one window ahead.
        history_cycles: Lookback for each ``stl`` fit, in cycles.
    """

    period: int = 12
    seasonal: bool = True
    confidence_pct: float = 95.0
    anomaly_training: int = 30
    forecast_training: int = 36
    horizon: int = 1
    method: str = "running"
    history_cycles: int = 10

    def __post_init__(self) -> None:
        if self.period < 2 or self.horizon < 1:
            raise ValueError("period must be at least 2 and horizon at least 1")
        if not 0 < self.confidence_pct < 100:
            raise ValueError("confidence_pct must lie strictly between 0 and 100")
        if self.method not in MODEL_METHODS or (
            self.method == "stl" and self.horizon > 1
        ):
            raise ValueError(
                f"method must be one of {MODEL_METHODS}, and stl has a horizon of 1"
            )

    @property
    def band_sigmas(self) -> float:
        """The prediction interval's half-width in standard deviations, to six decimals: 1.959964 at 95%."""
        return round(NormalDist().inv_cdf(0.5 + self.confidence_pct / 200), 6)


@dataclass(frozen=True)
class SweepProtocol:
    """Settings for running and analysing a load sweep.

    Attributes:
        levels: Request concurrency levels, in ascending order.
        trim_ms: Time trimmed from each end of a phase to exclude ramp-up and ramp-down.
        min_counter_steps: Minimum updates per phase for the low-resolution energy counter to be reliable.
        ttft_goal_s: Time to first token (TTFT) target, in seconds.
    """

    levels: tuple[int, ...] = (1, 2, 4, 8, 16, 32)
    trim_ms: int = 15_000
    min_counter_steps: int = 4
    ttft_goal_s: float = 1.0

    def __post_init__(self) -> None:
        if not self.levels or list(self.levels) != sorted(set(self.levels)):
            raise ValueError("levels must be a non-empty, strictly rising sequence")


DEFAULT_POLICY = Policy()
DEFAULT_MODEL = SeasonalModel()
DEFAULT_PROTOCOL = SweepProtocol()
