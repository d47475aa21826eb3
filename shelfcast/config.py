"""Job configuration, loaded from a TOML or YAML file. Omitted settings use their defaults."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from pathlib import Path
from typing import Any, TypeVar

from shelfcast.evaluation.conformal import COVERAGE
from shelfcast.evaluation.folds import FOLD_COUNT, FOLD_SCHEMES, MIN_TRAIN_DAYS
from shelfcast.functions.intervals import validate_coverage
from shelfcast.operators.features import FeatureSet
from shelfcast.operators.timeline import HORIZON
from shelfcast.sources.csv_files import RawFiles

PROFILES_DIR = Path(__file__).parent / "profiles"

Settings = TypeVar("Settings")


@dataclass(frozen=True)
class BacktestSettings:
    """Backtest configuration: models to compare, fold settings and the number of concurrent fits."""

    models: tuple[str, ...] = ("arima", "additive", "boosted", "recurrent", "zeroshot")
    scheme: str = "spread"
    folds: int = FOLD_COUNT
    min_train_days: int = MIN_TRAIN_DAYS
    leak_free: bool = False
    intervals: bool = True
    at_once: int = 4

    def __post_init__(self):
        if self.scheme not in FOLD_SCHEMES:
            raise ValueError(
                f"Unknown fold scheme {self.scheme!r}; choose from {', '.join(FOLD_SCHEMES)}."
            )


@dataclass(frozen=True)
class Config:
    """Top-level job configuration. ``models`` maps each model name to its settings."""

    output: str = "output"
    horizon: int = HORIZON
    coverage: float = COVERAGE
    raw: RawFiles = RawFiles()
    features: FeatureSet = FeatureSet()
    backtest: BacktestSettings = BacktestSettings()
    models: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)

    def __post_init__(self):
        validate_coverage(self.coverage)
        if self.horizon < 1:
            raise ValueError(
                f"The horizon must be at least one day, not {self.horizon}."
            )

    def path(self, name: str) -> str:
        """Return the path where the named output is published."""
        return f"{self.output}/{name}"


def apply_overrides(defaults: Settings, overrides: Mapping[str, Any]) -> Settings:
    """Return a copy of the settings with overrides applied recursively. Unknown keys raise ``ValueError``."""
    field_names = [f.name for f in fields(defaults)] if is_dataclass(defaults) else []
    changes = {}
    for name, value in overrides.items():
        if name not in field_names:
            raise ValueError(
                f"{type(defaults).__name__} has no setting {name!r}; it has: {', '.join(field_names)}."
            )
        if is_dataclass(getattr(defaults, name)):
            value = apply_overrides(getattr(defaults, name), value)
        changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(defaults, **changes) if changes else defaults


def load_config(path: str | Path) -> Config:
    """Load the configuration from a TOML or YAML file. YAML requires PyYAML."""
    path = Path(path)
    text = path.read_text(encoding="utf-8")
    if path.suffix not in (".yaml", ".yml"):
        return apply_overrides(Config(), tomllib.loads(text))
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            f"Reading {path} needs PyYAML. Install it, or use a TOML file."
        ) from error
    return apply_overrides(Config(), yaml.safe_load(text) or {})
