"""Feature engineering as `pyspark.ml` stages: fit on historical data, then transform any batch without refitting.

They can be combined with Spark's built-in stages in a `Pipeline`, and `save_model` persists the fitted model.
"""

from txrisk.stages.accounts import AccountAggregator
from txrisk.stages.base import Learner, Step
from txrisk.stages.cleaning import Imputer, OutlierCapper
from txrisk.stages.derived import (
    CalendarFeatures,
    Interactions,
    LogFeatures,
    LogMagnitudes,
)
from txrisk.stages.encoding import CategoryBinner, OneHotEncoder, WoeEncoder
from txrisk.stages.persistence import load_model, save_model
from txrisk.stages.scaling import Scaler
from txrisk.stages.selection import CollinearityFilter

__all__ = [
    "AccountAggregator",
    "CalendarFeatures",
    "CategoryBinner",
    "CollinearityFilter",
    "Imputer",
    "Interactions",
    "Learner",
    "LogFeatures",
    "LogMagnitudes",
    "OneHotEncoder",
    "OutlierCapper",
    "Scaler",
    "Step",
    "WoeEncoder",
    "load_model",
    "save_model",
]
