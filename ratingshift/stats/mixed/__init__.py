"""Linear mixed models with categorical predictors and a random intercept per participant.

``moments`` aggregates observations to sufficient statistics in Spark. ``likelihood`` and ``summary`` fit each group
from those statistics (a few kilobytes regardless of data size), so the optimiser never rescans the data.
``model`` builds the result tables, residuals and predictions.
"""

from pyspark import cloudpickle

from ratingshift.stats.mixed import coding, likelihood, summary
from ratingshift.stats.mixed.coding import ModelSpec
from ratingshift.stats.mixed.model import MixedModel, fit_mixed_model

# Pickle these modules by value so that executors do not need the package installed.
for _module in (coding, likelihood, summary):
    cloudpickle.register_pickle_by_value(_module)

__all__ = ["MixedModel", "ModelSpec", "fit_mixed_model"]
