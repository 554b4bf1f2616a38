"""Cluster question-and-answer posts by language and best answer score, on Spark."""

import sys

from pyspark import cloudpickle

from answerscape.errors import DataQualityError
from answerscape.model import Model
from answerscape.settings import LANGUAGES, AnalysisSettings, FitSettings

__all__ = ["LANGUAGES", "AnalysisSettings", "DataQualityError", "FitSettings", "Model"]

# Pickle the few functions that run inside tasks by value, so executors need only NumPy and
# PyArrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
