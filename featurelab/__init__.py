"""Feature selection, model training and scoring on Spark."""

import sys

from pyspark import cloudpickle

from featurelab.errors import InputError, Refusal, RequestError
from featurelab.jobs.prediction import predict
from featurelab.jobs.selection import select_features
from featurelab.jobs.training import train

__all__ = [
    "InputError",
    "Refusal",
    "RequestError",
    "predict",
    "select_features",
    "train",
]

# Pickle the few functions that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
