"""Registry of queries by name. Each takes a session and a data folder and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stopflow.analysis import queries as analysis
from stopflow.functions import queries as functions
from stopflow.models import queries as models
from stopflow.operators import queries as operators
from stopflow.plans import queries as plans
from stopflow.sinks import queries as sinks
from stopflow.sources import queries as sources
from stopflow.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        plans,
        sources,
        sinks,
        operators,
        functions,
        analysis,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
