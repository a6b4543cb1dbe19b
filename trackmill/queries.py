"""All queries of the library by name. Each takes a session and a catalogue folder."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trackmill.analytics import queries as analytics
from trackmill.artists import queries as artists
from trackmill.changes import queries as changes
from trackmill.deliveries import queries as deliveries
from trackmill.matching import queries as matching
from trackmill.models import queries as models
from trackmill.network import queries as network
from trackmill.plans import queries as plans
from trackmill.plans import steps
from trackmill.quality import queries as quality

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    plans,
    deliveries,
    quality,
    analytics,
    artists,
    changes,
    matching,
    network,
    models,
    steps,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
