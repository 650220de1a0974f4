"""Registry of the jobs that run on a directory of standard tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from topicsieve.plans import (
    alternatives,
    classification,
    evaluation,
    maintenance,
    preparation,
    story_feed,
    topic_tree,
    validation,
)

_JOB_MODULES = (
    preparation,
    classification,
    evaluation,
    validation,
    alternatives,
    topic_tree,
    story_feed,
    maintenance,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
