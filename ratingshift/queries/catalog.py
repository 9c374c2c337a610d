"""Registry of all predefined queries, keyed by name."""

import inspect

from ratingshift.queries import (
    exp1_responses,
    exp1_results,
    exp2_responses,
    exp2_results,
    exports,
    streams,
)

QUERIES = {
    name: function
    for module in (
        exports,
        exp1_responses,
        exp2_responses,
        exp1_results,
        exp2_results,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
