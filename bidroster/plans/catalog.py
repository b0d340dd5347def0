"""All plans by name, for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bidroster.plans import (
    advice,
    estimates,
    history,
    inputs,
    invitations,
    market,
    models,
    rankings,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        inputs,
        rankings,
        history,
        advice,
        streams,
        invitations,
        market,
        estimates,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def parameters(plan: Callable[..., DataFrame]) -> dict[str, type]:
    """The types of the optional parameters that a plan takes after the session and the folder."""
    declared = inspect.signature(plan).parameters.values()
    return {
        each.name: each.annotation
        for each in declared
        if each.default is not each.empty
    }
